"""volumewatch: claims-volume monitoring and page-view ranking as Spark jobs.

Two families of jobs live here:

* volume monitors over a claims star schema: trailing-window totals by month or
  day, previous-period comparison, full-month run-rate projection, flagging of
  series that moved sharply, and a segmented report;
* extraction and ranking over a crawler's fetch log: the latest response per URL,
  names from HTML list pages, page-view counts from statistics pages, and the
  top names with a log of failed lookups.

Every job is a lazy DataFrame plan; see ``volumewatch.plans`` for the reports and
``volumewatch.streaming`` for their continuous forms.
"""

__version__ = "0.1.0"
