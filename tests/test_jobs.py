"""Scheduled jobs: reports written per sheet and read back, the weekly series from the
same scored rows, and the ranking outputs."""

from __future__ import annotations

import tempfile

from conftest import normalise
from pyspark.sql import functions as F

from volumewatch import jobs, schemas
from volumewatch.plans import  ranking
from volumewatch.sources.report import read_report


def test_monthly_job_writes_every_sheet(spark, sf001):
    out = tempfile.mkdtemp(prefix="vw-job-")
    report = jobs.run_monthly_monitor(spark, sf001, out, as_of="2025-10-15")
    back = read_report(spark, f"{out}/report", schemas.MONTHLY_REPORT)
    assert normalise(back.collect()) == normalise(report.collect())
    assert {r.sheet for r in back.collect()} == {"Sheet1", "Medical", "Dental", "WC"}


def test_monthly_job_with_today_writes_an_empty_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="vw-job-")
    jobs.main(["monthly-monitor", "--warehouse", sf001, "--output", out, "--as-of", "2030-01-15"])
    back = read_report(spark, f"{out}/report", schemas.MONTHLY_REPORT)
    assert back.count() == 0 and back.columns == schemas.MONTHLY_REPORT.fieldNames()


def test_ranking_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="vw-job-")
    jobs.run_ranking(spark, sf001, out)
    top = spark.read.parquet(f"{out}/top").orderBy("rank").collect()
    assert [r.name for r in top] == [r.name for r in ranking.popularity_ranking(spark, sf001).orderBy("rank").collect()]
    lines = spark.read.parquet(f"{out}/lines").orderBy("line_no").collect()
    assert lines[0].line == ranking.REPORT_HEADING
    errors = spark.read.parquet(f"{out}/errors")
    assert errors.where(F.col("reason").isNull()).count() == 0
