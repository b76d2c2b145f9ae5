"""Readers and writers: warehouse tables, the fetch log, JDBC, HTTP, reports, stores."""
