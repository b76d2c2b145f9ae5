"""Monthly totals and the monthly monitor, maintained continuously.

The fact table is read as a stream of newly delivered claim lines; dimensions are
static and joined per micro-batch. A stateful aggregation keeps the running
totals per client, product and month (no watermark: a line that arrives months
after its received day still counts in its own month), and each micro-batch's
updated totals replace their rows in a keyed store. Replacing (rather than
adding) makes a replayed batch harmless, and the streaming checkpoint makes a
restarted query resume where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volumewatch import schemas
from volumewatch.functions.dates import TRAILING_DAYS, as_date
from volumewatch.operators import periods, star
from volumewatch.plans.common import DEFAULT_THRESHOLD, resolve_as_of
from volumewatch.plans.monthly import REPORT_COLUMNS, flagged_report, run_rate_rows
from volumewatch.plans.totals import TOTALS_KEYS, TOTALS_SCHEMA, store_root_for
from volumewatch.sources.store import KeyedStore
from volumewatch.schemas import MONTHLY_REPORT
from volumewatch.sources.warehouse import Warehouse, scan_tables


# Groups into which the lines of one client, or one provider, are cut before they are joined.
SPREAD = 16


def stream_path(location: str, name: str) -> str:
    """A path pattern that matches the table ``<name>.parquet`` whether it is one file
    or a folder of part files (the file stream source needs a pattern for a file)."""
    return f"{location.rstrip('/')}/{name}[.]parquet"


def fact_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim lines as a stream of the files delivered into ``fact_claim.parquet``."""
    reader = spark.readStream.schema(schemas.FACT_CLAIM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(location, "fact_claim"))


def running_totals(lines: DataFrame) -> DataFrame:
    """Streaming monthly totals of weighted lines (claims, charges, lines)."""
    return star.weighted_sums(lines, TOTALS_KEYS)


def _upsert_batches(store: KeyedStore, after=None):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Running totals replace their rows, so a replayed batch, or a new checkpoint that
        # reads everything again, ends in the same table.
        store.replace_rows(batch, str(batch_id))
        if after is not None:
            after(batch_id)

    return upsert


def start_monthly_volume(
    fact: DataFrame,
    wh: Warehouse,
    store_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the continuous monthly totals over a stream of claim lines."""
    spark = fact.sparkSession
    store = KeyedStore(spark, store_root, TOTALS_SCHEMA, TOTALS_KEYS)
    totals = running_totals(star.weighted_lines(wh.with_fact(fact), spread=SPREAD))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_upsert_batches(store))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_monthly_volume(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    """Run the continuous monthly totals over every claim line delivered so far and
    return the totals table it maintains. ``state`` is the folder that keeps table and
    progress across sessions; without it they last as long as the session's checkpoints."""
    wh = scan_tables(spark, location)
    root = state or store_root_for(spark, "streaming_monthly_volume", location)
    query = start_monthly_volume(fact_stream(spark, location), wh, f"{root}/totals", f"{root}/checkpoint", True)
    query.awaitTermination()
    store = KeyedStore(spark, f"{root}/totals", TOTALS_SCHEMA, TOTALS_KEYS)
    return store.read().withColumn("charges", F.col("charges").cast("double"))


def alerts_from_totals(totals: DataFrame, as_of, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The monthly monitor's report from stored trailing-window totals."""
    history = periods.period_delta(periods.previous_period(totals.select(*TOTALS_KEYS, "claims", "charges")))
    return flagged_report(run_rate_rows(history, as_of), threshold).select(*REPORT_COLUMNS)


def start_monitor_alerts(
    fact: DataFrame,
    wh: Warehouse,
    as_of,
    root: str,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the continuous monitor for a fixed ``as_of``.

    Lines outside the trailing window of ``as_of`` are dropped before the state;
    after each batch the flagged set is recomputed from the stored totals (one row
    per series and month, small) and published as a new version of the alerts
    table, so readers always see a complete set.
    """
    spark = fact.sparkSession
    day = as_date(as_of)
    totals_store = KeyedStore(spark, f"{root}/totals", TOTALS_SCHEMA, TOTALS_KEYS)
    alerts_store = KeyedStore(spark, f"{root}/alerts", MONTHLY_REPORT, ["sheet", "client", "product"])

    def publish(batch_id: int) -> None:
        alerts_store.write(alerts_from_totals(totals_store.read(), day, threshold), str(batch_id))

    lines = star.weighted_lines(
        wh.with_fact(fact), date_from=day - dt.timedelta(days=TRAILING_DAYS), date_to=day, spread=SPREAD
    )
    writer = running_totals(lines).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.foreachBatch(_upsert_batches(totals_store, after=publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_alerts(spark: SparkSession, root: str) -> DataFrame:
    return KeyedStore(spark, f"{root}/alerts", MONTHLY_REPORT, ["sheet", "client", "product"]).read()


def streaming_monitor_alerts(
    spark: SparkSession, location: str, as_of=None, threshold: float = DEFAULT_THRESHOLD, state: str | None = None
) -> DataFrame:
    """Run the continuous monitor over every claim line delivered so far and return
    the flagged set it publishes. ``state`` is the folder that keeps tables and progress
    across sessions, one for each ``as_of``."""
    wh = scan_tables(spark, location)
    day = resolve_as_of(wh, as_of)
    root = state or store_root_for(spark, f"streaming_monitor_alerts/{day.isoformat()}", location)
    query = start_monitor_alerts(fact_stream(spark, location), wh, day, root, threshold, True)
    query.awaitTermination()
    return published_alerts(spark, root)
