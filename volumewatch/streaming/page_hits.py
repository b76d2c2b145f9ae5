"""The 60-day count of each statistics page, kept current as the crawler appends
responses to the fetch log.

Each micro-batch's responses are reduced to the latest per URL, their pages are
parsed, and the results are merged into a store keyed by URL where the response
with the greatest ``(requested_at, response_id)`` wins. The merge is order-free
and idempotent, so a replayed or late batch cannot roll a page back, and a later
failed retry still replaces an earlier good count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from volumewatch import schemas
from volumewatch.operators import pages
from volumewatch.plans.ranking import SIXTY_DAY_MARKER, STATS_URL_PREFIX
from volumewatch.plans.totals import store_root_for
from volumewatch.sources.store import KeyedStore
from volumewatch.streaming.volume import stream_path

HITS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def hits_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, HITS_SCHEMA, ["url"])


def batch_hits(responses: DataFrame, marker: str = SIXTY_DAY_MARKER, prefix: str = STATS_URL_PREFIX) -> DataFrame:
    """Per statistics URL in a batch: its latest response's order key and count."""
    latest = pages.with_first_link(pages.under(responses, prefix), marker)
    hits, reason = pages.page_count()
    return latest.select("url", "requested_at", "response_id", hits.alias("hits"), reason.alias("reason"))


def start_page_hits(
    responses: DataFrame, store_root: str, checkpoint: str, marker: str = SIXTY_DAY_MARKER, available_now: bool = False
) -> StreamingQuery:
    """Start the continuous page-hit store over a stream of fetch-log rows."""
    store = hits_store(responses.sparkSession, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.keep_latest(batch_hits(batch, marker), ["requested_at", "response_id"], str(batch_id))

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fetch_log_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.HTTP_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(location, schemas.FETCH_LOG_TABLE))


def current_hits(store: KeyedStore) -> DataFrame:
    return store.read().select("url", "hits", "reason")


def streaming_page_hits(
    spark: SparkSession, location: str, marker: str = SIXTY_DAY_MARKER, state: str | None = None
) -> DataFrame:
    """Run the continuous page-hit store over the fetch log as delivered so far and
    return its table: one row per statistics URL with its count or reason. ``state`` is
    the folder that keeps table and progress across sessions."""
    root = state or store_root_for(spark, "streaming_page_hits", location)
    query = start_page_hits(fetch_log_stream(spark, location), f"{root}/hits", f"{root}/checkpoint", marker, True)
    query.awaitTermination()
    return current_hits(hits_store(spark, f"{root}/hits"))
