"""Intake of claim lines as they are delivered.

A line delivered again replaces its earlier copy. Lines that the reports would silently
drop, because a dimension lacks their key, are quarantined with the reason until a later
delivery mends them.

The stream keeps running totals per claim line and delivery time, so the result does not
depend on how deliveries are cut into batches. Totals replace their stored rows, which
makes a replayed batch harmless. Accepted and quarantined lines are two views of one stored
table, so each line is in exactly one of them at any time, and a batch rewrites only the
parts of the table that hold its claim lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from volumewatch.plans.totals import store_root_for
from volumewatch.schemas import DIMENSION_KEYS, FACT_CLAIM
from volumewatch.sources.store import ROWS_PER_PART, KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables
from volumewatch.streaming.volume import fact_stream

_DIMENSIONS = sorted(DIMENSION_KEYS)
_LINE = T.StructType([f for f in FACT_CLAIM if f.name not in ("claim_id", "loaded_at")])
_DELIVERY = T.StructType(
    [FACT_CLAIM["claim_id"], FACT_CLAIM["loaded_at"], T.StructField("rows", T.LongType()),
     T.StructField("missing", T.IntegerType()), T.StructField("line", _LINE)]
)
_STORED = T.StructType([*_DELIVERY, T.StructField("deliveries", T.LongType()), T.StructField("current", T.BooleanType())])


def missing_dimensions(wh: Warehouse) -> DataFrame:
    """The claim lines with ``missing``: one bit for each dimension without their key."""
    lines, missing = wh.fact_claim, F.lit(0)
    for number, name in enumerate(_DIMENSIONS):
        fact_key, dim_key = DIMENSION_KEYS[name]
        known = wh.dim(name).select(F.col(dim_key).alias(fact_key)).distinct().withColumn(f"_known{number}", F.lit(True))
        lines = lines.join(known, fact_key, "left")
        missing = missing + F.when(F.col(f"_known{number}").isNull(), 1 << number).otherwise(0)
    return lines.select(*FACT_CLAIM.fieldNames(), missing.alias("missing"))


def _problems(missing: Column) -> Column:
    """The names behind the bits, in alphabetical order."""
    named = [F.when(missing.bitwiseAND(F.lit(1 << n)) != 0, name) for n, name in enumerate(_DIMENSIONS)]
    return F.array_compact(F.array(*named))


def deliveries(wh: Warehouse) -> DataFrame:
    """Per claim line and delivery time: its rows, what any of them lacks, and the greatest row."""
    return missing_dimensions(wh).groupBy("claim_id", "loaded_at").agg(
        F.count("*").alias("rows"),
        F.bit_or("missing").alias("missing"),
        F.max(F.struct(*_LINE.fieldNames())).alias("line"),
    )


def with_current(delivered: DataFrame) -> DataFrame:
    """Deliveries with the ``deliveries`` (all rows) of their claim line, the latest marked ``current``."""
    line = Window.partitionBy("claim_id")
    latest = F.col("loaded_at").eqNullSafe(F.max("loaded_at").over(line))
    return delivered.withColumns({"deliveries": F.sum("rows").over(line), "current": latest})


class Intake:
    """The stored claim lines of the intake, and its progress, under one lasting folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_part: int = ROWS_PER_PART):
        self.root = root
        keys = ["claim_id", "loaded_at"]
        self.store = KeyedStore(spark, f"{root}/lines", _STORED, keys, rows_per_part, split_by=["claim_id"])

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's totals and decide anew about the claim lines in it."""
        undecided = batch.withColumns({"deliveries": F.lit(None), "current": F.lit(None)})
        self.store.merge(undecided, lambda *rows: with_current(self.store.replaced(*rows)), str(batch_id))

    def lines(self) -> DataFrame:
        """Each claim line as last delivered, with ``deliveries`` and ``problems``."""
        current = self.store.read().where("current").select("*", "line.*")
        return current.select(*FACT_CLAIM.fieldNames(), "deliveries", _problems(F.col("missing")).alias("problems"))

    def accepted(self) -> DataFrame:
        return self.lines().where(F.size("problems") == 0).drop("problems")

    def quarantined(self) -> DataFrame:
        return self.lines().where(F.size("problems") > 0)

    def start(self, fact: DataFrame, wh: Warehouse) -> StreamingQuery:
        """Take in everything delivered so far, from where the last run stopped."""
        writer = deliveries(wh.with_fact(fact)).writeStream.outputMode("update").foreachBatch(self.take)
        return writer.option("checkpointLocation", f"{self.root}/progress").trigger(availableNow=True).start()

    def decisions(self) -> DataFrame:
        """``claim_id, loaded_at, deliveries, accepted, problems`` for every claim line."""
        accepted = (F.size("problems") == 0).alias("accepted")
        return self.lines().select("claim_id", "loaded_at", "deliveries", accepted, "problems")


def claim_intake(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    """Take in every claim line delivered so far and return what was decided about each.
    ``state`` is the folder that keeps tables and progress across sessions."""
    intake = Intake(spark, state or store_root_for(spark, "claim_intake", location))
    intake.start(fact_stream(spark, location), scan_tables(spark, location)).awaitTermination()
    return intake.decisions()


# Reference SQL (DuckDB) of the decisions.
CLAIM_INTAKE_SQL = f"""
WITH lines AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY claim_id) AS latest,
         count(*) OVER (PARTITION BY claim_id) AS deliveries
  FROM fact_claim
), judged AS (
  SELECT claim_id, latest AS loaded_at, deliveries, unnest([
    {", ".join(f"CASE WHEN {f} IS NULL OR {f} NOT IN (SELECT {d} FROM {t} WHERE {d} IS NOT NULL) THEN '{t}' END" for t, (f, d) in DIMENSION_KEYS.items())}
  ]) AS problem
  FROM lines WHERE loaded_at IS NOT DISTINCT FROM latest
)
SELECT claim_id, loaded_at, deliveries, count(problem) = 0 AS accepted,
       coalesce(list(DISTINCT problem ORDER BY problem) FILTER (problem IS NOT NULL), []) AS problems
FROM judged GROUP BY claim_id, loaded_at, deliveries
"""
