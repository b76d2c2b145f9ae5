"""A keyed table kept current across runs, safe to stop and restart.

The table is split into parts by a hash of its keys. A run reads and writes only the parts
that its rows fall into, so a small run costs the same however large the table has grown.
The number of parts doubles with the table, which rewrites all of them, ever more rarely.

    <root>/v=<n>/store_part=<p>/   the parts that run n wrote (Parquet)
    <root>/_commits/v=<n>/         commit marker of version n, written after them: which run
                                   wrote the current copy of each part, and the run's
                                   progress token (a load cutoff or a batch id)

A version counts only once its marker exists, so a run that stops before its
marker leaves the previous version current; the next run recomputes the same
version from it, neither skipping nor double-counting input. Each version is
computed from files, so lineage never grows across runs. Old copies of parts are kept
for audit; one writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_PART = 500_000
_PART = "store_part"
_PARTS = T.ArrayType(
    T.StructType(
        [T.StructField("number", T.IntegerType()), T.StructField("version", T.LongType()), T.StructField("rows", T.LongType())]
    )
)
_MARKER = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("token", T.StringType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("parts", _PARTS, True),
    ]
)


@dataclass(frozen=True)
class Part:
    """The current copy of a part: the version whose run wrote it, and its rows."""

    number: int
    version: int
    rows: int


@dataclass(frozen=True)
class Commit:
    """A version of the table; ``width`` is the number of parts that keys are dealt to."""

    version: int
    token: str | None
    width: int = 1
    parts: tuple[Part, ...] = ()


class KeyedStore:
    """A table with one row for each value of ``keys``.

    Rows that agree in ``split_by`` (default all keys) always lie in the same part.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: list[str],
        rows_per_part: int = ROWS_PER_PART,
        split_by: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.rows_per_part = rows_per_part
        self.split_by = split_by or keys

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def _markers(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MARKER).parquet(f"{self.root}/_commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MARKER)

    def head(self) -> Commit:
        """The current commit; version 0 (empty table) before the first one."""
        newest = self._markers().orderBy(F.desc("version")).first()
        if newest is None:
            return Commit(0, None)
        if newest["parts"] is None:
            # Written before tables had parts: all rows lie in the version's own folder.
            return Commit(newest["version"], newest["token"], 0)
        return Commit(newest["version"], newest["token"], newest["width"], tuple(Part(*p) for p in newest["parts"]))

    def holds(self, token: str) -> bool:
        """Whether a run with this progress token is already committed."""
        return not self._markers().where(F.col("token") == token).isEmpty()

    def read(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.head()
        if commit.width == 0:
            return self.spark.read.schema(self.schema).parquet(self._version_path(commit.version))
        return self._read_parts(commit.parts)

    def _read_parts(self, parts: Iterable[Part]) -> DataFrame:
        paths = [f"{self._version_path(p.version)}/{_PART}={p.number}" for p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _part_of(self, width: int) -> Column:
        return F.pmod(F.xxhash64(*self.split_by), F.lit(width)).cast("int").alias(_PART)

    def _typed(self, df: DataFrame) -> DataFrame:
        """The table's columns in its own types, on which the hash of a key depends."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def _width_after(self, base: Commit) -> int:
        width, rows = max(base.width, 1), sum(p.rows for p in base.parts)
        while rows > width * self.rows_per_part:
            width *= 2
        return width

    def write(self, df: DataFrame, token: str | None, base: Commit | None = None) -> Commit:
        """Write ``df`` as the version after ``base`` (default the head), then commit it."""
        base = base or self.head()
        return self._commit(self._typed(df), token, base, self._width_after(base), ())

    def _commit(self, rows: DataFrame, token: str | None, base: Commit, width: int, kept: tuple[Part, ...]) -> Commit:
        """Write ``rows`` and commit them together with the parts ``kept`` from ``base``."""
        version = base.version + 1
        path = self._version_path(version)
        dealt = rows.select("*", self._part_of(width))
        if width > 1:
            dealt = dealt.hint("rebalance", _PART)
        # A run that stopped may have left other parts here.
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(_PART).parquet(path)
        written = self.spark.read.schema(f"{_PART} int").parquet(path).groupBy(_PART).count().collect()
        parts = (*kept, *(Part(number, version, count) for number, count in written))
        commit = Commit(version, token, width, tuple(sorted(parts, key=lambda p: p.number)))
        listed = [(p.number, p.version, p.rows) for p in commit.parts]
        marker = self.spark.createDataFrame([(version, token, width, listed)], _MARKER)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/v={version}")
        return commit

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        token: str | None,
        base: Commit | None = None,
    ) -> Commit:
        """Replace the rows of every part that ``updates`` touch by ``combine(stored, updates)``.

        ``combine`` sees all stored rows that agree with one of ``updates`` in ``split_by``, and
        some others, which it has to return as they are.
        """
        base = base or self.head()
        width, updates = self._width_after(base), self._typed(updates)
        if width == 1 or width != base.width:
            return self._commit(self._typed(combine(self.read(base), updates)), token, base, width, ())
        updates = updates.persist()
        try:
            touched = {row[0] for row in updates.select(self._part_of(width)).distinct().collect()}
            stored = self._read_parts(p for p in base.parts if p.number in touched)
            kept = tuple(p for p in base.parts if p.number not in touched)
            return self._commit(self._typed(combine(stored, updates)), token, base, width, kept)
        finally:
            updates.unpersist()

    def replaced(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        """``fresh`` and those rows of ``stored`` whose key it lacks; NULL keys match NULL."""
        same_key = F.lit(True)
        for key in self.keys:
            same_key = same_key & F.col(f"s.{key}").eqNullSafe(F.col(f"u.{key}"))
        return stored.alias("s").join(fresh.alias("u"), same_key, "left_anti").unionByName(fresh)

    def replace_rows(self, updates: DataFrame, token: str | None, base: Commit | None = None) -> Commit:
        """Upsert: rows of ``updates`` replace the stored rows with the same key; others stay."""
        return self.merge(updates, self.replaced, token, base)

    def add_rows(self, deltas: DataFrame, sums: list[str], token: str | None, base: Commit | None = None) -> Commit:
        """Merge additive totals: stored and new rows with the same key are summed."""

        def summed(stored: DataFrame, fresh: DataFrame) -> DataFrame:
            return stored.unionByName(fresh).groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in sums])

        return self.merge(deltas, summed, token, base)

    def keep_latest(
        self, updates: DataFrame, order: list[str], token: str | None, base: Commit | None = None
    ) -> Commit:
        """Upsert where, per key, the row greatest by ``order`` wins, whichever run
        delivered it; replaying a batch changes nothing."""
        others = [c for c in self.schema.fieldNames() if c not in self.keys]

        def latest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
            ranked = F.max(F.struct(*order, *[c for c in others if c not in order])).alias("r")
            return stored.unionByName(fresh).groupBy(*self.keys).agg(ranked).select(*self.keys, "r.*")

        return self.merge(updates, latest, token, base)
