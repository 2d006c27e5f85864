"""Reading the base tables and the small helpers used around joins.

Tables are stored as Parquet, one dataset per name under a base folder.
Reading through ``spark.read.parquet`` keeps predicate pushdown and column
pruning: each job selects only the columns it needs.
"""

from __future__ import annotations

import gc
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.session import shared_dir

RACE_TABLES = ("race_results", "race_programmes", "payouts", "daily_reports",
               "race_pages", "venues")


class Refreshed(NamedTuple):
    """Stored tables together with the races appended to them under ``store``.

    Every job takes one in place of a folder and then sees both.
    """

    base: str
    store: str


class Rebuilt(NamedTuple):
    """Stored tables of which those rebuilt from the landed reports under ``store`` take the place of the old ones.

    Every job takes one in place of a folder.
    """

    base: str
    store: str


#: Where a refresh keeps the rows it appends to each table.
APPENDED = {"race_results": "results", "payouts": "payouts", "race_programmes": "programmes"}


def read(spark: SparkSession, base_dir: str | Refreshed | Rebuilt, name: str) -> DataFrame:
    """Read one stored table by name from ``base_dir``, with the rows appended to it if that is ``Refreshed``."""
    if isinstance(base_dir, Rebuilt):
        if name not in APPENDED:
            return read(spark, base_dir.base, name)
        return spark.read.parquet(f"{base_dir.store}/{APPENDED[name]}").drop("race_month")
    if isinstance(base_dir, Refreshed):
        stored = read(spark, base_dir.base, name)
        if name not in APPENDED:
            return stored
        added = read_or_empty(spark, f"{base_dir.store}/{APPENDED[name]}", stored.schema)
        return stored.unionByName(added.select(*stored.columns))
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged, so the join falls back to
    a shuffle join that adaptive execution can still re-plan at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# The most rows of a key-by-key job that one task takes.
TASK_ROWS = 250_000


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of a key in one task, and a number of tasks that grows with the rows.

    Stored tables compress so well that one task may read many millions of rows. An aggregate over a key
    with few repeats would hold them all before its shuffle; after this one it holds its own share.
    """
    tasks = 1 + df.count() // TASK_ROWS
    # Without a number, adaptive execution would join small partitions by their compressed size.
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def venue_map(spark: SparkSession, venues: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """The venues dimension (code, number, names, heading), broadcast when small."""
    return broadcast_if_small(
        venues.select("venue", "venue_no", "name", "alt_name", "heading"), max_rows)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored Parquet table, or an empty frame of ``schema`` if none is stored yet.

    ``schema`` is a DDL string or a ``StructType``.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def race_month(race_code: str = "race_code") -> F.Column:
    """The ``yyyyMM`` partition value of a race, taken from its key."""
    return F.substring(F.col(race_code), 1, 6)


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to ``path`` (shared storage) and return it read back.

    Used where a plan feeds several consumers: they read the written table
    instead of recomputing its shuffles, and the lineage is cut, so a lost
    executor never forces the upstream stages to rerun.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that are no longer used.

    It does so once the driver's memory is collected, which can take longer than a whole job. Python's
    goes first: its DataFrames refer to each other and keep their plans alive until then.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Tables one job writes for itself below the shared folder.

    ``remove`` deletes a table as soon as nothing reads it any more; whatever is
    left goes when the application ends, because a returned DataFrame may still
    read it until then.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{shared_dir(spark)}/laneform/{job}/{uuid.uuid4().hex}"
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self._root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(self._root))
        self._fs.deleteOnExit(self._path(self._root))

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` once as ``name`` and return it read back."""
        return stage(df, self.path(name), partition_by)

    def remove(self, name: str) -> None:
        """Delete a table this object wrote."""
        self._fs.delete(self._path(self.path(name)), True)
