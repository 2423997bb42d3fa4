"""Session-level helpers: the shared checkpoint folder and staging of intermediate tables.

Jobs that fetch, or that reuse an expensive intermediate result, write it once to a
staging table under the cluster's checkpoint folder (``spark.checkpoint.dir``) and
read it back. That cuts the lineage, so a lost executor re-reads the staged files
instead of fetching or parsing again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Folders in which a task writes at the same time.
MOST_FOLDERS = 50

# Where this process staged a table; nothing else is ever deleted.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPES: list[list[tuple[SparkSession, str]]] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staging")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_dir(spark)}/tidyfeed/{name}-{uuid.uuid4().hex}"


def stage_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, with the number of rows, counted while they are written."""
    rows = Observation()
    return stage(df.observe(rows, F.count(F.lit(1)).alias("n")), name), rows.get["n"]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the re-read table."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[staged] = path
    for paths in _SCOPES:
        paths.append((spark, path))
    return staged


def drop_stage(staged: DataFrame) -> None:
    """Delete a table returned by :func:`stage`, once nothing will read it again."""
    path = _STAGED.pop(staged, None)
    if path:
        _delete(staged.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def last_stage_kept() -> Iterator[None]:
    """Delete all tables staged inside the block when it ends, but for the last one, which holds the result."""
    paths: list[tuple[SparkSession, str]] = []
    _SCOPES.append(paths)
    try:
        yield
    finally:
        _SCOPES.remove(paths)
        for spark, path in paths[:-1]:
            _delete(spark, path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when the query ends, for jobs of several large shuffles."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Have tasks that write a table with ``partitionBy`` keep a file open in every folder.

    Otherwise Spark first sorts all rows of a task by folder, which takes memory for every one of them. Tasks that meet more than
    ``MOST_FOLDERS`` folders sort the rest."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    spark.conf.set(setting, str(MOST_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work (page parsing) at least one partition per core.

    A small table of large pages can arrive as a single partition; it is then
    redistributed round-robin. With ``rows_per_task`` the rows are counted, and a table of more gets more
    partitions, so that tasks stay short however large it is. A scan that already has enough partitions
    is left alone, so no shuffle is added there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        target = max(target, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
