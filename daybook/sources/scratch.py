"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once, or that end an iteration step, are materialised there as
Parquet. This truncates lineage, tolerates executor loss and gives the planner accurate size
statistics. Every scratch folder has a unique name and is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.sources.files import Folder

_COMPRESSED_OPTIONS = {"compression": "zstd"}
_UNCOMPRESSED_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    # A single value can be many megabytes, so check the page size from the first row.
    "parquet.page.size.row.check.min": "1",
}

_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables staged in this context on exit. The job must write its output first."""
    tables = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a new, empty folder accessible to all executors."""
    folder = Folder(
        spark, f"{_shared_root(spark)}/daybook-{purpose}-{uuid.uuid4().hex}"
    )
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class Staged:
    """A materialised intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    measures: dict
    _folder: Folder

    def size(self) -> int:
        """Return the table's size on disk in bytes."""
        return self._folder.size()

    def discard(self) -> None:
        """Delete the table's files immediately; ``rows`` cannot be read afterwards."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def stage(rows: DataFrame, *, compress: bool = True, **measures: Column) -> Staged:
    """Materialise ``rows`` as Parquet, computing the aggregates in ``measures`` in the same pass.

    With ``compress=False``, the size on disk approximates the size in memory.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    path = f"{folder.path}/rows"
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    writer = rows.observe(
        observation, F.count("*").alias("_count"), *metric_exprs
    ).write
    writer.options(
        **(_COMPRESSED_OPTIONS if compress else _UNCOMPRESSED_OPTIONS)
    ).parquet(path)
    metrics = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(path)
    staged = Staged(staged_df, metrics.pop("_count"), metrics, folder)
    if (tables := _scope.get()) is not None:
        tables.append(staged)
    return staged


def stage_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``job`` in the caller's scope and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, job()).rows
