"""Base class for streaming jobs.

Schedules can be corrected months later, so jobs set no watermark and never drop late data.
Writes are idempotent: each is tagged with its micro-batch ID, and a table skips batches it has
already committed when Spark retries them after a restart. Tables are partitioned by month, and
a micro-batch reads only the partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.session import changed_settings, task_count
from daybook.sources.files import Folder
from daybook.sources.scratch import create_scratch_folder, scratch_scope
from daybook.sources.stored_table import StoredTable

REPLAYED_BYTES_PER_PARTITION = (1024 * 1024, 64 * 1024 * 1024)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``."""

    input_schema: str
    output_mode = "append"
    # Keyed tables are compacted between micro-batches once a read spans this many batches.
    compact_after = 100
    # Spark config overrides that apply only to this job's streaming query.
    settings: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables: list[StoredTable] = []

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def table(
        self, name: str, schema: str, key: Sequence[str] = (), part: str | None = None
    ) -> StoredTable:
        """Register and return a table that skips already committed micro-batches."""
        self._tables.append(
            StoredTable(self.folder / name, schema, key, part, skip_repeats=True)
        )
        return self._tables[-1]

    def watch(
        self, input_path: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read Parquet files under ``input_path`` recursively as a stream."""
        reader = self.spark.readStream.schema(self.input_schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(input_path, recursiveFileLookup=True)

    def start(
        self, stream: DataFrame, num_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. By default, it processes all available data and stops.

        The first run fixes the number of state partitions at ``num_partitions``, which defaults
        to the session's shuffle partition count.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._run_batch)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with changed_settings(self.spark, {**self.settings, **shuffle_conf}):
            return writer.start()

    def replay(self, history_df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Backfill a new job's tables from a static DataFrame and return the result.

        Rows are split randomly into ``deliveries`` chunks. The job stops after each chunk and
        resumes from its checkpoint, as a scheduled run does.
        """
        staging_dir = create_scratch_folder(self.spark, "replay") / "parts"
        chunk_id = F.floor(F.rand(seed=1) * deliveries)
        history_df.withColumn("delivery", chunk_id).write.partitionBy(
            "delivery"
        ).parquet(staging_dir.path)
        num_partitions = task_count(
            self.spark, staging_dir.size(), *REPLAYED_BYTES_PER_PARTITION
        )
        input_dir = self.folder / "inbox"
        for index, chunk_path in enumerate(staging_dir.glob("delivery=*")):
            Folder(self.spark, chunk_path).move_to(input_dir / f"replay-{index}")
            self.start(self.watch(input_dir.path), num_partitions).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the full batch so Spark commits its state, even if the batch is already stored.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            with scratch_scope():
                self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
        for table in self._tables:
            if table.key:
                table.compact(self.compact_after)
