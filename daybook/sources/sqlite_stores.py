"""Reader for legacy SQLite databases, each holding a single schedule."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import schemas

_ROWS_PER_BATCH = 10_000


def read_sqlite_stores(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``table`` as legacy meetings from the SQLite files at a path or glob pattern.

    The databases do not store a schedule ID, so it must be the file name, as in ``17.db``.
    Files are distributed across the executors, and each is opened in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(schemas.LEGACY_MEETINGS))
    text_columns = ", ".join(f"CAST({name} AS TEXT)" for name in schema.names[2:])
    quoted_table = table.replace('"', '""')
    statement = f'SELECT ?, meeting_id, {text_columns} FROM "{quoted_table}"'

    def extract_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_file in (row for batch in batches for row in batch.to_pylist()):
            with closing(sqlite3.connect(":memory:")) as connection:
                connection.deserialize(db_file["content"])
                cursor = connection.execute(statement, [db_file["schedule_id"]])
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    schedule_id = F.regexp_extract("path", r"([^/.]*)[^/]*$", 1).cast("long")
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(schedule_id.alias("schedule_id"), "content").mapInArrow(
        extract_meetings, schemas.LEGACY_MEETINGS
    )
