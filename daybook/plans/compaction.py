"""Compact the small files that incremental loads leave in a stored table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.sources.stored_table import FILE_SIZES, FileSizes, StoredTable
from daybook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_STATUS_SCHEMA = "table STRING, part INT, rows BIGINT, batches INT, files BIGINT, bytes BIGINT, is_tidy BOOLEAN"


class CompactionResult(NamedTuple):
    """Row and file counts for a full table scan, before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def compact_table(
    table: StoredTable, sizes: FileSizes = FILE_SIZES
) -> CompactionResult:
    """Rewrite each uncompacted partition (e.g. a month of activities) to the target file ``sizes``.

    Files are swapped with a single rename, so an interrupted compaction changes nothing and is
    safe to retry. Compacted partitions are not scanned; their statistics come from their manifests.
    """
    before = table.manifests()
    rewritten = table.compact(min_batches=1, sizes=sizes)
    after = table.manifests()
    result = CompactionResult(
        rows_before=sum(
            rewritten.get(partition, manifest.rows)
            for partition, manifest in before.items()
        ),
        files_before=sum(manifest.files for manifest in before.values()),
        rows_after=sum(manifest.rows for manifest in after.values()),
        files_after=sum(manifest.files for manifest in after.values()),
    )
    _log.info(
        "rewrote %d rows of the parts %s: %s",
        sum(rewritten.values()),
        [*rewritten],
        result,
    )
    return result


def storage_status(warehouse: Warehouse, sizes: FileSizes = FILE_SIZES) -> DataFrame:
    """Return storage statistics for each table partition, reading only the manifests.

    ``rows`` is null after a merge until the next compaction. Compaction skips partitions where
    ``is_tidy`` is true.
    """
    partition_stats = [
        (
            name,
            partition,
            manifest.rows,
            manifest.batches,
            manifest.files,
            sum(file_set.size for file_set in manifest.file_sets),
            sizes.are_met_by(manifest),
        )
        for name, table in warehouse.tables().items()
        for partition, manifest in table.manifests().items()
    ]
    return warehouse.folder.spark.createDataFrame(partition_stats, _STATUS_SCHEMA)
