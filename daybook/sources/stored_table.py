"""Parquet tables with atomic batch commits, so an interrupted job never exposes partial writes.

A batch is written to a hidden staging folder and renamed to ``batch=<number>`` once complete.
Its rows are partitioned by change type and by the partition value ``part``, and stored files are
immutable. Each partition has its own manifest of live files and its own summary, so the cost of
an append, merge or compaction depends only on the affected partitions. This requires a single
writer at a time and a file system with atomic folder renames.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.concurrency import run_concurrently
from daybook.sources.files import Folder
from daybook.sources.manifests import FileSet, Manifest, Version

_NOTE, _SUMMARY = "_note.json", "_summary/rows"
_PARTITION_COLUMNS = ("batch", "change", "part")

Manifests = Mapping[int, Manifest]


def month_partition_expr(column: str) -> str:
    """Build a ``part`` expression that partitions a date or timestamp by month, e.g. 202003."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


@dataclass(frozen=True)
class BatchResult:
    """The result of a write. ``row_count`` counts changes, and is 0 for a skipped duplicate batch."""

    number: int
    row_count: int


@dataclass(frozen=True)
class FileSizes:
    """Compaction limits per partition: at most one file per ``target_rows``, none over ``max_rows``."""

    target_rows: int = 500_000
    max_rows: int = 1_000_000

    def __post_init__(self):
        if not 0 < 2 * self.target_rows <= self.max_rows:
            raise ValueError(
                "files vary in size, so max_rows must be at least twice target_rows"
            )

    def files_for(self, row_count: int) -> int:
        """Return the maximum number of files that ``row_count`` rows should occupy."""
        return math.ceil(row_count / self.target_rows)

    def are_met_by(self, manifest: Manifest) -> bool:
        """Return whether a partition meets these limits and has no uncompacted merges."""
        if manifest.has_merges or manifest.files > self.files_for(manifest.rows):
            return False
        return all(
            file_set.most_rows_in_a_file <= self.max_rows
            for file_set in manifest.file_sets
        )


FILE_SIZES = FileSizes()


@dataclass(frozen=True)
class SummarySpec:
    """Grouping columns (``by``) and an aggregate function for each value column (``combine``).

    Each function must support re-aggregating its own results, as max and sum do.
    """

    by: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]

    def of(self, df: DataFrame, *extra_group_columns: str) -> DataFrame:
        """Aggregate raw rows or partial summaries, preserving column types."""
        agg_exprs = (
            agg_func(name).cast(df.schema[name].dataType).alias(name)
            for name, agg_func in self.combine.items()
        )
        return df.groupBy(*extra_group_columns, *self.by).agg(*agg_exprs)


@dataclass
class StoredTable:
    """A table in ``folder``, created on first write. ``key`` is required only for merges.

    ``part`` is a low-cardinality integer SQL expression used to partition batches, so that a job
    reads only the partitions it affects. A key must never move to another partition. If ``part``
    is unset, all rows are in partition 0.

    With ``summarize``, every batch commits an updated summary of each affected partition.

    Batch IDs must increase, and reusing one raises ``FileExistsError``. With ``skip_repeats``,
    writes are idempotent: a reused ID is treated as a retry of the same batch and skipped.
    """

    folder: Folder
    schema: str
    key: Sequence[str] = ()
    part: str | None = None
    summarize: SummarySpec | None = None
    skip_repeats: bool = False

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return (self.folder / f"batch={batch_id}").exists()

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 for a new table.

        Call this before reading the table for optimistic concurrency control. If another run
        commits that ID first, the write fails instead of adding rows based on a stale read.
        """
        return max(self._batch_numbers(), default=-1) + 1

    def manifests(self) -> dict[int, Manifest]:
        """Return each partition's current manifest without reading any data."""
        return self._version().manifests()

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current version, or the one preceding batch ``before``, isolated from later writes.

        If ``near`` is given, prune the scan to the partitions that its rows would belong to.
        """
        version, parts = self._version(before), None
        if near is not None and self.part and not version.is_empty():
            parts = [part for (part,) in near.select(self._part()).distinct().collect()]
        return self._live_rows(version.manifests(parts)).drop(*_PARTITION_COLUMNS)

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the rows inserted by one or more append batches."""
        paths = [
            f"batch={batch_id}/change=insert"
            for batch_id in batch_ids
            if self.has_batch(batch_id)
        ]
        return self._scan(paths).drop(*_PARTITION_COLUMNS)

    def summary(self) -> DataFrame:
        """Compute ``summarize`` for the whole table from partition summaries, without a data scan."""
        return self.summarize.of(self._part_summaries(self.manifests()))

    def note(self) -> dict:
        """Return the user metadata committed with the latest batch, or an empty dict."""
        latest = self.folder / f"batch={self.next_batch() - 1}"
        return json.loads(latest.read_text(_NOTE)) if (latest / _NOTE).exists() else {}

    def superseded(self) -> list[str]:
        """List the data folders replaced by compaction, so the table owner can expire them.

        Only :meth:`read_batch`, time-travel reads and in-flight reads still use them.
        """
        all_paths = self.folder.glob("batch=*/change=*/part=*")
        # Read manifests after listing, so a concurrent commit is not mistaken for superseded data.
        live_paths = {
            file_set.path
            for manifest in self.manifests().values()
            for file_set in manifest.file_sets
        }
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in live_paths
        ]

    def damaged(self, parts: Iterable[int] | None = None) -> list[str]:
        """List live folders whose files do not match their manifest, optionally only in ``parts``.

        Only file counts and total sizes are compared, so no data file is opened.
        """
        damaged_paths = []
        for manifest in self._version().manifests(parts).values():
            for file_set in manifest.file_sets:
                folder = self.folder / file_set.path
                sizes = folder.file_sizes("*.parquet")
                if (len(sizes), sum(sizes)) != (file_set.files, file_set.size):
                    damaged_paths.append(folder.path)
        return damaged_paths

    def append(
        self, df: DataFrame, batch: int | None = None, note: dict | None = None
    ) -> BatchResult:
        """Append ``df`` without modifying existing rows."""
        return self._commit(self._conform(df), batch, note)

    def merge(
        self,
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        batch: int | None = None,
        note: dict | None = None,
    ) -> BatchResult:
        """Atomically delete the keys in ``deletes_df`` and upsert ``df``.

        ``deletes_df`` must contain the key columns and the columns referenced by ``part``.
        """
        if not self.next_batch():
            return self.append(df, batch, note)
        changes_df = self._conform(df).withColumn("change", F.lit("update"))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(
                *self.key, self._part(), F.lit("delete").alias("change")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._commit(changes_df, batch, note)

    def accumulate(
        self,
        partial_df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch: int,
    ) -> BatchResult:
        """Merge partial aggregates into the stored ones, using one aggregate function per column.

        ``partial_df`` is evaluated twice, first to find the affected partitions.
        """
        combined_df = partial_df.withColumn("touched", F.lit(True)).unionByName(
            self.read(near=partial_df), allowMissingColumns=True
        )
        totals_df = SummarySpec(self.key, {"touched": F.bool_or, **agg_funcs}).of(
            combined_df
        )
        return self.merge(totals_df.filter("touched"), batch=batch)

    def compact(
        self, min_batches: int = 2, sizes: FileSizes = FILE_SIZES
    ) -> dict[int, int]:
        """Compact eligible partitions and return the row count of each.

        A partition is eligible if it spans at least ``min_batches`` batches and has uncompacted
        merges or violates ``sizes``. The new files form a snapshot inside the latest batch, and no
        other partition is read. Compaction fails if an eligible partition has :meth:`damaged`
        files, since rewriting it would permanently mask the corruption.
        """
        batch_id = self.next_batch() - 1
        version = self._version(batch_id + 1)
        eligible = {
            part: manifest
            for part, manifest in version.manifests().items()
            if manifest.batches >= min_batches and not sizes.are_met_by(manifest)
        }
        if not eligible:
            return {}
        if damaged := self.damaged(eligible):
            raise RuntimeError(
                f"files were lost, added or resized in {', '.join(damaged)}"
            )
        live_df = self._live_rows(eligible).drop("batch", "change")
        row_counts = dict(live_df.groupBy("part").count().collect())
        staging = self._pending()
        self._write_sized(live_df, row_counts, staging, sizes)

        snapshot = _snapshot_name(self._snapshot_count(batch_id) + 1)
        staged_df = self._written(staging).withColumn("change", F.lit(snapshot))
        new_file_sets = _collect_file_sets(staged_df, batch_id)
        updated = {
            part: Manifest(new_file_sets[part], old.summary_batch)
            for part, old in eligible.items()
        }
        if any(
            manifest.rows != row_counts.get(part, 0)
            for part, manifest in updated.items()
        ):
            raise RuntimeError(
                f"the files in {staging.path} do not hold the rows that were read"
            )
        version.write_successor(staging, f"batch={batch_id}/change={snapshot}", updated)
        self.publish(staging, batch_id, snapshot=snapshot)
        return {part: manifest.rows for part, manifest in updated.items()}

    def publish(
        self, staging: Folder, batch_id: int, snapshot: str | None = None
    ) -> None:
        """Publish a fully written batch or compaction snapshot by renaming its staging folder."""
        batch_folder = self.folder / f"batch={batch_id}"
        staging.move_to(
            batch_folder / f"change={snapshot}" if snapshot else batch_folder
        )

    def _commit(
        self, df: DataFrame, batch: int | None, note: dict | None
    ) -> BatchResult:
        """Commit ``df`` as a batch, treating its rows as inserts if it has no ``change`` column."""
        next_batch_id = self.next_batch()
        batch_id = next_batch_id if batch is None else batch
        if batch_id < next_batch_id:
            if not self.has_batch(batch_id):
                raise ValueError(
                    f"batch {batch_id} comes after one with a higher number"
                )
            if not self.skip_repeats:
                raise FileExistsError(
                    f"{self.folder.path}/batch={batch_id} already exists"
                )
            return BatchResult(batch_id, 0)

        version = self._version(batch_id)
        staging = self._pending()
        self._write(df, staging)
        parts = {
            int(path.rpartition("=")[2]) for path in staging.glob("change=*/part=*")
        }
        old_manifests, new_file_sets = version.manifests(parts), {}
        if parts:
            staged_df = self._written(staging)
            is_merge = "change" in df.columns
            new_file_sets, _ = run_concurrently(
                self.folder.spark,
                lambda: _collect_file_sets(staged_df, batch_id),
                lambda: self._write_summaries(
                    old_manifests, staged_df, is_merge, staging, batch_id
                ),
            )
        updated = {
            part: Manifest(
                (old_manifests[part].file_sets if part in old_manifests else ())
                + added,
                batch_id,
            )
            for part, added in new_file_sets.items()
        }
        version.write_successor(staging, f"batch={batch_id}", updated)
        if note:
            staging.write_text(_NOTE, json.dumps(note))
        self.publish(staging, batch_id)
        return BatchResult(
            batch_id,
            sum(
                file_set.rows for added in new_file_sets.values() for file_set in added
            ),
        )

    def _write(self, df: DataFrame, target: Folder) -> None:
        partition_columns = ["change", "part"]
        if "change" not in df.columns:
            target = target / "change=insert"
            partition_columns = ["part"]
            if not self.part:
                target = target / "part=0"
                partition_columns = []
                df = df.drop("part")
        if self.part:
            # Rebalance so small partitions get one file and large ones are still split across tasks.
            df = df.hint("rebalance", *partition_columns)
        writer = df.write.option("maxRecordsPerFile", FILE_SIZES.max_rows)
        writer.partitionBy(partition_columns).parquet(target.path)

    def _write_sized(
        self,
        df: DataFrame,
        row_counts: Mapping[int, int],
        target: Folder,
        sizes: FileSizes,
    ) -> None:
        """Write ``df``, hashing each partition's rows into one bucket per target file."""
        file_counts = {
            part: sizes.files_for(count) for part, count in row_counts.items()
        } or {0: 1}
        files_by_part = F.map_from_arrays(
            F.lit(list(file_counts)), F.lit(list(file_counts.values()))
        )
        bucket = F.pmod(
            F.xxhash64(*(self.key or df.columns)), files_by_part[F.col("part")]
        )
        repartitioned_df = df.repartition(sum(file_counts.values()), "part", bucket)
        writer = repartitioned_df.sortWithinPartitions("part", *self.key).write
        writer.option("maxRecordsPerFile", sizes.max_rows).partitionBy("part").parquet(
            target.path
        )

    def _write_summaries(
        self,
        old_manifests: Manifests,
        staged_df: DataFrame,
        is_merge: bool,
        staging: Folder,
        batch_id: int,
    ) -> None:
        """Write updated summaries for the affected partitions.

        Appends update them incrementally. Merges can retract values, so they rescan the live rows.
        """
        if not self.summarize:
            return
        if is_merge:
            base_df = self._unchanged(self._live_rows(old_manifests), staged_df)
        else:
            base_df = self._part_summaries(old_manifests)
        columns = ["part", *self.summarize.by, *self.summarize.combine]
        combined_df = base_df.select(columns).union(
            staged_df.filter("change != 'delete'").select(columns)
        )
        summary_df = self.summarize.of(combined_df, "part").withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        summary_df.write.parquet((staging / _SUMMARY).path)

    def _part_summaries(self, manifests: Manifests) -> DataFrame:
        parts_by_batch = defaultdict(list)
        for part, manifest in manifests.items():
            parts_by_batch[manifest.summary_batch].append(str(part))
        if not parts_by_batch:
            return self._scan([])
        paths = (
            f"{self.folder.path}/batch={batch_id}/{_SUMMARY}"
            for batch_id in parts_by_batch
        )
        predicates = (
            f"batch = {n} AND part IN ({', '.join(parts)})"
            for n, parts in parts_by_batch.items()
        )
        return self._reader().parquet(*paths).filter(" OR ".join(predicates))

    def _live_rows(self, manifests: Manifests) -> DataFrame:
        """Read live rows, applying a merge-on-read join only to partitions with uncompacted merges."""
        append_only, merge_on_read = [], []
        for manifest in manifests.values():
            (merge_on_read if manifest.has_merges else append_only).extend(
                manifest.file_sets
            )
        append_only_df = self._scan(file_set.path for file_set in append_only)
        if not merge_on_read:
            return append_only_df
        stored_df = self._scan(
            file_set.path for file_set in merge_on_read if file_set.change != "delete"
        )
        changes_df = self._scan(
            file_set.path for file_set in merge_on_read if file_set.replaces_rows
        )
        is_newer_change = F.col("stored.batch") < F.col("changes.batch")
        return append_only_df.union(
            self._unchanged(stored_df, changes_df, is_newer_change)
        )

    def _unchanged(
        self, stored_df: DataFrame, changes_df: DataFrame, *conditions: Column
    ) -> DataFrame:
        keys_match = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"changes.{name}"))
            for name in self.key
        ]
        return stored_df.alias("stored").join(
            changes_df.alias("changes"), [*keys_match, *conditions], "left_anti"
        )

    def _version(self, before: int | None = None) -> Version:
        batch_ids = [
            batch_id
            for batch_id in self._batch_numbers()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return Version(self.folder, None)
        commit_path = f"batch={max(batch_ids)}"
        if snapshot_count := self._snapshot_count(max(batch_ids)):
            commit_path += f"/change={_snapshot_name(snapshot_count)}"
        return Version(self.folder, commit_path)

    def _batch_numbers(self) -> list[int]:
        return [int(path.rpartition("=")[2]) for path in self.folder.glob("batch=*")]

    def _snapshot_count(self, batch_id: int) -> int:
        return len(self.folder.glob(f"batch={batch_id}/change=snapshot*"))

    def _pending(self) -> Folder:
        return self.folder / f"_pending/{uuid.uuid4().hex}"

    def _part(self) -> Column:
        return F.expr(f"coalesce(int({self.part or 0}), 0)").alias("part")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with nulls, and add ``part``."""
        return df.to(StructType.fromDDL(self.schema)).select("*", self._part())

    def _reader(self) -> DataFrameReader:
        partition_schema = "batch BIGINT, change STRING, part INT"
        return self.folder.spark.read.schema(f"{self.schema}, {partition_schema}")

    def _written(self, staging: Folder) -> DataFrame:
        return self._reader().parquet(staging.path)

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{relative_path}" for relative_path in relative_paths
        ]
        if not paths:
            return self._reader().parquet().limit(0)
        return self._reader().option("basePath", self.folder.path).parquet(*paths)


def _snapshot_name(ordinal: int) -> str:
    """Return a batch's nth snapshot name, since several compactions can follow one batch."""
    return "snapshot" if ordinal == 1 else f"snapshot{ordinal}"


def _collect_file_sets(
    staged_df: DataFrame, batch: int
) -> defaultdict[int, tuple[FileSet, ...]]:
    """Collect per-partition statistics for new files using only their Parquet footers."""
    row_index = F.col("_metadata.row_index")
    stats_df = staged_df.groupBy("change", "part").agg(
        F.count("*"),
        F.count_if(row_index == 0),
        F.sum(F.when(row_index == 0, F.col("_metadata.file_size"))),
        F.max(row_index) + 1,
    )
    file_sets_by_part = defaultdict(tuple)
    for row in sorted(stats_df.collect()):
        file_sets_by_part[row.part] += (FileSet(batch, *row),)
    return file_sets_by_part
