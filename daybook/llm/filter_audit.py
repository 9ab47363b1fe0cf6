"""Filter overlap audit: what each document filter removes at each step of every filter ordering.

The texts are scanned once and reduced to one staged table of failing ids per filter. Everything
else is computed by joins on ids. The documents that pass a prefix of an ordering come from a
left-anti join with the table of each filter in it. Left-semi joins then find those that the next
filter removes, the failing documents already removed, and the labelled ones among the removed.

Only the set of filters in a prefix matters, so the 600 steps of five filters need 32 prefixes, each
encoded as a bitmask. Documents that pass every filter are only counted. The rest are partitioned by
id before being exploded per prefix, so the exploded rows are never shuffled, and no part, text or
id can cause task skew.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import stage, stage_result

# Seven filters have 5,040 orderings, which produce 35,280 rows per part.
MAX_FILTERS = 7

_STEPS_SCHEMA = "ARRAY<STRUCT<filter_order: STRING, step: INT, filter: STRING, prefix: INT, bit: INT>>"
_NO_FILTER = 0


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that fails a document if one with a smaller id has the same ``value``.

    Duplicates are detected across the whole table, even if the other document is filtered out. Null
    ids sort last, rows with the same id are not duplicates of each other, and null values are equal.
    """

    value: Column


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: Column,
    labelled: Mapping[str, DataFrame] | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per ``part`` value, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions; a null condition passes. ``filter_order`` joins
    the names, separated by ``>`` unless all are single characters. The document counts per part are:

    - ``kept``: remaining after the step. ``removed``: dropped by the step's ``filter``.
    - ``redundant``: fail that filter but were dropped earlier. ``unique_fails``: fail only that filter.
    - ``<name>_lost``: dropped at the step, with an id that occurs at least once in ``labelled[name]``.
    - ``shapley``: the filter's ``removed`` summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value.

    Every row counts as a document regardless of length, including duplicates and rows with a null
    id, which never match a label. A null ``part`` forms its own group. Empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    labelled = {
        name: df.select(id_col).toDF("id") for name, df in (labelled or {}).items()
    }

    def compute_counts() -> DataFrame:
        return _IdTables(docs, list(filters.values()), part, labelled, id_col).counts()

    def lookup_count(measure: str, prefix: Column, bit: Column) -> Column:
        key = F.struct(
            F.lit(measure).alias("measure"), prefix.alias("prefix"), bit.alias("bit")
        )
        return F.coalesce(F.try_element_at("counts", key), F.lit(0))

    entries = F.collect_list(F.struct(F.struct("measure", "prefix", "bit"), "count"))
    counts_by_part = (
        stage_result(compute_counts)
        .groupBy("part")
        .agg(F.map_from_entries(entries).alias("counts"))
    )
    prefix = F.col("prefix")
    bit = F.col("bit")
    no_filter = F.lit(_NO_FILTER)
    steps = F.inline(
        F.from_json(
            F.lit(json.dumps(_build_permutation_steps(list(filters)))), _STEPS_SCHEMA
        )
    )
    report = counts_by_part.select("*", steps).select(
        "part",
        "filter_order",
        "step",
        "filter",
        (
            lookup_count("clean", no_filter, no_filter)
            + lookup_count("kept", prefix + bit, no_filter)
        ).alias("kept"),
        lookup_count("removed", prefix, bit).alias("removed"),
        lookup_count("redundant", prefix, bit).alias("redundant"),
        lookup_count("removed", 2 ** len(filters) - 1 - bit, bit).alias("unique_fails"),
        *(
            lookup_count(f"{name}_lost", prefix, bit).alias(f"{name}_lost")
            for name in labelled
        ),
    )
    return report.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
    )


def _build_permutation_steps(names: list[str]) -> list[dict]:
    """List every step of every ordering, with its filter's ``bit`` and the preceding ``prefix`` mask."""
    bits = {name: 1 << index for index, name in enumerate(names)}
    separator = "" if all(len(name) == 1 for name in names) else ">"
    return [
        {
            "filter_order": separator.join(order),
            "step": position + 1,
            "filter": name,
            "prefix": sum(bits[earlier] for earlier in order[:position]),
            "bit": bits[name],
        }
        for order in permutations(names)
        for position, name in enumerate(order)
    ]


class _IdTables:
    """Staged tables of the row ids that fail each filter and that match each label.

    Documents are identified by a surrogate key, ``row``, so their own ids may be duplicated or null.
    """

    def __init__(
        self,
        docs: DataFrame,
        filters: list[Column | DuplicateFilter],
        part: Column,
        labelled: Mapping[str, DataFrame],
        id_col: str,
    ):
        filters_by_bit = {
            1 << index: doc_filter for index, doc_filter in enumerate(filters)
        }
        outcomes = (
            _evaluate_filter(doc_filter).alias(f"outcome_{bit}")
            for bit, doc_filter in filters_by_bit.items()
        )
        evaluated = docs.select(
            F.col(id_col).alias("id"), part.alias("part"), *outcomes
        )
        evaluated = stage(evaluated.withColumn("row", F.monotonically_increasing_id()))

        def stage_failing_ids(bit: int) -> DataFrame:
            df = evaluated.rows.select(
                "row", "id", F.col(f"outcome_{bit}").alias("outcome")
            )
            is_duplicate_filter = isinstance(filters_by_bit[bit], DuplicateFilter)
            return stage(
                (
                    _find_duplicate_rows(df)
                    if is_duplicate_filter
                    else df.filter("outcome")
                ).select("row")
            ).rows

        def stage_labelled_ids(ids: DataFrame) -> DataFrame:
            return stage(
                evaluated.rows.join(ids.hint("merge"), "id", "left_semi").select("row")
            ).rows

        tables = run_concurrently(
            docs.sparkSession,
            *(partial(stage_failing_ids, bit) for bit in filters_by_bit),
            *(partial(stage_labelled_ids, ids) for ids in labelled.values()),
        )
        tagged_failures = (
            ids.withColumn("failed", F.lit(bit))
            for bit, ids in zip(filters_by_bit, tables)
        )
        self.docs = evaluated.rows.select("row", "part")
        self.failing = dict(zip(filters_by_bit, map(_with_shuffle_hash_hint, tables)))
        self.failures = _with_shuffle_hash_hint(
            reduce(DataFrame.union, tagged_failures)
        )
        self.labelled = dict(
            zip(labelled, map(_with_shuffle_hash_hint, tables[len(filters_by_bit) :]))
        )

    def counts(self) -> DataFrame:
        """Return the document ``count`` per ``part``, ``measure``, ``prefix`` and filter ``bit``."""
        clean_docs = _exclude_ids(self.docs, self.failures)
        failing_docs = _within(self.docs, self.failures)
        prefixes = F.explode(F.sequence(F.lit(0), F.lit(sum(self.failing))))
        doc_prefixes = failing_docs.withColumn("prefix", prefixes)
        retained = self._surviving(doc_prefixes)
        removed = self._failing_next(retained)
        no_filter = F.lit(_NO_FILTER)
        measures = {
            "clean": clean_docs.withColumns({"prefix": no_filter, "bit": no_filter}),
            "kept": retained.withColumn("bit", no_filter),
            "removed": removed,
            "redundant": self._failing_next(self._gone(doc_prefixes)),
            **{
                f"{name}_lost": _within(removed, ids)
                for name, ids in self.labelled.items()
            },
        }
        counts = (
            df.groupBy("part", "prefix", "bit")
            .count()
            .withColumn("measure", F.lit(measure))
            for measure, df in measures.items()
        )
        return reduce(DataFrame.union, counts)

    def _surviving(self, doc_prefixes: DataFrame) -> DataFrame:
        """Return the rows whose document passes every filter in their ``prefix``."""
        for bit, ids in self.failing.items():
            doc_prefixes = _exclude_ids(
                doc_prefixes, ids, _has_bit(F.col("prefix"), bit)
            )
        return doc_prefixes

    def _gone(self, doc_prefixes: DataFrame) -> DataFrame:
        """Return the rows whose document fails at least one filter in their ``prefix``."""
        return _within(
            doc_prefixes, self.failures, _has_bit(F.col("prefix"), F.col("failed"))
        )

    def _failing_next(self, doc_prefixes: DataFrame) -> DataFrame:
        """Pair each row with the ``bit`` of every filter outside its ``prefix`` that it fails."""
        candidates = doc_prefixes.withColumn(
            "bit", F.explode(F.lit(list(self.failing)))
        )
        candidates = candidates.filter(~_has_bit(F.col("prefix"), F.col("bit")))
        return _within(
            candidates, self.failures, _has_bit(F.col("bit"), F.col("failed"))
        )


def _evaluate_filter(doc_filter: Column | DuplicateFilter) -> Column:
    """Return the failure condition, or a 128-bit digest of the value for a duplicate filter."""
    if isinstance(doc_filter, DuplicateFilter):
        return F.unhex(F.sha2(doc_filter.value.cast("string"), 256).substr(1, 32))
    return doc_filter


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have the same ``outcome`` as a row with a smaller ``id``."""
    min_ids = df.groupBy("outcome").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    min_ids = min_ids.filter((F.col("copies") > 1) & F.isnotnull("first"))
    joined = lookup_join(df, min_ids, ["outcome"], load="copies", spread_by="row")
    return joined.filter(~F.col("id").eqNullSafe(F.col("first")))


def _with_shuffle_hash_hint(ids: DataFrame) -> DataFrame:
    """Rename ``row`` to ``hit`` and hint a shuffle hash join to avoid sorting."""
    return ids.withColumnRenamed("row", "hit").hint("shuffle_hash")


def _has_bit(mask: Column, bit: Column | int) -> Column:
    return mask.bitwiseAND(bit) != 0


def _within(df: DataFrame, ids: DataFrame, *extra_conditions: Column) -> DataFrame:
    return df.join(ids, [F.col("row") == F.col("hit"), *extra_conditions], "left_semi")


def _exclude_ids(df: DataFrame, ids: DataFrame, *extra_conditions: Column) -> DataFrame:
    return df.join(ids, [F.col("row") == F.col("hit"), *extra_conditions], "left_anti")
