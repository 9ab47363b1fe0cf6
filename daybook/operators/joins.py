"""Joins that handle data skew, where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import stage

# A lookup table is broadcast only if its measured row count and uncompressed size fit these limits.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

ROWS_PER_LANE = 10_000
MAX_SALT_BUCKETS = 16_384
_HOT_KEY_THRESHOLD_BUCKETS = 10
# Any key outside the 100,000 most frequent holds less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# Maximum Bloom filter size, in 64-bit words.
MAX_BLOOM_FILTER_WORDS = 2_000_000


class Lookup:
    """A lookup table aggregated from a fact table and joined back to it on null-safe keys.

    The table is materialized and measured on construction. Small tables are broadcast; larger
    ones use :func:`salted_join`, with the ``load`` column as the estimated row count per key.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], load: str):
        staged = stage(df, compress=False)
        self.rows = staged.rows
        self.count = staged.count
        self.on = on
        self.load = load
        self.is_small = (
            staged.count <= BROADCAST_MAX_ROWS and staged.size() <= BROADCAST_MAX_BYTES
        )

    def join(
        self,
        facts: DataFrame,
        spread_by: str,
        how: str = "inner",
        loads: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table with an inner, left, semi or anti join.

        Pass ``loads`` computed from ``facts`` if it may have hot keys this table doesn't reflect.
        """
        if self.is_small:
            return null_safe_join(facts, F.broadcast(self.rows), self.on, how)
        if loads is None:
            loads = self.rows.select(*self.on, F.col(self.load).alias("load"))
        return salted_join(
            facts, self.rows, self.on, loads=loads, spread_by=spread_by, how=how
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    load: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(lookup, on, load).join(facts, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    loads: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join facts to a lookup table, salting hot keys to reduce skew.

    ``loads`` has the join keys and a ``load`` column: the estimated joined row count per key.
    A hot key's facts are assigned to salt buckets by the hash of ``spread_by``, and its lookup
    rows are replicated to each bucket; other keys use a single bucket. Only the hashes and
    bucket counts of at most ``MAX_HOT_KEYS`` keys are broadcast.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    required_buckets = F.least(
        F.ceil(F.max("load") / ROWS_PER_LANE), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = (
        loads.filter(F.col("load") > ROWS_PER_LANE)
        .groupBy(key_hash)
        .agg(required_buckets.alias("_lanes"))
        .orderBy(F.desc("_lanes"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_lane"))

    salted = with_salt(facts, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return null_safe_join(salted, replicated.hint("merge"), [*on, "_lane"], how).drop(
        "_lane"
    )


def split_hot_keys(
    df: DataFrame, sizes: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` group fits in a single task and rows with hot keys.

    ``sizes`` has the row count of each key in its ``load`` column.
    """
    hot_keys = Lookup(
        sizes.filter(F.col("load") > ROWS_PER_LANE * _HOT_KEY_THRESHOLD_BUCKETS),
        [key],
        "load",
    )
    return hot_keys.join(df, spread_by, "anti"), hot_keys.join(df, spread_by, "semi")


def apply_bloom_filter(
    facts: DataFrame, keys: DataFrame, on: Sequence[str], count: int
) -> DataFrame:
    """Keep all facts that match ``keys``, plus some false positives, using a Bloom filter.

    The filter is sized for about ``count`` keys, up to a limit, and broadcast to avoid shuffling
    the facts.
    """
    key_hash = F.xxhash64(*on)
    num_words = min(count // 4 + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words)).alias("_word")
    positions = (
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int") for shift in (0, 6)
    )
    bit_a, bit_b = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = facts.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(mask) == mask).select(*facts.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
