"""Title similarity search: nearest neighbours, similar pairs and families.

Three optimizations avoid an all-pairs comparison:

* Titles with identical weights on all shared terms (terms that also occur in other titles) are
  interchangeable, such as spelling variants or a template with a serial number. They are
  deduplicated into a *profile*, which is searched once.
* Prefix filtering: terms are ordered from rare to common. The cosine of two profiles is at most
  the product of their suffix norms at the first term they share, so candidates only need to be
  generated from rare terms (Bayardo, Ma and Srikant, WWW 2007; Anastasiu and Karypis,
  ICDE 2014).
* For a *hot* term (one with a long posting list), each profile is reduced to the terms it shares
  with others in that list. Instances of a template with several placeholders then become
  equivalent, and a top-k or connectivity search only needs to compare against the best of them.
  This is quadratic in title length for a long title with many hot terms, so such *wide* profiles
  are searched separately.

For non-hot terms, and also for hot terms when all pairs are requested, cosines are computed in the
task that generates the candidate, so the many dissimilar pairs are neither shuffled nor written.

For the remaining hot terms, the neighbour search lowers the threshold in steps and drops each
title once it has enough neighbours. All of the above is exact. Only the approximate pair search
can miss pairs: it uses locality-sensitive hashing (LSH) for large posting lists.
"""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.concurrency import run_concurrently
from daybook.functions.times import to_hours
from daybook.operators import joins
from daybook.operators.activities import with_duration
from daybook.operators.components import connected_components
from daybook.operators.joins import Lookup, lookup_join, salted_join, apply_bloom_filter
from daybook.operators.numbering import number_rows
from daybook.session import task_count
from daybook.sources.scratch import Staged, stage
from daybook.titles.bands import band_keys, band_shape
from daybook.titles.corpus import Corpus, shared_weights, round_for_ranking
from daybook.titles.meetings import (
    MAX_INLINE_TERMS,
    ENTRY_COLUMNS,
    inline_vectors,
    find_candidate_pairs,
    find_similar_pairs,
    count_comparisons,
    deduplicate_pairs,
    prefix_entries,
    slice_count,
    tiled_cosines,
)

_SHARED_VECTOR_COLUMNS = ["shared_ids", "shared_raw", "length"]
_SIDES = ("one", "other")
_SORT_PREFIX_LENGTH = 100

# Cosines are compared at six decimals, so the bounds allow for rounding error.
_ROUNDING_TOLERANCE = 1e-6

# A term with more than CROWD profiles is hot, and a profile in more than HUB_PAIRS pairs is a hub
# (a skewed join key). Both settings affect performance only, never results.
CROWD = 16
HUB_PAIRS = 10_000
# A profile is wide if it exceeds both of these counts of terms and hot posting lists. The norm of
# its top-weighted terms is used to prune short candidates. These settings do not affect results.
WIDE_TERMS = 96
WIDE_POSTING_LISTS = 16
_TOP_WEIGHTED_TERMS = 8
# The neighbour search steps down through these thresholds if hot terms would otherwise need more
# than COMPARISONS_PER_PROFILE comparisons per profile. This does not affect results either.
LEVELS = (0.9, 0.8, 0.7, 0.6)
COMPARISONS_PER_PROFILE = 16

# In the approximate search, a posting list is eligible for LSH if it needs more than BANDED_CHECKS
# comparisons and its mean cosine is below LOOSE_SHARE times the threshold.
BANDED_CHECKS = 100_000
LOOSE_SHARE = 0.6
# Computing, writing and shuffling a band key costs at least as much as this many comparisons.
_COMPARISONS_PER_BAND_KEY = 8
_BANDS_PER_TASK = (20_000, 5_000_000)


class Profiles:
    """The profiles of a corpus that can reach ``threshold``, each identified by a title id.

    ``links`` contains all similar pairs. If ``wanted`` is set it may omit some, but it preserves
    connectivity and includes that many nearest neighbours per profile. ``candidates`` contains
    the pairs materialized during the search, whether or not they reach the threshold.
    """

    def __init__(self, corpus: Corpus, threshold: float, wanted: int | None = None):
        if not _ROUNDING_TOLERANCE < threshold <= 1:
            raise ValueError("the threshold must be a positive cosine")
        self.threshold, self.wanted = threshold, wanted
        self.bound = threshold - _ROUNDING_TOLERANCE
        self._titles = corpus.titles.select("title", "title_id")
        self._longest_title = corpus.longest_title
        self._vectors = corpus.vectors.rows.filter(
            _intra_profile_cosine() >= self.bound**2
        )
        self._profiles = stage(
            self._vectors.groupBy(*_SHARED_VECTOR_COLUMNS).agg(
                F.min("title_id").alias("profile"), F.count("*").alias("members")
            ),
            most_members=F.zeroifnull(F.max("members")),
            most_terms=F.zeroifnull(F.max(F.array_size("shared_ids"))),
        )
        self._hubs: DataFrame | None = None
        entries = prefix_entries(self._profiles.rows, self.bound)
        self.members, terms = run_concurrently(
            entries.sparkSession,
            self._find_members,
            lambda: self._meeting_terms(entries),
        )
        pair_dfs = self._search(entries, terms)
        verified = reduce(DataFrame.union, pair_dfs)
        is_similar = F.col("cosine") >= threshold
        self.candidates = verified.select("a", "b").distinct()
        inter_profile = (
            deduplicate_pairs(verified.filter(is_similar))
            if len(pair_dfs) > 1
            else verified
        )
        self.links = inter_profile.union(self._within()).filter(is_similar)

    def join_at(
        self, pairs: DataFrame, join_key: str, salt_column: str, right: DataFrame
    ) -> DataFrame:
        """Join pairs to per-profile rows on the endpoint ``join_key``, salting hub profiles."""
        if self._hubs is None:
            return pairs.join(right, join_key)
        loads = self._hubs.toDF(join_key, "load")
        return salted_join(pairs, right, [join_key], loads=loads, spread_by=salt_column)

    def join_members(
        self, left: DataFrame, right: DataFrame, salt_column: str, power: int = 1
    ) -> DataFrame:
        """Join on ``profile``, salting the profiles for which ``members ** power`` is large."""
        if self._profiles.measures["most_members"] ** power <= joins.ROWS_PER_LANE:
            return left.join(right.hint("merge"), "profile")
        loads = self._profiles.rows.select(
            "profile", F.pow("members", power).alias("load")
        )
        return salted_join(left, right, ["profile"], loads=loads, spread_by=salt_column)

    def _search(self, entries: DataFrame, terms: Staged) -> list[DataFrame]:
        """Return pairs with their ``cosine`` for non-hot terms, hot terms and wide profiles."""
        cold_entries = prefix_entries(
            self._profiles.rows, self.bound, with_vectors=True
        )
        cold_entries = apply_bloom_filter(
            cold_entries,
            terms.rows.filter(~F.col("is_crowded")),
            ["term_id"],
            terms.count,
        )
        cold_entries, entry_count = (
            cold_entries.withColumn("slices", F.lit(1)),
            terms.measures["roomy"],
        )
        if not terms.measures["crowds"]:
            return [self._compare(cold_entries, entry_count)]

        spark = entries.sparkSession
        hot_terms = Lookup(terms.rows.filter("is_crowded"), ["term_id"], "size")
        cold_pairs, hot_entries = run_concurrently(
            spark,
            lambda: self._compare(
                hot_terms.join(cold_entries, "profile", "anti"), entry_count
            ),
            lambda: stage(hot_terms.join(entries, "profile").filter("is_needed")),
        )
        if not hot_entries.count:
            return [cold_pairs]
        self._in_crowds = apply_bloom_filter(
            self._profiles.rows, hot_entries.rows, ["profile"], hot_entries.count
        )
        wide_profiles = self._wide(hot_entries.rows)
        if not (wide_profiles and wide_profiles.count):
            return [
                cold_pairs,
                self._search_crowds(self._narrowed(hot_entries.rows), cold_pairs),
            ]
        pruned_entries, wide_pairs = run_concurrently(
            spark,
            lambda: self._narrowed(
                wide_profiles.join(hot_entries.rows, "term_id", "anti")
            ),
            lambda: self._wide_pairs(wide_profiles, hot_entries.rows),
        )
        return [cold_pairs, self._search_crowds(pruned_entries, cold_pairs), wide_pairs]

    def _meeting_terms(self, entries: DataFrame) -> Staged:
        """Stage the terms that are hot or needed for candidate generation.

        The ``crowds`` metric counts hot terms; ``roomy`` counts the entries of non-hot terms.

        A term cannot be the first shared term of a similar pair if it always follows the same
        term, or if all its entries have a small suffix norm. When all pairs are requested, a short
        posting list is cheaper to compare directly than to prune.
        """
        previous_varies = F.min("previous") != F.max("previous")
        size_limit = CROWD if self.wanted else min(CROWD**2, math.isqrt(BANDED_CHECKS))
        size_limit = F.when(F.max("remaining") > MAX_INLINE_TERMS, CROWD).otherwise(
            size_limit
        )
        terms = entries.groupBy("term_id").agg(
            F.count("*").alias("size"),
            (previous_varies & (F.max("left") >= math.sqrt(self.bound))).alias(
                "is_needed"
            ),
            (F.count("*") > size_limit).alias("is_crowded"),
        )
        is_hot = F.col("is_crowded")
        return stage(
            terms.filter(is_hot | F.col("is_needed")),
            crowds=F.count_if(is_hot),
            roomy=F.zeroifnull(F.sum(F.when(~is_hot, F.col("size")))),
        )

    def _search_crowds(
        self, hot_entries: DataFrame, cold_pairs: DataFrame
    ) -> DataFrame:
        """Return hot-term pairs with their ``cosine``. ``cold_pairs`` come from non-hot terms."""
        if not self.wanted:
            sizes = Lookup(_count_entries_by_term(hot_entries), ["term_id"], "load")
            slices = slice_count(F.col("load"))
            entry_count = sizes.rows.agg(
                F.zeroifnull(F.sum(F.col("load") * slices))
            ).first()[0]
            sliced = sizes.join(hot_entries, "profile").withColumn("slices", slices)
            return self._compare(
                sliced.join(inline_vectors(self._in_crowds), "profile"), entry_count
            )
        targets, comparisons = run_concurrently(
            hot_entries.sparkSession,
            lambda: stage(self._leaders(hot_entries)).rows,
            lambda: count_comparisons(hot_entries, hot_entries, self.bound),
        )
        return self._seek(hot_entries, targets, comparisons, cold_pairs)

    def _seek(
        self,
        queries: DataFrame,
        targets: DataFrame,
        comparisons: Staged,
        cold_pairs: DataFrame,
    ) -> DataFrame:
        """Generate and score candidate pairs between hot-term ``queries`` and ``targets``."""
        return self._verify(
            find_candidate_pairs(queries, targets, self.bound, comparisons)
        )

    def _find_members(self) -> DataFrame:
        """Return every ``title`` with its ``title_id`` and ``profile``."""
        keys = [
            F.xxhash64(F.lit(seed), *_SHARED_VECTOR_COLUMNS).alias(f"key_{seed}")
            for seed in range(2)
        ]
        multi_member = self._profiles.rows.filter(F.col("members") > 1)
        grouped = lookup_join(
            self._vectors.select(*keys, "title_id"),
            multi_member.select(*keys, "profile", "members"),
            ["key_0", "key_1"],
            load="members",
            spread_by="title_id",
        )
        remapped = grouped.filter(F.col("title_id") != F.col("profile"))
        remapped = remapped.select("title_id", "profile", F.lit(1).alias("load"))
        titles = lookup_join(
            self._titles,
            remapped,
            ["title_id"],
            load="load",
            spread_by="title_id",
            how="left",
        ).drop("load")
        return stage(
            titles.withColumn("profile", F.coalesce("profile", "title_id"))
        ).rows

    def _compare(self, entries: DataFrame, entry_count: int) -> DataFrame:
        """Compare all entries of each term and return the pairs with their ``cosine``."""
        is_unscored = F.col("cosine").isNull()
        pairs = find_similar_pairs(entries, self.bound, entry_count)
        pairs = pairs.withColumn("cosine", round_for_ranking(F.col("cosine")))
        staged = self._stage_pairs(pairs, open=F.count_if(is_unscored))
        if not staged.measures["open"]:
            return staged.rows
        verified = self._verify(staged.rows.filter(is_unscored).drop("cosine"))
        return staged.rows.filter(~is_unscored).union(stage(verified).rows)

    def _stage_pairs(self, pairs: DataFrame, **metrics: Column) -> Staged:
        """Stage profile pairs and record hub profiles for later salted joins."""
        staged = stage(pairs, **metrics)
        if staged.count > HUB_PAIRS:
            counts = _pair_endpoints(staged.rows).groupBy("profile").count()
            hubs = stage(counts.filter(F.col("count") > HUB_PAIRS))
            if hubs.count:
                self._hubs = (
                    hubs.rows if self._hubs is None else self._hubs.union(hubs.rows)
                )
        return staged

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compute the ``cosine`` of each profile pair by joining in both vectors."""
        staged = self._stage_pairs(pairs)
        joined = staged.rows
        vector = F.map_from_arrays("shared_ids", "shared_raw")
        vectors = _prefilter_by_pairs(self._profiles.rows, staged).select(
            "profile", vector, "length"
        )
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            endpoint_vectors = vectors.toDF(
                endpoint, f"vector_{endpoint}", f"length_{endpoint}"
            )
            joined = self.join_at(joined, endpoint, other_endpoint, endpoint_vectors)

        def multiply_weights(_: Column, x: Column, y: Column) -> Column:
            return F.zeroifnull((x / F.col("length_a")) * (y / F.col("length_b")))

        products = F.map_zip_with("vector_a", "vector_b", multiply_weights)
        cosine = F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)
        return joined.select("a", "b", round_for_ranking(cosine).alias("cosine"))

    def _within(self) -> DataFrame:
        """Return a self-pair for each profile with more than one member."""
        multi_member = self._profiles.rows.filter(F.col("members") > 1)
        return multi_member.select(
            "profile", "profile", round_for_ranking(_intra_profile_cosine())
        )

    def _wide(self, hot_entries: DataFrame) -> Lookup | None:
        """Find the wide profiles, each with the norm of its top-weighted terms as ``heaviest``."""
        if self._profiles.measures["most_terms"] <= WIDE_TERMS:
            return None
        long_entries = hot_entries.filter(
            F.col("remaining") > WIDE_TERMS - WIDE_POSTING_LISTS
        )
        frequent_profiles = (
            long_entries.groupBy("profile")
            .count()
            .filter(F.col("count") > WIDE_POSTING_LISTS)
        )
        term_count = F.size("shared_ids").alias("terms")
        top_weights = F.slice(
            F.sort_array(shared_weights(), asc=False), 1, _TOP_WEIGHTED_TERMS
        )
        long_profiles = self._profiles.rows.filter(term_count > WIDE_TERMS)
        stats = long_profiles.select(
            "profile", term_count, F.sqrt(_squared_norm(top_weights)).alias("heaviest")
        )
        return Lookup(stats.join(frequent_profiles, "profile"), ["profile"], "count")

    def _wide_pairs(self, wide_profiles: Lookup, hot_entries: DataFrame) -> DataFrame:
        """Return the hot-term candidate pairs of wide profiles, with their ``cosine``.

        A candidate shares at most its remaining terms, and the wide profile's top weights give an
        upper bound on their contribution.
        """
        queries = wide_profiles.join(hot_entries, "term_id")
        term_stats = queries.groupBy("term_id").agg(
            F.max("heaviest").alias("heaviest"), F.max("size").alias("load")
        )
        matched = lookup_join(
            hot_entries, term_stats, ["term_id"], load="load", spread_by="profile"
        )
        term_ratio = F.greatest(F.col("remaining") / _TOP_WEIGHTED_TERMS, F.lit(1.0))
        upper_bound = F.col("heaviest") * F.sqrt(term_ratio) * F.col("left")
        targets = stage(
            matched.filter(upper_bound >= self.bound).select(*ENTRY_COLUMNS)
        ).rows
        comparisons = count_comparisons(queries, targets, self.bound)
        pairs = stage(
            find_candidate_pairs(queries, targets, self.bound, comparisons)
        ).rows
        scored = tiled_cosines(
            pairs,
            self._profiles.rows,
            wide_profiles.rows.agg(F.sum("terms")).first()[0],
        )
        return stage(
            scored.withColumn("cosine", round_for_ranking(F.col("cosine")))
        ).rows

    def _narrowed(self, entries: DataFrame) -> DataFrame:
        """Prune from each entry the terms that no other profile in its posting list contains.

        Entries with the same ``kind`` then differ only by a scale factor, given by their weight.
        """
        suffix = F.slice(
            F.arrays_zip("shared_ids", "shared_raw"), -F.col("remaining"), "remaining"
        )
        ratio = F.col("later") / F.element_at("shared_raw", -F.col("remaining"))
        terms = (
            entries.join(self._in_crowds, "profile")
            .select("*", F.inline(suffix).alias("later_id", "later"))
            .select("term_id", "profile", "weight", "later_id", ratio.alias("ratio"))
        )
        square = F.col("ratio") ** 2
        term_hash = F.xxhash64("later_id", F.rint(F.col("ratio") * 1e9))
        # A singleton term's aggregate identifies its profile, so it is subtracted without a join.
        singleton_terms = (
            terms.groupBy("term_id", "later_id")
            .agg(
                F.count("*").alias("holders"),
                *(F.max(n).alias(n) for n in ("profile", "ratio")),
            )
            .filter(F.col("holders") == 1)
            .select("term_id", "profile", F.lit(None), -square, term_hash)
        )
        return stage(
            terms.select(
                "term_id",
                "profile",
                "weight",
                square.alias("square"),
                term_hash.alias("mark"),
            )
            .union(singleton_terms)
            .groupBy("term_id", "profile")
            .agg(
                F.max("weight").alias("weight"),
                (
                    F.max("weight") * F.sqrt(F.greatest(F.sum("square"), F.lit(0.0)))
                ).alias("left"),
                F.bit_xor("mark").alias("kind"),
            )
            .filter(F.col("left") >= self.bound)
        ).rows

    def _leaders(self, hot_entries: DataFrame) -> DataFrame:
        """Return the entries not provably dominated by ``wanted`` others of the same ``kind``.

        An entry is dominated by one with equal weight and an earlier title, or by one with a weight
        so much larger that rounding cannot tie their cosines. Titles are compared by prefix to
        avoid copying long text to every entry; a precomputed rank breaks the few remaining ties.
        """
        titles = self.members.select("profile", "title")
        is_long = F.length("title") > _SORT_PREFIX_LENGTH
        ranked = titles.filter(~is_long).withColumn("rank", F.lit(0))
        if self._longest_title > _SORT_PREFIX_LENGTH:
            ranked = ranked.unionByName(
                number_rows(titles.filter(is_long), ["title"], "rank")
            )
        sort_key = F.struct(
            F.left("title", F.lit(_SORT_PREFIX_LENGTH)).alias("beginning"), "rank"
        )
        sort_keys = ranked.groupBy("profile").agg(F.min(sort_key).alias("name"))
        tie_group = F.xxhash64("term_id", "kind", F.rint(F.col("weight") * 1e12))
        keyed_entries = hot_entries.join(sort_keys, "profile").withColumn(
            "level", tie_group
        )
        weight_bucket = F.floor(
            -F.log("weight") * self.bound / (2 * _ROUNDING_TOLERANCE)
        )
        window = Window.partitionBy("term_id", "kind").orderBy("grade")
        dominating_count = F.count("*").over(
            window.rangeBetween(Window.unboundedPreceding, -2)
        )
        return (
            _top_n_per_group(keyed_entries, self.wanted, "level", F.col("name"))
            .withColumn("grade", weight_bucket)
            .withColumn("place", F.dense_rank().over(window))
            .filter(F.col("place") <= self.wanted + 1)
            .withColumn("beaten_by", dominating_count)
            .filter(F.col("beaten_by") < self.wanted)
            .select(*ENTRY_COLUMNS)
        )


class NearestProfiles(Profiles):
    """Profiles whose ``links`` only need to include the ``wanted`` nearest neighbours of each.

    In a dense corpus, most profiles find enough neighbours at a high threshold, where there are few
    candidates, and stop early. The rest continue at the next threshold, using the lowest cosine in
    their current top k as a lower bound.
    """

    def _seek(
        self,
        queries: DataFrame,
        targets: DataFrame,
        comparisons: Staged,
        cold_pairs: DataFrame,
    ) -> DataFrame:
        if (
            comparisons.measures["total"]
            <= COMPARISONS_PER_PROFILE * self._profiles.count
        ):
            return super()._seek(queries, targets, comparisons, cold_pairs)

        known_pairs, pair_dfs = cold_pairs, []
        for level in (
            *(cutoff for cutoff in LEVELS if cutoff > self.threshold),
            self.threshold,
        ):
            bound = level - _ROUNDING_TOLERANCE
            comparisons = count_comparisons(queries, targets, bound)
            pairs = find_candidate_pairs(queries, targets, bound, comparisons)
            pair_dfs.append(
                stage(self._verify(pairs.join(known_pairs, ["a", "b"], "anti"))).rows
            )
            known_pairs = known_pairs.union(pair_dfs[-1])
            if level > self.threshold:
                pending = stage(self._unfilled(queries, known_pairs, level))
                if not pending.count:
                    break
                queries = pending.rows
        return reduce(DataFrame.union, pair_dfs)

    def _unfilled(
        self, queries: DataFrame, known_pairs: DataFrame, level: float
    ) -> DataFrame:
        """Return queries with fewer than ``wanted`` pairs at ``level``, with a cosine ``floor``."""
        endpoints = known_pairs.select(
            F.explode(F.array("a", "b")).alias("profile"), "cosine"
        )
        kth_cosines = (
            _top_n_per_group(endpoints, self.wanted, "profile", F.desc("cosine"))
            .groupBy("profile")
            .agg(F.when(F.count("*") == self.wanted, F.min("cosine")).alias("worst"))
        )
        pending = queries.join(kth_cosines, "profile", "left").filter(
            F.zeroifnull("worst") < level
        )
        return pending.select(
            *ENTRY_COLUMNS, (F.col("worst") - _ROUNDING_TOLERANCE).alias("floor")
        )


class BandedProfiles(Profiles):
    """Profiles whose ``links`` may miss a few similar pairs within large posting lists.

    Profiles from all large, low-similarity posting lists are compared through one set of LSH bands
    instead, provided that needs fewer comparisons and the band keys cost less than the comparisons
    they replace. A list of similar titles would collide in every band, so it is searched exactly.
    """

    def __init__(self, corpus: Corpus, threshold: float, seed: int):
        self.seed = seed
        super().__init__(corpus, threshold)

    def _search_crowds(
        self, hot_entries: DataFrame, cold_pairs: DataFrame
    ) -> DataFrame:
        comparisons = count_comparisons(hot_entries, hot_entries, self.bound)
        lsh_terms = comparisons.measures["most"] > BANDED_CHECKS and self._loose(
            hot_entries, comparisons
        )
        banded = None
        if lsh_terms and lsh_terms.count:
            lsh_entries = lsh_terms.join(
                hot_entries, "profile", "semi", _count_entries_by_term(hot_entries)
            )
            banded = self._banded(
                lsh_entries, comparisons.measures["total"] / _COMPARISONS_PER_BAND_KEY
            )
        if banded is not None:
            unbanded = lsh_terms.join(
                hot_entries, "profile", "anti", _count_entries_by_term(hot_entries)
            )
            combined = _union_entries(banded, unbanded)
            combined_comparisons = count_comparisons(combined, combined, self.bound)
            if combined_comparisons.measures["total"] < comparisons.measures["total"]:
                lsh_pairs = self._seek(banded, banded, combined_comparisons, cold_pairs)
                return lsh_pairs.union(super()._search_crowds(unbanded, cold_pairs))
        return super()._search_crowds(hot_entries, cold_pairs)

    def _loose(self, hot_entries: DataFrame, comparisons: Staged) -> Lookup:
        """Find large posting lists with a low mean cosine (the squared norm of their centroid)."""
        large_lists = Lookup(
            comparisons.rows.filter(F.col("checks") > BANDED_CHECKS),
            ["term_id"],
            "checks",
        )
        members = large_lists.join(
            hot_entries, "profile", "semi", _count_entries_by_term(hot_entries)
        )
        term_weights = F.arrays_zip("shared_ids", shared_weights())
        squared_norms = (
            members.join(self._in_crowds, "profile")
            .select("term_id", F.inline(term_weights).alias("id", "value"))
            .groupBy("term_id", "id")
            .agg(F.sum("value").alias("total"))
            .groupBy("term_id")
            .agg(F.sum(F.col("total") ** 2).alias("square"))
        )
        is_dissimilar = (
            F.col("square") / F.col("load") ** 2 < LOOSE_SHARE * self.threshold
        )
        return Lookup(
            squared_norms.join(_count_entries_by_term(hot_entries), "term_id").filter(
                is_dissimilar
            ),
            ["term_id"],
            "load",
        )

    def _banded(self, entries: DataFrame, max_keys: float) -> DataFrame | None:
        """Index the profiles of ``entries`` by LSH band key, with bound-based pruning disabled.

        Return None if that needs more than ``max_keys`` keys, as the exact search is then cheaper.
        """
        members = stage(self._in_crowds.join(entries, "profile", "semi"))
        shape = band_shape(members.count, self.threshold)
        if members.count * shape[1] > max_keys:
            return None
        num_tasks = task_count(
            entries.sparkSession, members.count * shape[1], *_BANDS_PER_TASK
        )
        keys = F.explode(
            band_keys("profile", "shared_ids", shared_weights(), shape, self.seed)
        )
        banded = members.rows.repartition(num_tasks).select(
            keys, "profile", F.lit(1.0), F.lit(1.0)
        )
        return stage(banded.toDF(*ENTRY_COLUMNS)).rows


def similar_titles(
    activities: DataFrame,
    stop_words: Collection[str],
    threshold: float = 0.5,
    limit: int = 5,
) -> DataFrame:
    """Return the nearest neighbours of each distinct title, breaking ties lexicographically.

    All members of a profile share one neighbour list. It holds one extra entry in case a member
    appears in its own list.
    """
    profiles = NearestProfiles(
        Corpus(activities, stop_words), threshold, wanted=limit + 1
    )
    members = profiles.members
    top_members = _top_n_per_group(
        members, limit + 1, "profile", F.col("title")
    ).select(F.col("profile").alias("other"), F.col("title").alias("neighbour"))
    directions = F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
    directed_links = profiles.links.select(
        "cosine", F.explode(directions).alias("ends")
    ).select(
        "cosine", F.get("ends", 0).alias("profile"), F.get("ends", 1).alias("other")
    )
    candidates = profiles.join_at(directed_links, "other", "profile", top_members)
    candidate = F.struct(-F.col("cosine"), "neighbour", "cosine")
    neighbour_lists = (
        _top_n_per_group(
            candidates, limit + 1, "profile", F.desc("cosine"), F.col("neighbour")
        )
        .groupBy("profile")
        .agg(F.sort_array(F.collect_list(candidate)).alias("options"))
    )
    neighbours = F.slice(
        F.filter("options", lambda x: x["neighbour"] != F.col("title")), 1, limit
    )
    return (
        profiles.join_members(members, neighbour_lists, "title_id")
        .select("title", F.posexplode(neighbours).alias("position", "option"))
        .select(
            "title",
            (F.col("position") + 1).alias("neighbour_rank"),
            "option.neighbour",
            "option.cosine",
        )
    )


def similar_title_pairs(
    activities: DataFrame, stop_words: Collection[str], threshold: float = 0.7
) -> DataFrame:
    """Return all title pairs whose cosine reaches the threshold, with ``title_a < title_b``."""
    return _expand_to_title_pairs(Profiles(Corpus(activities, stop_words), threshold))


def approx_similar_title_pairs(
    activities: DataFrame,
    stop_words: Collection[str],
    threshold: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Approximate :func:`similar_title_pairs`, with exact cosines and no false positives.

    A pair can only be missed if its rarest shared term has a large posting list. The probability is
    about 2% at the threshold and far lower above it. Titles with identical terms are never missed.
    The result is deterministic for a given input and seed.
    """
    return _expand_to_title_pairs(
        BandedProfiles(Corpus(activities, stop_words), threshold, seed)
    )


def title_families(
    activities: DataFrame, stop_words: Collection[str], threshold: float = 0.7
) -> DataFrame:
    """Group titles into families (connected components of similar pairs) and total their time."""
    profiles = Profiles(Corpus(activities, stop_words), threshold, wanted=1)
    components = connected_components(profiles.links).withColumnRenamed(
        "node", "profile"
    )
    title_components = profiles.join_members(
        profiles.members.drop("title"), components, "title_id"
    )
    titles = stage(
        with_duration(activities)
        .filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("activity_id").alias("title_id"),
            F.count("*").alias("copies"),
            F.sum("seconds").alias("seconds"),
        )
        .join(title_components, "title_id", "left")
        .select("title", "copies", "seconds", F.col("component").alias("family"))
    ).rows
    clustered = titles.filter(F.col("family").isNotNull())
    families = clustered.groupBy("family").agg(
        F.min("title").alias("family_title"),
        F.count("*").alias("family_size"),
        F.sum("copies").alias("family_activities"),
        to_hours(F.sum("seconds")).alias("family_hours"),
    )
    joined = lookup_join(
        clustered, families, ["family"], load="family_size", spread_by="title"
    )
    # Most titles are singleton families, whose totals need no shuffle.
    singletons = titles.filter(F.col("family").isNull()).select(
        "title", "title", F.lit(1), "copies", to_hours(F.col("seconds"))
    )
    return joined.drop("copies", "seconds", "family").union(singletons)


def _expand_to_title_pairs(profiles: Profiles) -> DataFrame:
    """Expand profile pairs into pairs of their member titles."""
    staged = stage(profiles.links)
    members = _prefilter_by_pairs(profiles.members, staged)
    titles_a, titles_b = (
        members.select("profile", F.col("title").alias(name)) for name in _SIDES
    )
    links = staged.rows.withColumn("profile", F.col("a"))
    joined_a = profiles.join_members(titles_a, links, "one", power=2).withColumn(
        "profile", F.col("b")
    )
    title_pairs = profiles.join_members(joined_a, titles_b, "one", power=2)
    return title_pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least(*_SIDES).alias("title_a"),
        F.greatest(*_SIDES).alias("title_b"),
        "cosine",
    )


def _pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("profile"))


def _prefilter_by_pairs(df: DataFrame, pairs: Staged) -> DataFrame:
    """Drop most rows whose ``profile`` is in no pair, using a Bloom filter to avoid a shuffle."""
    return apply_bloom_filter(
        df, _pair_endpoints(pairs.rows), ["profile"], 2 * pairs.count
    )


def _union_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select(*ENTRY_COLUMNS).union(right.select(*ENTRY_COLUMNS))


def _count_entries_by_term(entries: DataFrame) -> DataFrame:
    return entries.groupBy("term_id").agg(F.count("*").alias("load"))


def _intra_profile_cosine() -> Column:
    """Return the cosine between two different titles of the same profile."""
    return _squared_norm(shared_weights())


def _squared_norm(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x * x)


def _top_n_per_group(
    df: DataFrame, limit: int, group_key: str, *order_by: Column
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )
