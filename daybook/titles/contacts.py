"""Extract people and organisations from titles and aggregate the time spent with each.

Names are extracted using context and capitalisation, as in "Reunião com Ana Lima". They are then
matched against all titles ignoring case, accents and punctuation, which also finds
"REUNIAO COM ANA LIMA". Contacts with the same name are merged, and misspellings count separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import seconds_between, to_hours
from daybook.functions.words import spelling_key
from daybook.operators.joins import Lookup, apply_bloom_filter
from daybook.operators.quality import most_frequent
from daybook.sources.scratch import stage

# Portuguese function words excluded from names, honorifics, and job title stems.
_FUNCTION_WORDS = "A|As|Com|Da|Das|De|Do|Dos|E|Em|Na|No|O|Os|Para|Sobre"
_HONORIFIC = r"(?:(?:[oa] )?(?:Sr|Sra|Dr|Dra|Prof|Profa)\. )?"
_ROLE = (
    "(?:Assessor|Chefe|Conselheir|Coordenador|Deputad|Diretor|Embaixador|Gerente|Governador|"
    r"Ministr|Ouvidor|Prefeit|President|Procurador|Secretári|Senador|Superintendente)[aeo]?\b"
)

_WORD_END = r"(?![\p{L}\p{M}\p{N}])"
_NAME_WORD = rf"(?!(?:{_FUNCTION_WORDS}){_WORD_END}|{_ROLE})\p{{Lu}}\p{{M}}*+\p{{Ll}}[\p{{L}}\p{{M}}'’-]*+"
_PERSON = rf"{_NAME_WORD}(?: (?:d[aeo]s? )?{_NAME_WORD}){{1,4}}"
_ORGANISATION = rf"{_NAME_WORD}(?: (?:d[aeo]s? |& )?{_NAME_WORD}){{0,4}}"
_ACRONYM = rf"(?:\p{{Lu}}\p{{M}}*+){{3,15}}{_WORD_END}"
_MEETING_PREFIX = (
    rf"(?:\bcom|\b[Tt]elefonema (?:para|de)|\b[Rr]ecebe) {_HONORIFIC}(?:[oa] {_ROLE} )?"
)
_VISIT_PREFIX = r"\b(?:Visita|Entrevista)(?: \p{Ll}+)? (?:à|ao)"

# Regex patterns by contact type. The first capture group is the name.
PORTUGUESE_CONTACT_PATTERNS = {
    "person": (
        rf"{_MEETING_PREFIX}({_PERSON})",
        rf"{_MEETING_PREFIX}{_PERSON}(?:, {_PERSON}){{0,20}} e ({_PERSON})",
        rf"(?:^[^\p{{L}}\p{{N}}]*|; ){_HONORIFIC}({_PERSON}), {_ROLE}",
    ),
    "organisation": (
        rf" (?:d[ao]|com [ao]|com|à|ao) ({_ACRONYM})(?! \p{{Lu}}{{2}})",
        rf"(?:\bcom [ao]|{_VISIT_PREFIX}) (?!\p{{L}}+\. )({_ORGANISATION})",
    ),
}

_TOTAL_COLUMNS = ("meeting_count", "seconds", "first_date", "last_date")


def time_by_contact(
    activities: DataFrame,
    patterns: Mapping[str, Sequence[str]] = PORTUGUESE_CONTACT_PATTERNS,
) -> DataFrame:
    """Return the meeting count, hours, and first and last date per ``contact`` and schedule.

    Each contact uses its most frequent spelling and type. An activity counts once, in full, for
    every contact it mentions; names nested in a longer match are ignored. Hours are signed, as in
    the other reports.
    """
    activity_date = F.col("begin_ts").cast("date")
    titles = stage(
        activities.filter(F.col("title").isNotNull())
        .groupBy("schedule_id", "title")
        .agg(
            F.count("*").alias("meeting_count"),
            F.sum(seconds_between(F.col("begin_ts"), F.col("end_ts"))).alias("seconds"),
            F.min(activity_date).alias("first_date"),
            F.max(activity_date).alias("last_date"),
        )
        .withColumn("words", F.split(spelling_key(F.col("title")), " "))
        .withColumn(
            "title_key", F.unhex(F.md5(F.concat_ws(" ", "schedule_id", "title")))
        )
    ).rows
    name_lookup = Lookup(
        extract_names(titles, patterns), ["contact_key"], "cued_meetings"
    )
    return (
        _find_mentions(titles, name_lookup)
        .groupBy("contact", "contact_kind", "schedule_id")
        .agg(
            F.sum("meeting_count").alias("meeting_count"),
            to_hours(F.sum("seconds")).alias("hours"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def extract_names(
    titles: DataFrame, patterns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the names that match ``patterns`` in any ``title``, weighted by ``meeting_count``."""

    def extract_matches(kind: str, pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all("title", F.lit(pattern), 1),
            lambda name: F.struct(
                name.alias("contact"), F.lit(kind).alias("contact_kind")
            ),
        )

    matches = F.concat(
        *(
            extract_matches(kind, pattern)
            for kind in patterns
            for pattern in patterns[kind]
        )
    )
    return (
        titles.withColumn("title", F.regexp_replace("title", r"[\s\p{Z}]+", " "))
        .select(F.explode(F.array_distinct(matches)).alias("name"), "meeting_count")
        .groupBy("name")
        .agg(F.sum("meeting_count").alias("uses"))
        .withColumn("contact_key", spelling_key(F.col("name.contact")))
        .groupBy("contact_key")
        .agg(
            most_frequent("name", "uses").alias("name"),
            F.sum("uses").alias("cued_meetings"),
        )
    )


def _find_mentions(titles: DataFrame, name_lookup: Lookup) -> DataFrame:
    """Return totals per title and mentioned contact, checking only n-gram sizes of known names."""
    ngram_lengths = name_lookup.rows.agg(
        F.collect_set(F.size(F.split("contact_key", " ")))
    ).first()[0]
    start, length = F.col("start"), F.col("length")
    ngrams = (
        titles.withColumn(
            "length", F.explode(F.lit(sorted(ngram_lengths)).cast("array<int>"))
        )
        .filter(length <= F.size("words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .withColumn("contact_key", F.array_join(F.slice("words", start, length), " "))
        .drop("title", "words")
    )
    if not name_lookup.is_small:
        ngrams = apply_bloom_filter(
            ngrams, name_lookup.rows, name_lookup.on, name_lookup.count
        )
    key_counts = ngrams.groupBy("contact_key").agg(F.count("*").alias("load"))
    span = F.struct(start, (start + length).alias("stop"), length, "name")

    def is_outermost(inner: Column) -> Column:
        return ~F.exists(
            "spans",
            lambda outer: (outer["length"] > inner["length"])
            & (outer["start"] <= inner["start"])
            & (outer["stop"] >= inner["stop"]),
        )

    return (
        name_lookup.join(ngrams, spread_by="title_key", loads=key_counts)
        .groupBy("schedule_id", "title_key", *_TOTAL_COLUMNS)
        .agg(F.collect_list(span).alias("spans"))
        .select(
            "*", F.inline(F.array_distinct(F.filter("spans", is_outermost)["name"]))
        )
    )
