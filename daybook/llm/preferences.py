"""Formats pairs of chosen and rejected conversations for preference training.

The turns that both share from the start are rendered once, as the prompt. The rest of each is its
completion, with a mask of the characters that a model is trained on. Masks come from the turns'
lengths, so a text that imitates the template cannot move them. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import RANGES_SCHEMA, unique_column_name

UNKNOWN_ROLE = "unknown"

# Appending to an array copies it, so a mask grows by this many turns at a time.
_TURNS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn's role and text, by default as in ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """The turns as one text."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The character ranges ``[start, stop)`` of the trained turns' texts and closing marks."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["at"] + F.length(self._head(turn))
            stop = start + F.length(self._body(turn))
            more = F.array_append(
                state["mask"], F.struct(start.alias("start"), stop.alias("stop"))
            )
            mask = F.when(turn["role"].isin(*self.trained_roles), more).otherwise(
                state["mask"]
            )
            return F.struct(stop.alias("at"), mask.alias("mask"))

        def empty(at: Column) -> Column:
            return F.struct(at.alias("at"), F.array().cast(RANGES_SCHEMA).alias("mask"))

        def advance_many(state: Column, first: Column) -> Column:
            return F.aggregate(
                F.slice(turns, first, _TURNS_PER_BATCH),
                empty(state["at"]),
                advance,
                lambda added: added.withField(
                    "mask", F.concat(state["mask"], added["mask"])
                ),
            )

        firsts = F.sequence(F.lit(1), F.size(turns) + 1, F.lit(_TURNS_PER_BATCH))
        return F.aggregate(firsts, empty(F.lit(0)), advance_many)["mask"]

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))


CHAT_ML = ChatTemplate()


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = CHAT_ML,
    chosen_col: str = "chosen",
    rejected_col: str = "rejected",
) -> DataFrame:
    """Formats rows that hold two lists of turns, each with a ``role`` and a ``text``.

    Adds ``prompt_turns``, ``prompt``, ``chosen_text``, ``chosen_mask``, ``rejected_text``,
    ``rejected_mask`` and ``is_trainable``, which is false unless both masks have a range. So it is
    false for equal conversations and where one only continues the other. A null list or text is
    empty and a null role is ``unknown``. Every row stays one row, however many turns it has and
    however long they are, and an empty table stays empty.
    """
    sides = {side: unique_column_name(pairs, side) for side in ("chosen", "rejected")}
    filled = _fill_turn_nulls(F.col(chosen_col)), _fill_turn_nulls(F.col(rejected_col))
    pairs = pairs.withColumns(dict(zip(sides.values(), filled)))
    agreements = F.array_append(
        F.zip_with(*sides.values(), lambda a, b: a.eqNullSafe(b)), False
    )
    pairs = pairs.withColumn(
        "prompt_turns", (F.array_position(agreements, False) - 1).cast("int")
    )

    rendered = {"prompt": template.render(F.slice(sides["chosen"], 1, "prompt_turns"))}
    for side, turns in sides.items():
        rest = F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
        rendered |= {
            f"{side}_text": template.render(rest),
            f"{side}_mask": template.mask(rest),
        }
    trainable = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return (
        pairs.withColumns(rendered)
        .withColumn("is_trainable", trainable)
        .drop(*sides.values())
    )


def format_preference_turns(
    turns: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """As :func:`format_preferences`, from one row per turn to one row per ``pair_id``.

    The input has ``pair_id``, ``is_chosen``, ``turn``, ``role`` and ``text``. Turns go by number,
    role and text, nulls first, and a repeated row counts once. Null is a pair id like any other,
    and a turn with a null ``is_chosen`` belongs to both sides.

    The turns are shuffled once, after each task has dropped its repeats. All that ever meets in
    one place is what the result has in one row: a single training example.
    """

    def side(is_chosen: bool) -> Column:
        is_own = ~F.col("is_chosen").eqNullSafe(not is_chosen)
        return F.sort_array(
            F.collect_set(F.when(is_own, F.struct("turn", "role", "text")))
        )

    pairs = turns.groupBy("pair_id").agg(
        side(True).alias("chosen"), side(False).alias("rejected")
    )
    return format_preferences(pairs, template).drop("chosen", "rejected")


def _fill_turn_nulls(turns: Column) -> Column:
    def filled(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(turns, filled), F.array())
