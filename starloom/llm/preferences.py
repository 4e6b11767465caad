"""Format preference pairs for training, using only Spark SQL functions.

A pair consists of a chosen and a rejected conversation. Their common prefix of turns is rendered once as the prompt.
The remaining turns on each side form its completion, with a loss mask marking the characters the assistant wrote.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.rows import record, with_columns_evaluated_once
from starloom.llm.texts import sanitize_text

SIDES = ("chosen", "rejected")
ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing` and `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in `text` by inserting a zero-width space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(
                text,
                F.lit(marker),
                F.lit(f"{marker[:1]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
            )
        return text

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(self._head(turn), self._body(turn), F.lit(self.separator))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of the rendered turns, covering each assistant text and its closing marker."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            spans = F.when(
                turn["role"] == ASSISTANT,
                F.array_append(acc["spans"], record(start=start, end=end)),
            )
            return record(
                offset=end + len(self.separator), spans=spans.otherwise(acc["spans"])
            )

        initial = record(
            offset=0, spans=F.array().cast("array<struct<start: int, end: int>>")
        )
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _head(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self.defuse(turn["role"]), F.lit(self.after_role)
        )

    def _body(self, turn: Column) -> Column:
        return F.concat(self.defuse(turn["text"]), F.lit(self.closing))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of `pair_id`, `side` (`chosen` or `rejected`), `turn`, `role` and `text` as training examples.

    Returns `shared_turns`, the `prompt`, both completions, `chosen_mask` and `rejected_mask`. Masks are spans of code
    point offsets into their completion, end exclusive. `status` is `ok`, `identical` if the sides are equal, or
    `no_answer` if either completion has no assistant turn.

    A pair normally produces one row with `part` 0. So that no conversation has to fit in a single task, turns numbered
    `turns_per_part` and above go into additional parts, whose prompts and completions continue from the previous part.
    Masks and status are computed per part.

    Identical rows are deduplicated. Distinct rows with the same turn number are all kept, ordered by role and text,
    and null turn numbers sort first. A null text is treated as empty and a null role as `unknown`. Rows with a null
    `pair_id` or an invalid side are dropped, and other columns are ignored. Empty input produces empty output.
    """
    role = F.coalesce("role", F.lit("unknown"))
    numbered_message = record(
        turn=F.col("turn"), message=record(role=role, text=sanitize_text())
    )
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part")
    side_messages = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, numbered_message)))[
            "message"
        ]
        for side in SIDES
    )
    parts = (
        turns.select("pair_id", "side", "turn", "role", "text")
        .where(F.isnotnull("pair_id") & F.col("side").isin(*SIDES))
        .groupBy("pair_id", part)
        .agg(*side_messages)
        .toDF("pair_id", "part", *SIDES)
    )

    turns_equal = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    shared_turns = (
        F.when(F.col("after_fork"), 0)
        .otherwise(F.array_position(turns_equal, False) - 1)
        .cast("int")
    )
    parts = with_columns_evaluated_once(
        parts.join(_get_parts_after_divergence(parts), ["pair_id", "part"], "left"),
        {"shared_turns": shared_turns},
    )

    completions = {
        side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in SIDES
    }
    chosen, rejected = completions.values()
    both_answered = F.array_contains(chosen["role"], ASSISTANT) & F.array_contains(
        rejected["role"], ASSISTANT
    )
    status = (
        F.when(F.size(chosen) + F.size(rejected) == 0, "identical")
        .when(both_answered, "ok")
        .otherwise("no_answer")
    )
    return parts.select(
        *("pair_id", "part", status.alias("status"), "shared_turns"),
        template.render(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _get_parts_after_divergence(parts: DataFrame) -> DataFrame:
    """Return the parts after the first one where the sides differ. Their turns never count as shared, even if equal."""
    divergences = parts.select(
        "pair_id",
        "part",
        F.when(F.col("chosen") != F.col("rejected"), F.col("part")).alias("at"),
    )
    is_after_divergence = F.col("part") > F.min("at").over(
        Window.partitionBy("pair_id")
    )
    return divergences.select(
        "pair_id", "part", is_after_divergence.alias("after_fork")
    ).where("after_fork")
