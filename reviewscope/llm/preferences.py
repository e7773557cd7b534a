"""Format pairs of preferred and rejected conversations for preference training.

Both conversations of a pair usually share their first turns. The longest run
of turns that they have in common is rendered once, as the prompt; what follows
in each is its completion, with the parts that training may learn from: what
the assistant says, not what the user says in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END + "\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _learned_spans(turns: Column) -> Column:
    """``[start, end)`` in characters of the rendered turns, for each turn of the assistant: its text and end mark."""
    head = F.length(F.lit(TURN_START)) + 1
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        text_at = seen["at"] + head + F.length(turn["role"])
        text_end = text_at + F.length(turn["text"]) + F.length(F.lit(TURN_END))
        span = F.array(F.struct(text_at.cast("int").alias("start"), text_end.cast("int").alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((text_end + 1).cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training example per pair, from ``turns (pair_id, preferred boolean, turn, role, text)``.

    Returns ``pair_id, shared_turns, prompt, chosen, rejected, chosen_learned,
    rejected_learned``; the last two list the character spans of the completion
    that count in training. Turns are taken in the order of ``turn``; repeated
    rows count once. A null role is ``unknown``, a null text is empty, and turn
    marks inside a text are broken up so that they can't end a turn. If both
    conversations are the same, or one of them is missing, the completion that
    isn't there is empty. An example is as long as its two conversations; turns
    of different pairs are never gathered together.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(?=im_(start|end)\|>)", "< |")
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), text.alias("text"))
    sides = turns.groupBy("pair_id").agg(*(
        F.array_distinct(F.array_sort(F.collect_list(F.when(side, turn)))).alias(name)
        for name, side in (("_chosen", F.col("preferred")), ("_rejected", ~F.col("preferred")))))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size(same))
    rest = lambda name: F.slice(F.col(name), F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    split = sides.withColumn("shared_turns", shared).select(
        "pair_id", "shared_turns", F.slice("_chosen", F.lit(1), F.col("shared_turns")).alias("_prompt"),
        rest("_chosen").alias("_chosen"), rest("_rejected").alias("_rejected"))
    return split.select("pair_id", "shared_turns", _joined(F.col("_prompt")).alias("prompt"), _joined(F.col("_chosen")).alias("chosen"),
                        _joined(F.col("_rejected")).alias("rejected"), _learned_spans(F.col("_chosen")).alias("chosen_learned"),
                        _learned_spans(F.col("_rejected")).alias("rejected_learned"))
