"""Preference examples in chat format: one prompt, and a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _turn), "")


def _turn(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{TURN_END}\n"))


def _trained(turns: Column, role: str) -> Column:
    """Where the rendered turns hold what the model is to learn: the texts of `role` with their end marks."""
    nothing = F.array().cast("array<struct<start: int, end: int>>")

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.char_length(_turn(turn))
        start = state["at"] + F.char_length(turn["role"]) + len(TURN_START) + 1
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["role"] == role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])


def preference_examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """pair_id, prompt_turns, prompt, and for chosen and rejected the completion and its trained spans.

    turns has pair_id, side (`chosen` or `rejected`), turn, role and text. The
    prompt is the longest run of turns with which both conversations begin. The
    spans count characters of the completion, end exclusive; everything outside
    them is masked. Turns are ordered by turn, role and text; repeated rows
    count once; a null role is `user`, a null text empty. A pair with one side
    only has an empty prompt and an empty other completion. Marks within texts
    are left as they are, so a tokenizer must read texts as ordinary text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {s: F.array_sort(F.collect_set(F.when(F.col("side") == s, turn))).alias(s) for s in ("chosen", "rejected")}
    pairs = turns.groupBy("pair_id").agg(*sides.values())
    content = {s: F.transform(s, lambda t: F.struct(t["role"], t["text"])) for s in sides}
    pairs = pairs.select("pair_id", *[c.cast("array<struct<role: string, text: string>>").alias(s) for s, c in content.items()])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    common = F.coalesce(F.array_position(equal, False).cast("int") - 1, shorter)
    common = F.when(F.array_contains(equal, False), common).otherwise(shorter)
    pairs = pairs.withColumn("prompt_turns", common)
    rest = {s: F.slice(s, F.col("prompt_turns") + 1, F.size(s)) for s in sides}
    columns = [c for s in sides for c in (_rendered(rest[s]).alias(s), _trained(rest[s], role).alias(f"{s}_trained"))]
    return pairs.select("pair_id", "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        *columns)
