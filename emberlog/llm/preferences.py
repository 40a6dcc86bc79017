"""Preference examples: one prompt and two masked completions from two versions of a conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

#: Only what this role says is learned.
LEARNED_ROLE = "assistant"
#: A longer conversation continues in further rows, so no row grows without bound.
TURNS_PER_ROW = 1024
LAST_TURN = 2**63 - 1


def rendered(turn: Column) -> Column:
    """A turn as text, in two parts with the flag whether they are learned: who speaks, and what."""
    role = F.coalesce(turn["role"], F.lit("unknown"))
    return F.array(
        F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n")).alias("text"), (role == LEARNED_ROLE).alias("learn")))


def preference_examples(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """``(pair_id, part, common_turns, prompt, chosen, rejected, chosen_mask, rejected_mask)``.

    ``turns`` holds ``pair_id, side, turn, role, text``, where ``side`` is
    chosen or rejected; other columns aren't read. The turns that both sides
    begin with are the prompt; from the first turn on that differs or is missing
    on one side, each side's turns are its completion. A mask lists the
    completion's stretches in order: how many characters, and whether they are
    learned. Sides that are equal throughout have empty completions.

    Turns are compared by number. Repeated rows count once; different rows of
    one side with the same number all stay, by role and text. A null number comes last,
    a null role is rendered as unknown, a null text as empty. A null
    ``pair_id`` is a pair like any other. ``part`` is 0 but for turns numbered
    from ``turns_per_row`` on, which continue in parts 1, 2 and so on.
    """
    said = F.struct("role", "text")
    sides = [F.sort_array(F.collect_set(F.when(F.col("side") == side, said))).alias(side) for side in ("chosen", "rejected")]
    aligned = stored(turns.select("pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"), "side", "role", "text")
                     .where("side in ('chosen', 'rejected')").groupBy("pair_id", "turn").agg(*sides), "turns")
    parting = aligned.where("chosen <> rejected").groupBy(F.col("pair_id").alias("its_pair")).agg(F.min("turn").alias("parting"))
    known = aligned.join(parting, F.col("pair_id").eqNullSafe(F.col("its_pair")), "left").withColumn(
        "common", F.coalesce(F.col("turn") < F.col("parting"), F.lit(True)))

    def parts(side: str, common: bool) -> Column:
        """The rendered parts of a row's turns, in order."""
        pieces = F.collect_list(F.when(F.col("common") == common, F.struct("turn", F.flatten(F.transform(side, rendered)).alias("parts"))))
        return F.flatten(F.sort_array(pieces)["parts"])

    text = lambda pieces: F.array_join(F.col(pieces)["text"], "")
    mask = lambda pieces: F.transform(pieces, lambda p: F.struct(F.length(p["text"]).alias("chars"), p["learn"].alias("learn")))
    part = F.when(F.col("turn") == LAST_TURN, F.lit(None)).otherwise(F.floor(F.col("turn") / turns_per_row))
    return (known.groupBy("pair_id", F.greatest(F.coalesce(part, F.lit(0)), F.lit(0)).cast("long").alias("part"))
            .agg(F.count_if("common").alias("common_turns"), parts("chosen", True).alias("p"), parts("chosen", False).alias("c"), parts("rejected", False).alias("r"))
            .select("pair_id", "part", "common_turns", text("p").alias("prompt"), text("c").alias("chosen"), text("r").alias("rejected"),
                    mask("c").alias("chosen_mask"), mask("r").alias("rejected_mask")))
