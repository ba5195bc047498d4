"""Formatting of preference pairs: two conversations that part after a common beginning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a turn is written. ``{role}`` stands for the speaker.
TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """One row for each conversation: its turns in order, repeated rows once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def _rendered(turns: Column) -> Column:
    """``array<struct<text, learn>>``: the pieces of each turn; only an assistant's words are learnt from."""
    start, end = TURN_START.split("{role}")

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(start), t["role"], F.lit(end))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learn")),
                       F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == "assistant").alias("learn")))

    return F.flatten(F.transform(turns, pieces))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions for each conversation of which there are two versions.

    Both inputs hold turns ``(conv_id, turn, role, text)``. The longest run of first turns
    that the two versions share, in role and text, is rendered once as ``prompt``. What
    follows is rendered as ``chosen`` and ``rejected``. Beside each, ``chosen_mask`` and
    ``rejected_mask`` list the stretches ``(start, length)``, in characters, that a model
    learns from: the words of assistants, with the mark that ends them.

    Turns are compared by their order, not their numbers. Null roles and texts count as
    empty, repeated rows as one, and turns that share a number follow each other by role
    and text. A conversation with one version, or with two equal ones, expresses no
    preference and gives no row, and neither do turns without a ``conv_id``. If one version
    is the beginning of the other, its completion is empty. Other columns are ignored.
    """
    both = _turns(chosen, "c").join(_turns(rejected, "r"), "conv_id")
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    parted = both.withColumn("shared", F.array_position(same, False).cast("int") - 1).where("shared >= 0")

    def after(turns: str) -> Column:
        return _rendered(F.slice(turns, F.col("shared") + 1, F.size(turns) + 1))

    pieces = parted.select("conv_id", F.col("shared").alias("prompt_turns"), _rendered(F.slice("c", F.lit(1), F.col("shared"))).alias("p"),
                           after("c").alias("c"), after("r").alias("r"))
    return pieces.select("conv_id", "prompt_turns", F.array_join("p.text", "").alias("prompt"),
                         F.array_join("c.text", "").alias("chosen"), _mask("c").alias("chosen_mask"),
                         F.array_join("r.text", "").alias("rejected"), _mask("r").alias("rejected_mask"))


def _mask(pieces: str) -> Column:
    """The stretches of the joined pieces that are learnt from."""
    # Each learnt piece is one stretch; where it starts is the length of all pieces before it.
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        n = F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), n.alias("length")))
        return F.struct((state["at"] + n).alias("at"),
                        F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, begin, add, lambda state: state["spans"])
