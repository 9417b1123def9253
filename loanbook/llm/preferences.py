"""Formats preference pairs for training: one prompt and two masked completions.

The turns that the chosen and the rejected conversation share at their start are the
prompt, rendered once. What follows is the completion of each side. Output has one row per
rendered turn, so a conversation of any length is spread over tasks; ``assemble`` joins
the turns of conversations that fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

HEAD, TAIL = "<|im_start|>{role}\n", "<|im_end|>\n"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    head: str = HEAD,
    tail: str = TAIL,
    trained_role: str = "assistant",
) -> DataFrame:
    """Rows (pair id, part, turn, text, mask_start, mask_end); part is prompt, chosen or rejected.

    The prompt is the longest run of first turns that both sides have with equal role and
    text. Each turn is rendered as ``head``, its text and ``tail``. Characters ``mask_start``
    to ``mask_end`` of a row are trained on: the text and end mark of ``trained_role`` turns
    in completions, nothing (null) elsewhere. Of rows that repeat a turn the smallest stays;
    rows without an id or a turn number belong to no conversation and are left out. A null
    role or text renders as empty. Equal conversations give a prompt only, and a conversation
    on one side only has no prompt.
    """
    turn = F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    side = lambda df, name: df.select(F.col(id_col).alias("pair"), F.col(turn_col).alias("turn"), F.lit(name).alias("side"), turn.alias("said"))
    rows = side(chosen, "chosen").union(side(rejected, "rejected")).dropna(subset=["pair", "turn"])
    of = lambda name: F.min(F.when(F.col("side") == name, F.col("said"))).alias(name)
    turns = rows.groupBy("pair", "turn").agg(of("chosen"), of("rejected"))

    parting = turns.filter(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair").agg(F.min("turn").alias("parting"))
    parting = stored(parting)  # read back, so that Spark can split a conversation with very many turns
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    parted = turns.join(parting, "pair", "left").select("pair", "turn", F.explode(parts).alias("p")).filter("p.said is not null")

    role, text = F.coalesce("p.said.role", F.lit("")), F.coalesce("p.said.text", F.lit(""))
    before, after = head.split("{role}")
    opening = F.concat(F.lit(before), role, F.lit(after))
    trained: Column = (F.col("p.part") != "prompt") & (role == trained_role)
    rendered = F.concat(opening, text, F.lit(tail))
    return parted.select(
        F.col("pair").alias(id_col),
        "p.part",
        F.col("turn").alias(turn_col),
        rendered.alias("text"),
        F.when(trained, F.length(opening)).alias("mask_start"),
        F.when(trained, F.length(rendered)).alias("mask_end"),
    )


def assemble(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per pair: ``prompt``, ``chosen`` and ``rejected`` text, each completion with its mask.

    ``chosen_mask`` and ``rejected_mask`` are arrays of (start, end) characters to train on.
    Every conversation has to fit in a row; drop longer ones before, or train on the turns.
    """
    row = F.struct(turn_col, "text", "mask_start", "mask_end")
    sides = {name: F.array_sort(F.collect_list(F.when(F.col("part") == name, row))) for name in ("prompt", "chosen", "rejected")}
    pairs = formatted.groupBy(id_col).agg(*[c.alias(n) for n, c in sides.items()])

    def masks(rows: str) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def add(s: Column, r: Column) -> Column:
            span = F.array(F.struct((s["at"] + r["mask_start"]).alias("start"), (s["at"] + r["mask_end"]).alias("end")))
            return F.struct((s["at"] + F.length(r["text"])).alias("at"), F.when(r["mask_start"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], span)).alias("spans"))

        return F.aggregate(rows, empty, add)["spans"]

    joined = {n: F.array_join(F.col(n)["text"], "") for n in sides}
    return pairs.select(id_col, *[c.alias(n) for n, c in joined.items()], masks("chosen").alias("chosen_mask"), masks("rejected").alias("rejected_mask"))
