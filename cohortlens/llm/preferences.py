"""Format preference pairs for training: one prompt, two masked completions.

A pair is a chosen and a rejected conversation. The turns that both share from the start
are the prompt, rendered once. The turns after the first difference are the two completions.
Only what the assistant says is learned from: its texts, with their end marks, are listed as
spans of each completion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|{}|>\n", "<|end|>\n"


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (conversations.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
            .select("conv_id", "turn", role.alias("role"), text.alias("text")).distinct()
            .withColumn("side", F.lit(side)))


def _rendered(turns: Column, side: str) -> tuple[Column, Column]:
    """The text of one side's turns, and the spans (start, end) in it that are learned from."""
    own = F.filter(turns, lambda t: t["side"] == side)
    head = lambda t: F.format_string(START.replace("{}", "%s"), t["role"])
    parts = F.transform(own, lambda t: F.struct(
        F.length(head(t)).alias("head"), F.length(F.concat(t["text"], F.lit(END))).alias("body"), (t["role"] == "assistant").alias("learned")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["head"]
        end = start + part["body"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform(own, lambda t: F.concat(head(t), t["text"], F.lit(END))), "")
    return text, F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Join two tables of turns (conv_id, turn, role, text) into one row for each conv_id in either.

    Returns conv_id, n_shared (turns of the prompt), prompt, chosen, rejected, chosen_learned and
    rejected_learned (spans in code points, end exclusive). Equal rows count once; a turn number
    given twice with other texts is two turns, ordered by role and text. Null roles and texts
    are empty, and turns without a conv_id or number belong to no conversation. Equal
    conversations leave both completions empty; a missing side has an empty completion.
    """
    # Each turn is reduced to the sides that have it, so the first difference is a plain minimum.
    sides = (_turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
             .groupBy("conv_id", "turn", "role", "text").agg(F.array_sort(F.collect_set("side")).alias("sides")))
    order = F.struct("turn", "role", "text")
    turn = F.struct("turn", "role", "text", "sides")
    rows = sides.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.min(F.when(F.size("sides") < 2, order)).alias("split"))
    differs = lambda t: F.col("split").isNotNull() & (F.struct(t["turn"], t["role"], t["text"]) >= F.col("split"))
    shared = F.filter("turns", lambda t: ~differs(t))
    after = F.flatten(F.transform(F.filter("turns", differs), lambda t: F.transform(
        t["sides"], lambda side: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"), side.alias("side")))))
    rows = rows.select("conv_id", F.transform(shared, lambda t: F.struct(
        t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"), F.lit("both").alias("side"))).alias("shared"), after.alias("after"))
    good, bad = _rendered(F.col("after"), "chosen"), _rendered(F.col("after"), "rejected")
    return rows.select("conv_id", F.size("shared").alias("n_shared"), _rendered(F.col("shared"), "both")[0].alias("prompt"),
                       good[0].alias("chosen"), bad[0].alias("rejected"), good[1].alias("chosen_learned"), bad[1].alias("rejected_learned"))
