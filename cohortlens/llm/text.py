"""Column helpers for text. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r" \t\n\x0B\f\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text. One letter stands for each word, then letters are counted."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.length(F.regexp_replace(trimmed, f"[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+", "x")).cast("long")


def matches(text: Column, pattern: str, sign: Column | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    ``sign`` is a cheap condition that holds for every text with a match; others are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return found if sign is None else F.when(sign, found).otherwise(F.array().cast("array<string>"))


def located(text: Column, pattern: str, found: Column) -> Column:
    """Where the matches ``found`` of ``pattern`` lie: start, end (exclusive) in code points, and value.

    The text between matches is only measured where there is a match. Patterns never match
    an empty string.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    between = F.slice(F.split(text, pattern), 1, F.size(found))

    def add(done: Column, next_: Column) -> Column:
        start = done["at"] + F.length(next_["gap"])
        end = start + F.length(next_["value"])
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(
            F.struct(start.alias("start"), end.alias("end"), next_["value"].alias("value")))).alias("out"))

    pairs = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(found) > 0, F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda done: done["out"])).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
