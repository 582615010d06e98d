"""Find secrets with a battery of randomness tests.

Three strict formats (an assignment to a password-like name, an access key id, a long
hexadecimal run) are secrets wherever they stand. Other tokens of 20 or more characters
are tested for randomness. The narrowest alphabet that holds a token is taken as its encoding
(hexadecimal, base 32 and base 36 in either case, letters of both cases, base 64), and three
tests follow, each on the token's places in that alphabet:

* chi-squared: every part of the alphabet is used equally often;
* runs: values above and below the middle alternate as often as by chance;
* serial correlation: a value says nothing about the next one.

Each gives a p-value; the token's is three times the smallest, at most 1. Random tokens have
evenly spread p-values and ordinary ones (identifiers, paths, words with numbers) crowd near
0. For each encoding and length band the whole corpus is counted by p-value. The upper half
of the range shows how many random tokens there are; a token is reported if, from its
p-value up, at most ``false_share`` of the tokens exceed that number. Short tokens, which the
tests can hardly tell apart, thus need a higher p-value than long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import located, matches

KINDS = ("assign", "access", "hex")
_NAME = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
PATTERNS = {
    "assign": _NAME + r"[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
SIGNS = {"assign": "[:=]", "access": "AKIA", "random": r"[A-Za-z0-9+/_-]{20}"}
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The alphabets of the encodings, narrowest first; ``-`` and ``_`` count as ``+`` and ``/``. The first
#: three are for tokens with letters of one case only, which are read as upper case.
ALPHABETS = {
    "base16": _DIGITS + "ABCDEF", "base32": _UPPER + "234567", "base36": _DIGITS + _UPPER,
    "base52": _UPPER + _UPPER.lower(), "base64": _UPPER + _UPPER.lower() + _DIGITS + "+/",
}
LENGTHS, STEPS = (32, 48, 96), 20


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _judged(span: Column) -> Column:
    """Add a token's stratum (encoding and length band) and p-value to its span."""
    plain = F.translate(span["value"], "-_", "+/")
    encoding = F.when(plain.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "base16").when(plain.rlike("^(?:[a-z2-7]+|[A-Z2-7]+)$"), "base32").when(
        plain.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), "base36").when(plain.rlike("^[A-Za-z]+$"), "base52").otherwise("base64")
    plain = F.when(encoding.isin("base16", "base32", "base36"), F.upper(plain)).otherwise(plain)
    alphabet = F.element_at(F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair)), encoding)
    places = F.transform(F.split(plain, ""), lambda c: (F.call_function("locate", c, alphabet) - 0.5) / F.length(alphabet))
    band = sum((F.length(plain) >= n).cast("int") for n in LENGTHS)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), places.alias("places"),
                    F.concat_ws("-", encoding, band).alias("stratum"))


def _tested(token: Column) -> Column:
    v = token["places"]
    n = F.size(v).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    # Four cells: each alphabet falls into four equal parts.
    quarters = [F.size(F.filter(v, lambda x: F.floor(x * 4) == i)) for i in range(4)]
    chi = sum((q - n / 4) * (q - n / 4) for q in quarters) * 4 / n
    uneven = _tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
    after = F.slice(v, F.lit(2), F.size(v) - 1)
    before = F.slice(v, F.lit(1), F.size(v) - 1)
    turns = total(F.zip_with(before, after, lambda a, b: ((a < 0.5) != (b < 0.5)).cast("double")))
    runs = 2 * _tail(F.abs(2 * turns - (n - 1)) / F.sqrt(n - 1))
    product = total(F.zip_with(before, after, lambda a, b: (a - 0.5) * (b - 0.5)))
    serial = 2 * _tail(F.abs(product) * 12 / F.sqrt(n - 1))
    return F.struct(token["start"].alias("start"), token["end"].alias("end"), token["stratum"].alias("stratum"),
                    F.least(F.lit(1.0), 3 * F.least(uneven, runs, serial)).alias("p"))


def _valid(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(value, _NAME + r"[\"']?\x20*[:=]\x20*[\"']?(.*)$", 1)) >= 12
    return F.length(value) >= {"access": 18, "hex": 16}[kind]


def _tokens(documents: DataFrame, text: Column) -> DataFrame:
    """Return ``document``, its strict spans and its tested tokens that no strict span covers."""
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumns({f"found_{k}": matches(F.col("text"), p, F.col("text").rlike(SIGNS[k]) if k in SIGNS else None)
                             for k, p in PATTERNS.items()})
    rows = rows.select("document", *(located(F.col("text"), p, F.col(f"found_{k}")).alias(k) for k, p in PATTERNS.items()))
    strict = F.concat(*(F.transform(F.filter(k, lambda s: _valid(k, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(i).alias("rank"), s["end"].alias("end"), F.lit(k).alias("kind"), F.lit(True).alias("strict")))
        for i, k in enumerate(KINDS)))
    rows = rows.select("document", strict.alias("strict"), "random")
    loose = F.filter("random", lambda t: ~F.exists("strict", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return rows.select("document", "strict", F.transform(F.transform(loose, _judged), _tested).alias("tokens"))


def thresholds(documents: DataFrame, text: Column, false_share: float = 0.05) -> dict[str, float]:
    """The lowest p-value to report in each stratum, from counts over all ``documents``."""
    step = F.least(F.floor(F.col("t.p") * STEPS), F.lit(STEPS - 1))
    counts = (_tokens(documents, text).select(F.explode("tokens").alias("t"))
              .groupBy("t.stratum", step.alias("step")).count().collect())  # some hundred rows at most
    lowest = {}
    for stratum in {r["stratum"] for r in counts}:
        number = {r["step"]: r["count"] for r in counts if r["stratum"] == stratum}
        from_step = [sum(n for s, n in number.items() if s >= i) for i in range(STEPS)]
        random_above = lambda i: (1 - i / STEPS / 3) ** 3  # of three tests, the smallest p-value times three
        random = from_step[STEPS // 2] / random_above(STEPS // 2)
        lowest[stratum] = next((i / STEPS for i in range(STEPS // 2 + 1) if from_step[i] and
                                from_step[i] - random * random_above(i) <= false_share * from_step[i]), 2.0)
    return lowest


def find_secrets(documents: DataFrame, text: Column, false_share: float = 0.05) -> DataFrame:
    """Return ``document`` (the given row) and ``spans``: start, end (exclusive, in code points), kind and
    strict, sorted by start. Tokens found by the tests have the kind ``random``. A null text has no spans."""
    lowest = thresholds(documents, text, false_share)
    rows = _tokens(documents, text)
    if not lowest:
        return rows.select("document", F.array_sort("strict").alias("spans"))
    cut = F.create_map(*(F.lit(x) for pair in sorted(lowest.items()) for x in pair))
    random = F.transform(F.filter("tokens", lambda t: t["p"] >= F.element_at(cut, t["stratum"])), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind"),
        F.lit(False).alias("strict")))
    return rows.select("document", F.array_sort(F.concat("strict", random)).alias("spans"))
