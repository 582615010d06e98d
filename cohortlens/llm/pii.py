"""Find and redact personal data with proposals that boosted trees judge.

Four strict formats (email, ip, card, phone) are personal data wherever they stand. Two
loose generators propose more: addresses written out ("name at host dot org"), and any
number of seven digits or more. Gradient-boosted trees score a proposal by its format
(digits, groups, separators) and by the words before it. They learn from proposals that
cover a strict match, without seeing the signs that make it strict (the ``@``, the ``+``, the
check digit), so they find data of the same shape and surroundings that the strict formats
miss. To them an address reads the same in either spelling, and one that is plainly written out
is no example of ordinary text. Numbers that fail the check of their kind are never proposed. A threshold
for each generator is set on the proposals of all documents. It allows for unmarked data being as common
as marked data: see :func:`_threshold`.

The trees are fitted on a bounded sample of proposals, in which strict matches have their place
however rare they are, and turned into column expressions, so scanning is one pass without a shuffle.
Without both kinds of examples only strict matches are reported. Null texts are empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored
from cohortlens.llm.text import located, matches

KINDS = ("email", "ip", "card", "phone")
# A match may start where the last one ended or at the start of a run, never inside one: so a
# very long run is read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = r" ?[(\[]at[)\]] ?| at ", r" ?[(\[]dot[)\]] ?| dot "
LOOSE = {
    "address": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
}
#: What a text with a match must hold; looked for first, because it is cheap. For addresses, a match with a dot.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "phone": r"\+[0-9]",
         "address": r"@|[ (\[]dot[ )\]]|[ (\[]at[ )\]] ?[A-Za-z0-9-]++\.[A-Za-z0-9-]"}
#: Words that introduce personal data, in English, French, German and Spanish.
CUES = (
    r"phone|tel|call|mobile|fax|appel|anruf|llam", r"card|visa|carte|karte|tarjeta", r"mail|contact|write|écri|schreib|escrib",
    r"\bip\b|host|server|address|adresse|dirección",
)
CONTEXT = 24


@dataclass
class Judge:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and a threshold for each generator."""

    trees: list[tuple[float, tuple | float]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        def leaf(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            at, threshold, left, right = node
            return F.when(features[at] <= threshold, leaf(left)).otherwise(leaf(right))

        margin = reduce(lambda a, b: a + b, (F.lit(weight) * leaf(tree) for weight, tree in self.trees))
        return 1 / (1 + F.exp(-2 * margin))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
    return {"email": F.lit(True), "ip": value.rlike(rf"^{small}(?:\.{small}){{3}}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def _shape(value: Column) -> Column:
    """The place in ``KINDS`` of what a loose number looks like: four short parts an ip, 13 digits or more a card."""
    return (F.when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), 1)
            .when(F.length(F.regexp_replace(value, "[^0-9]", "")) >= 13, 2).otherwise(3))


def _overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _features(text: Column, span: Column, value: Column) -> Column:
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT))))
    groups = F.size(F.split(value, "[^0-9]+"))
    return F.array(*(x.cast("double") for x in (
        F.length(value), count("[0-9]"), count("[.]"), count("[ -]"), count("[()]"), groups, *(before.rlike(c) for c in CUES),
        value.rlike("[.][A-Za-z]{2,}$"))))


def _proposals(documents: DataFrame, text: Column) -> DataFrame:
    """Add ``strict`` (checked spans with kind) and, for each generator, its spans with features, ``known``
    (covers a strict match), ``spelled`` (an address that is plainly written out) and ``shape`` (its place in ``KINDS``)."""
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(text, F.lit("")).alias("text"))
    patterns = STRICT | LOOSE
    rows = rows.withColumns({f"found_{k}": matches(F.col("text"), p, F.col("text").rlike(SIGNS[k]) if k in SIGNS else None)
                             for k, p in patterns.items()})
    rows = rows.withColumns({k: located(F.col("text"), p, F.col(f"found_{k}")) for k, p in patterns.items()})
    strict = F.concat(*(F.transform(
        F.filter(k, lambda s: _valid(k, s["value"])),
        lambda s: F.struct(F.lit(i).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                     F.lit(k).alias("kind"), F.lit(True).alias("strict"))) for i, k in enumerate(KINDS)))
    rows = rows.withColumn("strict", strict).drop(*(f"found_{k}" for k in patterns), *KINDS)

    def possible(s: Column) -> Column:  # a number that fails the check of its kind is none, whatever surrounds it
        shape = _shape(s["value"])
        return _overlaps(s, F.col("strict")) | F.when(shape == 1, _valid("ip", s["value"])).when(
            shape == 2, _valid("card", s["value"])).otherwise(True)

    def judged(generator: str, s: Column) -> Column:
        value, spelled, shape = s["value"], F.lit(False), F.lit(0)
        if generator == "number":
            shape = _shape(value)
        if generator == "address":
            value = F.regexp_replace(F.regexp_replace(value, _AT, "@"), _DOT, ".")
            spelled = value.contains(".") & s["value"].rlike(rf"[(\[]at[)\]]|{_DOT}")
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), _features(F.col("text"), s, value).alias("features"),
                        _overlaps(s, F.col("strict")).alias("known"), spelled.alias("spelled"), shape.alias("shape"))

    rows = rows.withColumn("number", F.filter("number", possible))
    return rows.withColumns({k: F.transform(k, lambda s: judged(k, s)) for k in LOOSE})


def _threshold(steps: list[tuple[int, float, int]], least_share: float) -> int | None:
    """The lowest score step to report, from (step, strict matches, proposals) by falling step.

    Strict matches are only the marked part of the personal data, so what they have around them at the
    same score is mostly unmarked data and no error. The share of strict matches that a strict match
    typically sees at its score tells how much of the data is marked; a step belongs to personal data if it
    has at least half that share. Unless nine in ten proposals are strict matches, ordinary text must be in
    evidence too: without proposals below the threshold, in which strict matches are at least ten times rarer, or
    with a share under ``least_share``, nothing tells unmarked data from ordinary text, and there is no threshold.
    """
    marked = sum(known for _, known, _ in steps)
    if not marked:
        return None
    typical = sum(known * known / every for _, known, every in steps) / marked
    best, gain, inside, total, at = 0.0, 0.0, (0.0, 0), (0.0, 0), None
    for step, known, every in steps:
        gain += known - typical / 2 * every
        total = total[0] + known, total[1] + every
        if gain > best:
            best, inside, at = gain, total, step
    if at is None:
        return None
    share, below = inside[0] / inside[1], total[1] - inside[1]
    apart = below and (total[0] - inside[0]) / below <= share / 10
    return at if share >= 0.9 or (apart and share >= least_share) else None


def fit_judge(documents: DataFrame, text: Column, key: Column | None = None, max_examples: int = 5_000, least_share: float = 0.2) -> Judge:
    """Fit the trees on a bounded sample of the proposals and set their thresholds on all of them.

    The sample holds at most ``max_examples`` proposals of each generator that cover a strict match
    and as many that don't. It is drawn by a hash of ``key`` (by default the text) and the place in the text.
    """
    rows = _proposals(documents.select(text.alias("text"), (text if key is None else key).alias("key")), F.col("text"))
    rows = stored(reduce(DataFrame.unionByName, (
        rows.select(F.lit(k).alias("generator"), "document.key", F.explode(k).alias("s")).where("s.known or not s.spelled")
        .select("generator", "s.features", F.col("s.known").cast("double").alias("known"), F.xxhash64("key", "s.start").alias("draw"))
        for k in LOOSE)), "proposals")
    counts = rows.groupBy("generator", "known").count().collect()
    if {r["known"] for r in counts} != {0.0, 1.0}:
        return Judge()

    def drawn(generator: str, known: float, count: int) -> DataFrame:
        # Twice the share that is needed, so that few rows are sorted for the exact limit.
        most = -(2.0**63) + 2.0**64 * min(1.0, 2 * max_examples / count)
        return (rows.where((F.col("generator") == generator) & (F.col("known") == known) & (F.col("draw").cast("double") <= most))
                .orderBy("draw", "features").limit(max_examples))

    fitting = stored(reduce(DataFrame.unionByName, (drawn(*r) for r in sorted(counts))), "examples")
    model = GBTClassifier(labelCol="known", maxIter=8, maxDepth=3, seed=1).fit(
        fitting.select("known", array_to_vector("features").alias("features")).coalesce(2))

    def nested(node) -> tuple | float:
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), nested(node.leftChild()), nested(node.rightChild())

    judge = Judge([(float(w), nested(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)])
    steps = (rows.groupBy("generator", F.floor(judge.score(F.col("features")) * 50).alias("step"))
             .agg(F.sum("known").alias("known"), F.count("*").alias("all")).orderBy(F.desc("step")).collect())
    for generator in LOOSE:
        threshold = _threshold([(s["step"], s["known"], s["all"]) for s in steps if s["generator"] == generator], least_share)
        if threshold is not None:
            judge.thresholds[generator] = threshold / 50
    return judge


def personal_data(documents: DataFrame, text: Column, judge: Judge) -> DataFrame:
    """Return ``document`` (the given row), ``text`` and ``spans``: kind, start, end (exclusive, in code
    points) and strict, sorted by kind as in ``KINDS``, then start."""
    rows = _proposals(documents, text)
    spans = [F.col("strict")]
    for generator, threshold in judge.thresholds.items():
        added = F.filter(generator, lambda s: ~s["known"] & (judge.score(s["features"]) >= threshold))
        spans.append(F.transform(added, lambda s: F.struct(
            s["shape"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            F.element_at(F.array(*map(F.lit, KINDS)), s["shape"] + 1).alias("kind"), F.lit(False).alias("strict"))))
    return rows.select("document", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; overlapping spans are replaced together."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, F.concat(
            done["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
