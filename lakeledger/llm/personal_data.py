"""Find personal data in documents with DataFrame expressions only.

Well-formed e-mail and IP addresses, payment card and international phone
numbers are always reported. Loose generators add further candidates, such as
national phone numbers and spelled-out addresses. Boosted trees score these by
their format and context, and those above a calibrated threshold are reported
unless a well-formed span overlaps them.

The trees learn from the candidates of all documents, labelled by their checks
(Luhn sum, ranges, digit counts); the threshold gives ``PRECISION`` on the quarter
of the documents kept out of training. The fitted trees become one SQL expression,
so scoring needs neither a shuffle nor Python.

Null and empty texts have no spans; repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 0.95
CONTEXT = 24

# Possessive repeats and a fixed start keep every pattern linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "number": r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}(?![0-9A-Za-z])",
    "spelled": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{2,40} ?[(\[]at[)\]] ?[A-Za-z0-9-]{2,40} ?[(\[]dot[)\]] ?[A-Za-z]{2,10}",
}
# A text without any match of the hint can't hold the kind.
HINTS = {"email": "@", "phone": "+", "spelled": "at"}


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Every match as (kind, start, end, value). The pieces between matches give
    the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def add(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")), F.lit(1), F.size(found))
    pairs = F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value")))
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
    return F.when(hint & (F.size(found) > 0), F.aggregate(pairs, start, add)["spans"]).otherwise(start["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total, i):
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def well_formed(span: Column) -> Column:
    """Whether a span passes the check of its kind."""
    digits, octet = _digits(span["value"]), "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{octet}(\.{octet}){{3}}$"))
            .when(span["kind"] == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            .otherwise(span["kind"] == "email"))


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a candidate, without what its check looks at."""
    value = span["value"]
    before = F.lower(F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    after = F.substr(text, span["end"] + 1, F.lit(CONTEXT))
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    return {name: feature.cast("double") for name, feature in {
        "length": F.length(value), "digits": count("[^0-9]"), "letters": count("[^A-Za-z]"), "separators": count("[^ .()-]"),
        "plus": value.startswith("+"), "at": F.contains(value, F.lit("@")) | F.contains(value, F.lit("at")),
        "contact": before.rlike("phone|tel|call|mobile|fax|mail|contact|reach|ssn|card|name"),
        "technical": before.rlike("version|page|isbn|id|no\\.|figure|table|section|build|password|token|key"),
        "glued": before.rlike("[a-z0-9=_/]$") | after.rlike("^[A-Za-z0-9=_/]"),
        "numbers_near": F.length(F.regexp_replace(F.concat(before, after), "[^0-9]", "")),
    }.items()}


def _tree_sql(node, names: list[str], get) -> Column:
    """A fitted regression tree as a nested condition."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(get(names[split.featureIndex()]) <= float(split.threshold()), _tree_sql(node.leftChild(), names, get)).otherwise(
        _tree_sql(node.rightChild(), names, get))


class Scorer:
    """The boosted trees and their threshold, applied as one expression."""

    def __init__(self, model: GBTClassificationModel | None, names: list[str], threshold: float = 0.0):
        self.model, self.names, self.threshold = model, names, threshold

    def margin(self, get) -> Column:
        trees = zip(self.model._call_java("trees"), self.model.treeWeights)
        return sum((F.lit(float(w)) * _tree_sql(t.rootNode(), self.names, get) for t, w in trees), F.lit(0.0))

    def selects(self, text: Column, span: Column) -> Column:
        if self.model is None:
            return F.lit(False)
        features = _features(text, span)
        return self.margin(lambda name: features[name]) >= self.threshold


def train(docs: DataFrame) -> Scorer:
    """Fit the trees and calibrate the threshold. Without candidates of both labels,
    or if no threshold is precise enough, loose candidates are dropped."""
    spans = F.concat(*(_spans(F.col("text"), k, p) for k, p in PATTERNS.items()))
    rows = docs.filter("text is not null").select("doc_id", "text", F.explode(spans).alias("span")).filter(F.length("span.value") >= 7)
    features = _features(F.col("text"), F.col("span"))
    names = list(features)
    rows = rows.select((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("kept_out"),
                       well_formed(F.col("span")).cast("double").alias("label"), *(c.alias(n) for n, c in features.items())).cache()
    try:
        if rows.filter("not kept_out").select("label").distinct().count() < 2:
            return Scorer(None, names)
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows.filter("not kept_out"))
        scorer = Scorer(GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(vectors), names)
        steps = (rows.filter("kept_out").groupBy(F.round(scorer.margin(F.col), 2).alias("margin"))
                 .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("margin")).collect())
    finally:
        rows.unpersist()
    right = total = 0
    threshold = float("inf")
    for step in steps:
        right, total = right + step["right"], total + step["all"]
        if step["margin"] > 0 and right >= PRECISION * total:
            threshold = step["margin"]
    scorer.threshold = threshold
    return scorer


def personal_spans(text: Column, scorer: Scorer) -> tuple[Column, Column]:
    """The well-formed spans by kind and start, and the further ones selected."""
    base = F.filter(F.concat(*(_spans(text, k, p) for k, p in PATTERNS.items())), well_formed)
    loose = F.concat(*(_spans(text, k, p) for k, p in LOOSE.items()))
    return base, F.when(F.size(loose) > 0, F.filter(loose, lambda s: scorer.selects(text, s))).otherwise(loose)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base, more = personal_spans(F.coalesce("text", F.lit("")), train(docs))
    found = docs.select("doc_id", base.alias("base"), more.alias("more"))
    apart = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", apart)).alias("spans"))
