"""Personal data found by rules and by boosted trees over candidate spans.

Spans in the usual formats of e-mail addresses, IPv4 addresses, payment cards
and international phone numbers are taken by rule.  Everything else goes through
candidates: generators propose whatever could be a local phone number, a written
out address or a secret, overlaps included.  Gradient-boosted trees judge each
candidate by its format and the words before it, and a threshold calibrated on
examples kept from training decides.

The trees are trained on made-up examples built from the templates below, then
turned into a plain column expression.  Spans are found inside each row, without
a shuffle and without leaving Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Formats taken by rule, in the order in which spans with equal starts are listed.
#: Possessive quantifiers and the look-behinds keep the leftmost longest matches and linear time.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9+])\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "address": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[(\[{]at[)\]}] ?[a-z0-9-]++(?: ?(?:[(\[{]dot[)\]}]|\.) ?[a-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+",
}
KINDS = [*RULES, *GENERATORS]
CONTEXT = 24
PRECISION = 0.99
EXAMPLES = 6000
SPAN = "array<struct<start:int,kind:int,end:int>>"

FEATURES = {
    "length": lambda c: F.length(c["found"]),
    "digits": lambda c: _count(c["found"], "[^0-9]"),
    "capitals": lambda c: _count(c["found"], "[^A-Z]"),
    "small": lambda c: _count(c["found"], "[^a-z]"),
    "marks": lambda c: _count(c["found"], "[A-Za-z0-9]"),
    "groups": lambda c: F.size(F.split(c["found"], "[^A-Za-z0-9]+")),
    "first_group": lambda c: F.length(F.regexp_extract(c["found"], "^[^0-9]*([0-9]*)", 1)),
    "last_group": lambda c: F.length(F.regexp_extract(c["found"], "([0-9]*)$", 1)),
    "bracket": lambda c: F.substring(c["found"], 1, 1).isin("(", "[").cast("int"),
    "hex_only": lambda c: c["found"].rlike("^[0-9a-f]+$").cast("int"),
    "kind": lambda c: c["kind"],
    "assigned": lambda c: c["before"].rlike("[=:]\\s*[\"']?$").cast("int"),
    "says_secret": lambda c: c["before"].rlike("(?i)(?:token|passw|pwd|secret|key|auth|bearer)").cast("int"),
    "says_contact": lambda c: c["before"].rlike("(?i)(?:tel|phone|call|mobile|fax|cell|contact|reach)").cast("int"),
    "says_number": lambda c: c["before"].rlike("(?i)(?:order|invoice|version|isbn|page|item|no\\.|nr|date|price|file|part|serial|\\$|€|#)").cast("int"),
}

#: Made-up examples: text before, value (``%d`` a digit, ``%x`` a hex digit, ``%X`` a capital or digit), label.
TEMPLATES = [
    ("call me at ", "(%d%d%d) %d%d%d-%d%d%d%d", 1),
    ("", "(%d%d%d) %d%d%d-%d%d%d%d", 1),
    ("phone: ", "%d%d%d-%d%d%d-%d%d%d%d", 1),
    ("so ", "%d%d%d-%d%d%d-%d%d%d%d", 1),
    ("mobile ", "%d%d%d.%d%d%d.%d%d%d%d", 1),
    ("tel ", "%d%d%d%d %d%d%d %d%d%d", 1),
    ("write to ", "j%x%x%x (at) mail%d (dot) example", 1),
    ("or ", "b.%x%x [at] host%d.example", 1),
    ("token = \"", "%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x", 1),
    ("password=", "%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x%x", 1),
    ("and ", "AKIA%X%X%X%X%X%X%X%X%X%X%X%X%X%X%X%X", 1),
    ("secret: ", "%X%x%X%x%X%x%X%x%X%x%X%x%X%x%X%x%X%x%X%x", 1),
    ("on ", "20%d%d-%d%d-%d%d", 0),
    ("date ", "%d%d.%d%d.20%d%d", 0),
    ("order ", "%d%d%d%d%d%d%d%d%d%d", 0),
    ("of ", "%d%d%d%d%d%d%d%d%d%d", 0),
    ("of ", "%d%d%d%d%d%d%d%d%d%d%d%d%d%d", 0),
    ("of ", "%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d", 0),
    ("number ", "%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d%d", 0),
    ("isbn ", "978-%d-%d%d-%d%d%d%d%d%d-%d", 0),
    ("price ", "%d%d %d%d%d %d%d%d", 0),
    ("from ", "%d%d%d%d %d%d%d%d %d%d%d%d", 0),
    ("version ", "%d%d.%d%d.%d%d%d", 0),
    ("file ", "IMG_20%d%d%d%d%d%d_%d%d%d%d", 0),
    ("part ", "model-type-%d%d-%d%d%d", 0),
    ("see ", "chapter-%d-section-%d", 0),
]


def _count(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, ""))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as ``(start, end, found)`` in characters, from the lengths of what lies between them."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("named_struct('at', 0, 'out', cast(array() as array<struct<start:int,end:int,found:string>>))")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.aggregate(pairs, none, add, lambda state: state["out"])


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _rule(text: Column, i: int, kind: str, pattern: str) -> Column:
    kept = F.filter(_matches(text, pattern), lambda m: _holds(kind, m["found"]))
    return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end")))


def rule_spans(text: Column) -> Column:
    """Spans in one of the fixed formats, by start, then in the order of ``RULES``."""
    return F.array_sort(F.concat(*[_rule(text, i, *rule) for i, rule in enumerate(RULES.items())])).cast(SPAN)


def _proposed(text: Column, i: int, pattern: str) -> Column:
    def describe(m: Column) -> Column:
        first = F.greatest(m["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, first + 1, m["start"] - first)
        return F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end"), m["found"].alias("found"), before.alias("before"))

    return F.transform(_matches(text, pattern), describe)


def candidates(text: Column) -> Column:
    """Everything that the generators propose, with the text before it."""
    return F.concat(*[_proposed(text, i, pattern) for i, pattern in enumerate(GENERATORS.values(), len(RULES))])


def _tree(node, features: list[Column]) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _examples(spark: SparkSession) -> DataFrame:
    """Made-up texts with known answers, a fixed number of them, as features and label."""
    table = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("value"), F.lit(c).alias("label")) for a, b, c in TEMPLATES])
    rows = spark.range(EXAMPLES).withColumn("t", F.element_at(table, (F.col("id") % len(TEMPLATES) + 1).cast("int")))
    noise = F.sha2(F.col("id").cast("string").cast("binary"), 512)

    def fill(part: Column, i: Column) -> Column:
        hexed = F.substring(noise, i % 128 + 1, F.lit(1))
        digit = (F.conv(hexed, 16, 10).cast("int") % 10).cast("string")
        code, rest = F.substring(part, 1, 1), F.regexp_replace(part, "^.", "")
        drawn = F.when(code == "d", digit).when(code == "x", hexed).otherwise(F.upper(hexed))
        return F.when(i == 0, part).otherwise(F.concat(drawn, rest))

    text = F.concat("t.before", F.array_join(F.transform(F.split("t.value", "%"), fill), ""), F.lit(" and so on"))
    rows = rows.select("id", F.col("t.label").alias("label"), F.explode(candidates(text)).alias("c"))
    return rows.select("id", F.col("label").cast("double").alias("label"), *[make(F.col("c")).cast("double").alias(name) for name, make in FEATURES.items()])


class PersonalDataModel:
    """Boosted trees over candidate features with the threshold above which a candidate is redacted."""

    def __init__(self, spark: SparkSession):
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_examples(spark)).coalesce(1).cache()
        # Interleaved blocks, so that every template is in both parts.
        kept = F.floor(F.col("id") / len(TEMPLATES)) % 4 == 0
        self.model = GBTClassifier(maxDepth=4, maxIter=10, stepSize=0.3, seed=1).fit(rows.where(~kept))
        judged = rows.where(kept).select("label", self.odds([F.col(name) for name in FEATURES]).alias("odds")).orderBy(F.desc("odds")).collect()
        rows.unpersist()
        self.threshold, right = float("inf"), 0
        for n, row in enumerate(judged, 1):
            right += row["label"] == 1
            if right >= PRECISION * n:
                self.threshold = row["odds"]

    def odds(self, features: list[Column]) -> Column:
        trees = zip(self.model.trees, self.model.treeWeights, strict=True)
        return reduce(lambda a, b: a + b, [_tree(tree._call_java("rootNode"), features) * float(weight) for tree, weight in trees])

    def spans(self, text: Column) -> Column:
        """Candidates that the trees accept; of overlapping ones the first, then the longest."""
        accepted = F.filter(candidates(text), lambda c: _let(F.array(*[make(c).cast("double") for make in FEATURES.values()]), lambda x: self.odds([x[i] for i in range(len(FEATURES))])) >= self.threshold)
        return F.transform(accepted, lambda c: F.struct(c["start"], c["kind"], c["end"])).cast(SPAN)


def _apart(added: Column, base: Column) -> Column:
    """Added spans that touch neither a rule's span nor an earlier added one."""
    state = F.expr(f"named_struct('at', 0, 'out', cast(array() as {SPAN}))")
    free = F.filter(added, lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))

    def keep(s: Column, a: Column) -> Column:
        return F.when(a["start"] < s["at"], s).otherwise(F.struct(a["end"].alias("at"), F.concat(s["out"], F.array(a)).alias("out")))

    return F.aggregate(F.array_sort(free), state, keep, lambda s: s["out"])


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``base_spans`` (by rule) and ``spans`` (all), each sorted by start.

    A span is ``(start, kind, end)`` in characters, end exclusive, its kind an
    index into ``KINDS``.  NULL and empty texts have none.  Columns of the input
    named like the results are replaced.
    """
    model = PersonalDataModel(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.withColumn("base_spans", rule_spans(text)).withColumn("spans", model.spans(text))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", _apart(F.col("spans"), F.col("base_spans")))))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in capitals and brackets; overlapping ones by the first's."""
    kinds = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def cut(s: Column, span: Column) -> Column:
        until = F.concat(s["out"], F.substring(text, s["at"] + 1, span["start"] - s["at"]), F.element_at(kinds, span["kind"] + 1))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(span["start"] < s["at"], s["out"]).otherwise(until).alias("out"))

    start = F.expr("named_struct('at', 0, 'out', '')")
    return F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
