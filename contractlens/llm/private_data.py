"""Personal data in texts: rule-based spans, and more that boosted trees pick from candidates.

Patterns with exact checks find emails, IP addresses, card and phone numbers. Beyond
them, two generators propose every long number and every long key-like word, which
may overlap. Boosted trees score these candidates by their format and by the words
before them, and a threshold calibrated for each kind selects. The trees are learned
from examples built by rule and compiled to SQL expressions, so texts are only ever
handled by Spark's own functions, row by row and without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractlens.llm.groups import stored

#: Checked patterns, in the order that spans with the same start are listed in. Possessive, so that long runs need no backtracking,
#: and begun only where a run of their characters begins or the last find ended, as later starts in the run would fail alike.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a kind to occur, as a quick test.
SIGNS = {"email": "@", "phone": "+"}
#: Digits of a number may have up to three separators between them, as in "(212) 555-1234", but no full stop with a space, which ends a sentence.
GENERATORS = {"number": r"[(]?[0-9](?:(?:[\x20()/-]{0,3}|[)]?[.])[0-9]){6,30}+", "secret": r"[A-Za-z0-9_/+=-]{16,}+"}
KINDS = [*BASE, *GENERATORS]
BEFORE = 24  # characters before a candidate that count as its context
CUES = [
    r"(?i)(?:tel|phone|call|fax|mobile|whatsapp|reach)[^a-z]*+(?:me|at|us|on|no|number)?[^a-z]*$",
    r"(?i)(?:token|key|secret|passw|pwd|bearer|auth|credential)[a-z]*[^a-z]*$",
    r"(?i)(?:account|iban|ssn|passport|social|licen[cs]e|tax|card|insurance)[a-z]*[^a-z]*+(?:id|no|number)?[^a-z]*$",
    r"(?i)(?:version|order|invoice|page|isbn|price|total|year|in|on|from|of|fig|table)[^a-z]*$",
]
PRECISION = 0.98  # least share of true finds, on held-back examples, at the chosen thresholds


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column], size: int = 128) -> Column:
    """Running total of an array under ``add``, in blocks, so that long arrays take little more than linear time."""

    def simple(part: Column) -> Column:
        step = lambda done, x: F.concat(done, F.array(F.coalesce(add(F.get(done, F.size(done) - 1), x), x)))
        return F.aggregate(part, F.array().cast("array<int>"), step)

    def joined(parts: Column) -> Column:
        before = simple(F.transform(parts, lambda part: F.element_at(part, -1)))
        return _let(before, lambda b: F.flatten(F.transform(parts, lambda part, i: F.transform(part, lambda x: F.when(i == 0, x).otherwise(add(F.get(b, i - 1), x))))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")), lambda b: simple(F.slice(values, b * size + 1, size)))
    return F.when(F.size(values) <= size, simple(values)).otherwise(_let(blocks, joined))


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern, leftmost first and never overlapping: (start, end, rank, said, before)."""
    ahead = lambda group: F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)({pattern})"), F.lit(group))  # each with the text since the last one

    def placed(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, F.length), lambda a, b: a + b)
        return F.zip_with(
            F.arrays_zip(pieces.alias("piece"), ends.alias("end")),
            ahead(1),
            lambda x, said: F.struct(
                (x["end"] - F.length(said)).alias("start"),
                x["end"].alias("end"),
                F.lit(KINDS.index(kind)).alias("rank"),
                said.alias("said"),
                F.right(F.substring(x["piece"], F.lit(1), F.length(x["piece"]) - F.length(said)), F.lit(BEFORE)).alias("before"),
            ),
        )

    none = F.array().cast("array<struct<start:int,end:int,rank:int,said:string,before:string>>")
    sign = F.instr(text, SIGNS[kind]) > 0 if kind in SIGNS else F.lit(True)
    found = _let(F.when(sign, ahead(0)), lambda pieces: F.when(F.size(pieces) > 0, placed(pieces)))
    return F.coalesce(found, none)


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, by its digit sum."""
    number = lambda i: F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(number(i) > 9, number(i) - 9).otherwise(number(i)))
    return total % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda said: F.lit(True),
    "ip": lambda said: F.forall(F.split(said, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda said: _let(_digits(said), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False)),
    "phone": lambda said: F.length(_digits(said)).between(10, 15),
}


def _features(said: Column, before: Column) -> Column:
    """Format and context of a candidate, as an array of numbers."""
    count = lambda what: F.length(F.regexp_replace(said, f"[^{what}]", ""))
    groups = F.length(F.regexp_replace(F.regexp_replace(said, "[0-9]+", "#"), "[^#]", ""))
    own = [F.length(said), count("0-9"), count("A-Za-z"), count("A-Z"), groups, F.startswith(said, F.lit("(")), F.length(F.regexp_extract(said, "[0-9]+$", 0))]
    return F.array(*(x.cast("double") for x in [*own, *(before.rlike(cue) for cue in CUES)]))


def _examples(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled candidates (id, kind, said, before, label): what the generators propose in texts built from templates with pseudo-random digits and letters."""
    digits = F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**18)).cast("string"), 18, "7")
    code = F.sha2(F.col("id").cast("string"), 256)
    d = lambda at, n: F.substring(digits, at, n)
    letters = F.translate(code, "0123456789", "thernisoad")
    year = F.concat(F.lit("20"), d(1, 2))
    made = [
        ("secret", ['token = "', "api_key: ", "SECRET=", ""], F.substring(code, 1, 40), 1),
        ("secret", ["password: ", "Bearer ", "auth "], F.concat(F.upper(F.substring(letters, 1, 8)), F.substring(code, 1, 16)), 1),
        ("secret", ["the ", "of ", "", "key "], F.substring(letters, 1, 22), 0),
        ("secret", ["see ", "at "], F.concat(F.substring(letters, 1, 7), F.lit("/"), F.substring(letters, 9, 8), F.lit("-"), d(1, 2)), 0),
        ("number", ["tel. ", "call me at ", "Phone: ", "fax "], F.concat(F.lit("("), d(1, 3), F.lit(") "), d(4, 3), F.lit("-"), d(7, 4)), 1),
        ("number", ["mobile ", "call ", "phone no. "], F.concat(F.lit("0"), d(1, 3), F.lit(" "), d(4, 7)), 1),
        ("number", ["ssn ", "social security number ", "tax id "], F.concat(d(1, 3), F.lit("-"), d(4, 2), F.lit("-"), d(6, 4)), 1),
        ("number", ["account ", "passport no. ", "insurance number "], d(1, 10), 1),
        ("number", ["on ", "from ", "", "of "], F.concat(year, F.lit("-"), F.lit("0"), d(5, 1), F.lit("-"), F.lit("1"), d(6, 1)), 0),
        ("number", ["in ", "", "years "], F.concat(year, F.lit("-"), year), 0),
        ("number", ["order ", "invoice ", "page ", "isbn "], d(1, 10), 0),
        ("number", ["price ", "total ", "", "of "], F.concat(d(1, 1), F.lit("."), d(2, 3), F.lit("."), d(5, 3)), 0),
    ]
    pick = F.pmod(F.col("id"), F.lit(len(made))).cast("int")
    turn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(12)).cast("int")
    choose = lambda k: F.get(F.array(*(k(*x) for x in made)), pick)
    texts = spark.range(0, rows, 1, 2).select(
        "id",
        choose(lambda kind, *_: F.lit(kind)).alias("kind"),
        choose(lambda _k, _c, said, _l: said).alias("made"),
        choose(lambda _k, cues, *_: F.get(F.array(*map(F.lit, cues)), turn % len(cues))).alias("cue"),
        choose(lambda *x: F.lit(float(x[-1]))).alias("label"),
    )
    text = F.concat("cue", "made", F.lit(", and"))
    found = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _found(text, kind, GENERATORS[kind])).otherwise(rest), GENERATORS, F.lit(None))
    whole = F.contains("x.said", "made").cast("double")  # a part of a number is no find
    return texts.withColumn("x", F.explode(found)).select("id", "kind", "x.said", "x.before", (F.col("label") * whole).alias("label"))


def _tree(lines: list[str]) -> Callable[[Column], Column]:
    """The next tree of a model's printed form, as a function of the array of features."""
    line = lines.pop(0).strip()
    if leaf := re.match(r"Predict: (\S+)", line):
        return lambda x, value=float(leaf[1]): F.lit(value)
    feature, most = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines)
    lines.pop(0)  # the matching Else
    high = _tree(lines)
    return lambda x: F.when(F.get(x, F.lit(int(feature))) <= float(most), low(x)).otherwise(high(x))


_MODELS: dict[str, tuple[Callable[[Column], Column], dict[str, float]]] = {}


def candidate_model(spark: SparkSession) -> tuple[Callable[[Column], Column], dict[str, float]]:
    """The learned score of an array of features, and each kind's threshold. Learned once in an application."""
    key = spark.sparkContext.applicationId
    if key not in _MODELS:
        rows = _examples(spark).withColumn("list", _features(F.col("said"), F.col("before")))
        rows = stored(rows.select("id", "kind", "label", "list"), "examples").withColumn("features", array_to_vector("list"))
        fit, check = rows.where("pmod(xxhash64(id, 2), 4) > 0"), rows.where("pmod(xxhash64(id, 2), 4) = 0")
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(fit)
        lines = [x for x in model.toDebugString.splitlines()[1:] if "Tree" not in x]
        trees = [_tree(lines) for _ in model.trees]
        score = lambda x: reduce(lambda a, b: a + b, (tree(x) * weight for tree, weight in zip(trees, model.treeWeights, strict=True)))
        # Walk down the held-back scores while enough of what is selected is right.
        down = Window.partitionBy("kind").orderBy(F.desc("score"))
        scored = check.withColumn("score", F.round(score(F.col("list")), 3)).groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
        halfway = (F.col("score") + F.coalesce(F.lead("score").over(down), F.col("score"))) / 2
        good = scored.select("kind", halfway.alias("score"), (F.sum("right").over(down) / F.sum("n").over(down)).alias("precision")).where(F.col("precision") >= PRECISION)
        _MODELS[key] = score, {x["kind"]: x["least"] for x in good.groupBy("kind").agg(F.min("score").alias("least")).collect()}
    return _MODELS[key]


def find_private_data(documents: DataFrame) -> DataFrame:
    """Add to each row its personal data: ``base`` and ``spans``, arrays of (start, end, kind).

    ``base`` has what the checked patterns find, each kind by itself; ``spans``
    has these and the candidates that the trees select. Both are ordered by start,
    then kind; places are code points, the end exclusive. Null and empty texts have
    none. All other columns stay, and repeated rows are handled each.
    """
    score, least = candidate_model(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")

    def checked(kind: str) -> Column:
        return F.filter(_found(F.when(F.lit(True) if kind == "email" else digit, text), kind, BASE[kind]), lambda x: CHECKS[kind](x["said"]))

    def selected(kind: str) -> Column:
        return F.filter(_found(F.when(digit, text), kind, GENERATORS[kind]), lambda x: _let(_features(x["said"], x["before"]), score) >= least.get(kind, float("inf")))

    names = F.array(*map(F.lit, KINDS))
    plain = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end")))),
        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.get(names, x["rank"]).alias("kind")),
    )
    found = documents.withColumns({"base": F.concat(*map(checked, BASE)), "spans": F.concat(*map(selected, GENERATORS))})
    return found.withColumn("spans", plain(F.concat("base", "spans"))).withColumn("base", plain(F.col("base")))


def redact(text: Column, spans: Column, size: int = 512) -> Column:
    """Replace spans, ordered by start, by their kind in brackets; spans that overlap become one."""

    def cut(blocks: Column, lo: Column, hi: Column) -> Column:
        first = F.floor(lo / size).cast("int")
        some = F.array_join(F.slice(blocks, first + 1, F.floor(hi / size).cast("int") - first + 1), "")
        return F.substring(some, lo - first * size + 1, hi - lo)

    def marked(both: Column) -> Column:
        blocks, ends = both["blocks"], both["ends"]
        before = lambda i: F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
        parts = F.transform(spans, lambda x, i: F.when((i == 0) | (x["start"] >= before(i)), F.concat(cut(blocks, before(i), x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), cut(blocks, F.element_at(ends, -1), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}"), F.lit(0))
    ends = _running(F.transform(spans, lambda x: x["end"]), F.greatest)
    # greatest() skips nulls, so the first running value is the first end itself.
    return F.when(F.size(spans) > 0, _let(F.struct(blocks.alias("blocks"), ends.alias("ends")), marked)).otherwise(text)
