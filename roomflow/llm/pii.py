"""Finding and redacting personal data, with built-in DataFrame functions only.

Four kinds follow fixed rules: e-mail addresses, IP addresses, card and phone
numbers.  Beyond these, broad patterns propose further spans that may overlap:
words with a digit, long words, and digits and letters in groups, such as local
phone numbers, identity and account numbers.  Gradient-boosted trees judge
their format and context, and the best of overlapping spans is taken.  The
trees learn from the whole corpus: cards that pass their check digit and strings
behind words like "password" are examples, short numbers and plain words are
counter-examples.  A corpus may show few grouped numbers, or none that can be
labelled, so numbers made up from common shapes are added to both.
"""

from __future__ import annotations

import math
import random
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.session import cut_lineage

# The possessive quantifiers (++, *+) match the same texts as plain ones here, without backtracking or deep recursion.
# An address can only begin where its characters do, or right behind the match before it (\G); without that look, each
# letter of a long word would start a search of its own.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
WORD = r"[A-Za-z]*+[0-9][A-Za-z0-9]*+"
BLANK, MARK = r"[\x20\u00a0\u202f]", r"[./\u2010-\u2013-]"
GAP = rf"(?:{BLANK}?+{MARK}{BLANK}?+|{BLANK})"
#: Patterns of further spans that may be personal; spans of different patterns may overlap.
LONG_WORDS = rf"(?<![A-Za-z0-9])(?:{WORD}|[A-Za-z]{{12,}}+)"
GROUPS = (
    rf"(?<![A-Za-z0-9]){WORD}(?:{MARK}{WORD})++",
    rf"(?<![A-Za-z0-9])(?:\([0-9]++\){GAP}?+{WORD}(?:{GAP}{WORD})*+|{WORD}(?:{GAP}{WORD})++)",
    rf"(?<![A-Za-z0-9])[A-Z]{{1,3}}+{GAP}?+[0-9]++(?:{GAP}?+[A-Z0-9]++(?![a-z]))++",  # some groups are letters only
)
#: Shapes of grouped numbers that are personal, and of others; 9 is any digit and A any capital.
PERSONAL_SHAPES = """999-999-9999|(999) 999-9999|999.999.9999|999 999 9999|999-9999|0999 999999|099/9999999|09 99 99 99 99|0999 9999999|999 99 99 99
999-99-9999|999 99 9999|AA 99 99 99 A|AA99 9999 9999 9999 9999 99|AA99 AAAA 9999 9999 9999 99|AA99 9999 9999 9999 9999 9999 999|99-99-99 99999999|9999 9999 99
999999-9999|99999999-A|9999 9999 9999|999.999.999-99""".replace("\n", "|").split("|")
OTHER_SHAPES = """2099-09-19|1999-09-09|19.09.2099|09/19/1999|19 09 2099|2099/09/09|1999-2099|2099/19|19-19|9-9|9.9|99.99|9.9.9|9.99.9|99 999|9 999 999|9.999.999
99 99|9 9 9|99 99 99|999 99|9/9|99/99|2099 99|AA 99|A9 99|AA 9.9|9.99999|2099-09-19 19.99|19 2099""".replace("\n", "|").split("|")
MADE_PER_SHAPE = 40
DATE = r"^(?:[0-3]?[0-9][./\x20-][0-3]?[0-9][./\x20-])?(?:19|20)[0-9]{2}(?:[./\x20-][0-3]?[0-9]){0,2}(?![0-9])"
#: What stands before a number that is named as personal.
NAMED_NUMBER = r"(?i)(?:phone|tel|call|fax|mobile|ssn|social security|iban|account|acct|passport|konto|licen[cs]e|\bid)\b[^A-Za-z0-9]*(?:(?:no|number|is|nr)\b[^A-Za-z0-9]*)*$"
#: What stands before a secret that is named as such.
NAMED_SECRET = r"(?i)(?:password|passwd|pwd|token|secret|api[_ -]?key)\s?[=:]\s?[\"']?$"
#: An IP address whose parts are at most 255.
SMALL_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
CONTEXT_CHARS = 20
#: A made-up example counts once for so many of the corpus, so that it keeps its say in a large one.
MET_PER_MADE = 20_000
#: The share of counter-examples that may pass the threshold.
FALSE_SHARE = 0.001
TREES, DEPTH = 10, 3
#: Spans that are gathered at once.
BLOCK_SPANS = 64
SPANS = "array<struct<start:int,end:int,found:string>>"


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places: code points, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("found"), F.length(g).alias("gap")))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["found"])
        span = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))

    # An array grows by being copied, so the spans of a text with very many are gathered in blocks first.
    def place_block(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans")), place)
        joined = F.transform(F.array(placed), lambda p: F.struct(p["at"].alias("at"), F.concat(done["blocks"], F.array(p["spans"])).cast(f"array<{SPANS}>").alias("blocks")))
        return joined[0]

    def in_blocks(all_pairs: Column) -> Column:
        last = F.floor((F.size(all_pairs) - 1) / BLOCK_SPANS).cast("int")
        return F.when(F.size(all_pairs) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_pairs, i * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS))))

    blocks = F.transform(F.array(pairs), in_blocks)[0]  # the pairs are found once, not for every block
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    found_spans = F.flatten(F.aggregate(blocks, nothing, place_block, lambda done: done["blocks"]))
    return F.coalesce(found_spans, F.array().cast(SPANS))


def check_digit_fits(number: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(SMALL_PARTS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), check_digit_fits(digits))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """Spans of the four fixed kinds as an array of (start, place of the kind in KINDS, end), in order."""

    def of(kind: str) -> Column:
        # Most texts have no digit and no @; one cheap look spares them the patterns.
        may = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
        valid = F.filter(spans_of(text, PATTERNS[kind]), lambda s: is_valid(kind, s["found"]))
        numbered = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
        return F.when(may, numbered).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    return F.array_sort(F.concat(*map(of, PATTERNS)))


def without(text: Column, known: Column) -> Column:
    """``text`` with line ends in place of the spans ``known``, so that no other span reaches into them."""

    def cut(done: Column, s: Column) -> Column:
        clear = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        blank = F.repeat(F.lit("\n"), s["end"] - F.greatest(s["start"], done["at"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], clear, blank).alias("text"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    done = F.aggregate(known, nothing, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(known) > 0, done).otherwise(text)


def candidates(text: Column, free: Column) -> Column:
    """Further spans that may be personal, with what stands before each; ``free`` is the text without known spans."""
    # Groups need a digit, which most texts don't have.
    grouped = F.when(free.rlike("[0-9]"), F.concat(*[spans_of(free, p) for p in GROUPS])).otherwise(F.array().cast(SPANS))
    proposed = F.array_sort(F.concat(spans_of(free, LONG_WORDS), grouped))
    # Equal spans lie side by side now; comparing each with all others would take too long in a text with very many.
    different = F.transform(F.array(proposed), lambda p: F.filter(p, lambda s, i: (i == 0) | (s != F.get(p, i - 1))))[0]
    return with_context(text, different)


def with_context(text: Column, spans: Column) -> Column:
    def add(s: Column) -> Column:
        start = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"), F.substring(text, start + 1, s["start"] - start).alias("before"))

    return F.transform(spans, add)


def features(span: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    found, before = span["found"], span["before"]
    return [
        F.length(found).cast("double"),
        F.regexp_count(found, F.lit("[0-9]")) / F.length(found),
        F.regexp_count(found, F.lit("[A-Z]")) / F.length(found),
        F.regexp_count(found, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")).cast("double"),
        F.size(F.array_distinct(F.split(found, ""))).cast("double"),
        before.rlike(r"[=:\"']\s?$").cast("double"),
        before.rlike(r"[.,-]$").cast("double"),
        F.regexp_count(found, F.lit("[0-9]")).cast("double"),
        F.regexp_count(found, F.lit("[^A-Za-z0-9]+")).cast("double"),
        found.rlike(DATE).cast("double"),
        before.rlike(NAMED_NUMBER).cast("double"),
    ]


def made_examples(spark: SparkSession) -> DataFrame:
    """Made-up grouped numbers as candidates ``s`` with their label."""
    pick = random.Random(1)

    def fill(shape: str) -> str:
        return "".join(str(pick.randrange(10)) if c == "9" else pick.choice("ABCDEFGHKLMNPRSTWXYZ") if c == "A" else c for c in shape)

    lines = [
        f"{label}|{pick.choice(['in the ', 'and ', 'of ', '', 'is: '])}|{fill(shape)}"
        for label, shapes in ((1, PERSONAL_SHAPES), (0, OTHER_SHAPES))
        for shape in shapes
        for _ in range(MADE_PER_SHAPE)
    ]
    part = F.split("line", r"\|")
    span = F.struct(F.lit(0).alias("start"), F.length(part[2]).alias("end"), part[2].alias("found"), part[1].alias("before"))
    return spark.range(1).select(F.explode(F.split(F.lit("\n".join(lines)), "\n")).alias("line")).select(span.alias("s"), part[0].cast("double").alias("label"))


def as_examples(labelled: DataFrame) -> DataFrame:
    """Labelled candidates (s, label) as (label, x, test, n): how often each array of features occurs.

    Candidates in all of a corpus are many, their different features few.  A quarter of the candidates, picked by a
    hash, is kept out of the trees to ``test`` them.
    """
    x = F.array(*[f.cast("double") for f in features(F.col("s"))])
    picked = labelled.select("label", x.alias("x"), (F.pmod(F.xxhash64("s"), F.lit(4)) == 0).alias("test"))
    return picked.groupBy("label", "x", "test").agg(F.count(F.lit(1)).alias("n"))


def met_examples(docs: DataFrame) -> DataFrame:
    """All candidates of ``docs`` that can be labelled, as examples."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Valid card numbers are left among the candidates here: they are examples.
    known = F.filter(rule_spans(text), lambda s: s["kind"] != KINDS.index("card"))
    rows = docs.select(text.alias("text"), without(text, known).alias("free")).select(F.explode(candidates(F.col("text"), F.col("free"))).alias("s"))
    found = F.col("s.found")
    digits = F.regexp_replace(found, r"[\x20-]", "")
    card = digits.rlike("^[0-9]{12,19}$")
    label = (
        F.when(F.col("s.before").rlike(NAMED_SECRET) | (card & F.when(card, check_digit_fits(digits))), 1.0)
        .when((F.length(found) < 6) | ~found.rlike("[0-9]"), 0.0)
    )
    return as_examples(rows.select("s", label.alias("label")).where("label is not null"))


def learn(docs: DataFrame) -> tuple[GBTClassificationModel, float]:
    """Trees for the candidates of ``docs`` and the threshold they must pass."""
    met = cut_lineage(met_examples(docs), "examples")
    different, total = met.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    made = as_examples(made_examples(docs.sparkSession)).withColumn("n", F.col("n") * max(1, total // MET_PER_MADE))
    examples = met.union(made)
    # Spark takes the places to split at from as many examples as the square of the bins: from all of them.
    bins = max(32, math.isqrt(different + made.count()) + 1)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, weightCol="n", seed=1).fit(examples.where("not test").select("label", "n", array_to_vector("x").alias("features")))
    scored = examples.where("test and label = 0").select(score(trees, F.col("x")).alias("score"), "n")
    highest = scored.agg(F.percentile("score", F.lit(1 - FALSE_SHARE), F.col("n"))).first()[0]
    return trees, max(highest or 0.0, 0.0)


def score(model: GBTClassificationModel, x: Column) -> Column:
    """The trees' score of the feature array ``x`` as a plain expression; above 0 means personal."""

    def grow(node: object) -> Column:
        if node.numDescendants() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(x[split.featureIndex()] <= split.threshold(), grow(node.leftChild())).otherwise(grow(node.rightChild()))

    return reduce(Column.__add__, [grow(t._java_obj.rootNode()) * w for t, w in zip(model.trees, model.treeWeights)])


def best_of_overlapping(spans: Column) -> Column:
    """Of spans with a ``score`` that overlap, the one with the highest score, then the longest."""
    kind = "struct<start:int,end:int,rank:double,size:int>"
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), (-s["score"]).alias("rank"), (s["start"] - s["end"]).alias("size")).cast(kind))
    )

    def gather(done: Column, s: Column) -> Column:
        """Runs of spans that overlap, directly or through others; few are longer than a handful."""
        near = s["start"] < done["reach"]
        return F.struct(
            F.greatest(done["reach"], s["end"]).alias("reach"),
            F.when(near, F.concat(done["run"], F.array(s))).otherwise(F.array(s)).cast(f"array<{kind}>").alias("run"),
            F.when(near, done["runs"]).otherwise(F.concat(done["runs"], F.array(done["run"]))).cast(f"array<array<{kind}>>").alias("runs"),
        )

    def add(kept: Column, s: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(s))).cast(f"array<{kind}>")

    def best(run: Column) -> Column:
        ranked = F.array_sort(run, lambda a, b: F.when((a["rank"] < b["rank"]) | ((a["rank"] == b["rank"]) & (a["size"] < b["size"])), -1).when((a["rank"] == b["rank"]) & (a["size"] == b["size"]), a["start"] - b["start"]).otherwise(1))
        return F.when(F.size(run) < 2, run).otherwise(F.aggregate(ranked, F.array().cast(f"array<{kind}>"), add))

    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<{kind}>").alias("run"), F.array().cast(f"array<array<{kind}>>").alias("runs"))
    return F.flatten(F.transform(F.aggregate(ordered, nothing, gather, lambda done: F.concat(done["runs"], F.array(done["run"]))), best))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` to ``docs`` (which needs ``text``): arrays of (start, kind, end) in order.

    ``kind`` is a place in KINDS; ``spans`` has the rules' spans and those the
    trees select.  Null and empty texts have no spans; columns of these names
    are replaced.
    """
    trees, threshold = learn(docs.select("text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    ruled = docs.withColumn("rule_spans", rule_spans(text)).withColumn("spans", without(text, F.col("rule_spans")))

    def judged(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), score(trees, F.array(*[f.cast("double") for f in features(s)])).alias("score"))

    judged_spans = ruled.withColumn("spans", F.transform(candidates(text, F.col("spans")), judged))
    personal = best_of_overlapping(F.filter("spans", lambda s: s["score"] > threshold))
    added = F.transform(personal, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), s["end"].alias("end")))
    return judged_spans.withColumn("spans", F.array_sort(F.concat("rule_spans", added)))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with a mark like <EMAIL> in place of each span; overlapping spans share the first one's mark."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def cut(done: Column, s: Column) -> Column:
        clear = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), names[s["kind"]])
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(clear))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.cast("array<string>").alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, nothing, cut, join)).otherwise(text)
