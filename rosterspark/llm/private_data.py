"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

Addresses, card and phone numbers in their plain formats are always found.
Generators with high recall propose more spans, which may overlap: numbers
without a plus, spelled-out mail addresses, addresses with bracketed dots, long
runs of letters and digits that may be credentials, and account or insurance
numbers.
Boosted trees weigh each candidate's format and the words before it, and a
threshold per kind, set on labelled examples that the trees haven't seen,
decides. The trees become column expressions, so a text is read, matched and
judged in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.llm.tables import read

#: Kinds in the order in which spans with equal starts are listed. The last two have no plain format.
KINDS = ["email", "ip", "card", "phone", "secret", "id"]

_MAIL = "[A-Za-z0-9._%+-]"
#: The plain formats. Possessive loops match the same and need no stack; a mail name is only tried from its beginning.
STRICT = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser formats, of which many spans are something else.
LOOSE = {
    "email": rf"(?<!{_MAIL}){_MAIL}{{1,64}}+\x20?[\[(]\x20?(?:at|@)\x20?[\])]\x20?[A-Za-z0-9-]{{1,63}}"
             r"(?:\x20?[\[(]\x20?(?:dot|\.)\x20?[\])]\x20?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,5}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\x20\.\x20)[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9.,/_-])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9+.,/-]|[0-9]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9.,/-]|\x20[0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
    "id": r"(?<![A-Za-z0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9-])",
}
#: Words before a span that speak for personal data, or for some other number.
FOR = r"(?i)(?:mail|contact|write|reach|call|phone|tel|mobile|fax|dial|whatsapp|card|visa|mastercard|amex|credit|ip|host|server|login|from|iban|account|ssn|social|insurance)"
AGAINST = r"(?i)(?:order|invoice|version|isbn|item|part|serial|model|ticket|section|page|total|price|ref|no\.|id|year|build)"
#: Names of credentials, with the sign or quote that leads to their value.
SECRET = r"(?i)(?:token|secret|passw(?:or)?d|pwd|bearer|credential|auth|key)[a-z_]*[\"']?\x20?(?:[:=]|is)?\x20?[\"']?$"
CONTEXT = 24
FEATURES = ["kind", "chars", "digits", "marks", "brackets", "luhn", "in_words", "speaks_for", "speaks_against", "names_secret"]

_BLOCK = 256


def _sums(lengths: Column) -> Column:
    """Running totals of an array, in blocks so that time grows with its length and not its square."""
    def step(acc: Column, x: Column) -> Column:
        total = acc["total"] + x
        return F.struct(total.alias("total"), F.concat(acc["sums"], F.array(total)).alias("sums"))

    def block(acc: Column, first: Column) -> Column:
        empty = F.struct(acc["total"].alias("total"), F.array().cast("array<bigint>").alias("sums"))
        own = F.aggregate(F.slice(lengths, first, F.lit(_BLOCK)), empty, step)
        return F.struct(own["total"].alias("total"), F.concat(acc["sums"], F.array(own["sums"])).alias("sums"))

    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("sums"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK))
    return F.flatten(F.aggregate(firsts, start, block)["sums"])


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(span: Column) -> Column:
    """Whether the digits of a span pass the check of card numbers."""
    digits = F.reverse(_digits(span))
    def add(total: Column, i: Column) -> Column:
        digit = F.coalesce(F.substring(digits, i, F.lit(1)).try_cast("int"), F.lit(0)) * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _small_parts(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda span: F.lit(True),
    "ip": _small_parts,
    "card": lambda span: F.when(F.length(_digits(span)).between(14, 19), _luhn(span)).otherwise(False),
    "phone": lambda span: F.length(_digits(span)).between(10, 15),
}


def _valid(spans: str, rule: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda x: rule(x["span"]))


def _with_spans(df: DataFrame, text: str, kind: str, pattern: str, to: str) -> DataFrame:
    """Add ``to``: every match of a pattern with its place in code points and the text before it."""
    found = df.withColumn(f"{to}_m", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = found.withColumn(f"{to}_g", F.when(F.size(f"{to}_m") > 0, F.split(text, pattern, -1)))
    found = found.withColumn(f"{to}_e", F.when(F.size(f"{to}_m") > 0, _sums(
        F.zip_with(f"{to}_g", f"{to}_m", lambda gap, m: (F.length(gap) + F.coalesce(F.length(m), F.lit(0))).cast("bigint")))))
    spans = F.transform(F.arrays_zip(F.col(f"{to}_m").alias("m"), F.col(f"{to}_e").alias("e"), F.col(f"{to}_g").alias("g")), lambda x: F.struct(
        (x["e"] - F.length(x["m"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["e"].alias("end"),
        x["m"].alias("span"), F.right(x["g"], F.lit(CONTEXT)).alias("before")))
    # The last gap has no match after it.
    held = F.when(F.size(f"{to}_m") > 0, F.filter(spans, lambda x: x["span"].isNotNull()))
    return found.withColumn(to, F.coalesce(held, F.array().cast(SPANS))).drop(f"{to}_m", f"{to}_g", f"{to}_e")


SPANS = "array<struct<start:bigint,kind:int,end:bigint,span:string,before:string>>"


def _features(x: Column) -> dict[str, Column]:
    """Format and context of a candidate."""
    span, before = x["span"], x["before"]
    number = lambda c: c.cast("double")
    return dict(zip(FEATURES, map(number, [
        x["kind"], F.length(span), F.length(_digits(span)), F.length(F.regexp_replace(span, "[A-Za-z0-9]", "")),
        span.rlike(r"[\[(]"), VALID["card"](span), F.length(span) - F.length(F.regexp_replace(span, "[A-Za-z]{5,}", "")),
        before.rlike(FOR), before.rlike(AGAINST), before.rlike(SECRET)]), strict=True))


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as nested splits with their weights, and each kind's least score."""

    trees: list[tuple[float, object]]
    least: list[float]

    def score(self, features: dict[str, Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, low, high = node
            return F.when(features[name] <= limit, value(low)).otherwise(value(high))

        return sum((weight * value(tree) for weight, tree in self.trees), F.lit(0.0))

    def accepts(self, x: Column) -> Column:
        least = F.element_at(F.array(*map(F.lit, self.least)), x["kind"] + 1)
        return self.score(_features(x)) >= least


#: Made-up candidates by kind; # stands for a digit, ? for a hexadecimal digit and * for a letter or digit.
_FORMS = {
    "email": ["ann.lee (at) example.net", "bob [at] mail [dot] example [dot] net", "eve(@)example.net"],
    "ip": ["1#[.]##[.]#[.]1##", "##(.)#(.)#(.)#", "1## . ## . # . #"],
    "card": ["####.####.####.####", "####/####/####/####", "####_####_####_###"],
    "phone": ["(0##) ###-####", "0### ### ####", "###-###-####", "## ### ####"],
    "secret": ["?" * 32, "?" * 40, "?" * 64, "*" * 20, "key_" + "*" * 32, "*" * 12 + "/" + "*" * 12 + "+" + "*" * 15],
    "id": ["###-##-####", "XX## #### #### #### #### ##", "XX##################"],
}
#: Forms that a generator also proposes, but that are names or numbers of things.
_HARMLESS = {
    "secret": ["the-old-mill-by-the-river-####", "chapter_##_of_the_manual", "photos/summer/####/picture##", "##-steps-towards-better-sleep"],
}
#: Words before a span which tell that it is personal (1) or something else (0).
_WORDS = {
    1: ["please call ", "my phone: ", "e-mail ", "credit card ", "reach me at ", "the server ", "tel. ", "contact "],
    0: ["order no. ", "invoice ", "version ", "see page ", "serial ", "total of ", "part ", "between the ", "counted ", ""],
}
_SECRET_WORDS = {
    1: ['token = "', "api_key: ", "password=", "the secret is ", "Authorization: Bearer ", 'client_secret="', "access key "],
    0: ["commit ", "sha256 ", "build ", "see ", "file ", "the checksum ", "version ", ""],
}
_ID_WORDS = {1: ["my IBAN ", "account ", "SSN: ", "social security ", "insurance no. "], 0: _WORDS[0]}


def labelled_spans(spark: SparkSession, per_form: int) -> DataFrame:
    """``per_form`` made-up candidates for each form and label, with random digits and letters.

    Bracketed mail and network addresses are what they look like, whatever
    stands before them; a card number must also pass its check.
    """
    words = {"secret": _SECRET_WORDS, "id": _ID_WORDS}
    examples = [(kind, form, 1 if kind in ("email", "ip") else label, before)
                for kind, forms in _FORMS.items() for form in forms for label, before in words.get(kind, _WORDS).items()]
    examples += [(kind, form, 0, before) for kind, forms in _HARMLESS.items() for form in forms for before in words[kind].values()]
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("example"), F.lit(KINDS.index(kind)).alias("kind"), F.lit(form).alias("form"),
                 F.lit(label).alias("label"), F.array(*map(F.lit, before)).alias("words"))
        for i, (kind, form, label, before) in enumerate(examples)]))
    made = spark.range(per_form).select("id", rows.alias("x")).select("id", "x.*")
    signs = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def drawn(c: Column, i: Column) -> Column:
        choices = F.when(c == "#", 10).when(c == "?", 16).when(c == "*", len(signs))
        at = F.pmod(F.xxhash64("id", "example", i), choices) + 1
        return F.coalesce(F.substring(F.lit(signs), at.cast("int"), F.lit(1)), c)

    word = F.element_at("words", (F.pmod(F.xxhash64("id", "form"), F.size("words")) + 1).cast("int"))
    spans = made.select("id", "kind", "label", F.array_join(F.transform(F.split("form", ""), drawn), "").alias("span"), word.alias("before"))
    return spans.withColumn("label", F.when((F.col("kind") == KINDS.index("card")) & ~_luhn(F.col("span")), 0).otherwise(F.col("label")))


def fit_judge(spark: SparkSession, per_form: int = 200, rounds: int = 12, precision: float = 0.95) -> SpanJudge:
    """Train trees on made-up spans; every fourth is kept to set the thresholds.

    A kind's threshold is the lowest score from which on ``precision`` of the
    spans kept aside are personal data; a kind without one accepts nothing.
    """
    spans = labelled_spans(spark, per_form)
    featured = spans.select("id", "label", *(c.alias(n) for n, c in _features(
        {c: F.col(c) for c in ("kind", "span", "before")}).items()))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured).cache()
    learner = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=3, seed=5)
    model = learner.fit(rows.where("id % 4 != 0"))

    def read_tree(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return FEATURES[split.featureIndex()], float(split.threshold()), read_tree(node.leftChild()), read_tree(node.rightChild())

    trees = [(float(w), read_tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    scored = model.transform(rows.where("id % 4 = 0")).select(
        F.col("kind").cast("int").alias("kind"), "label", vector_to_array("rawPrediction")[1].alias("raw"))
    held = scored.select("kind", "label", F.round(F.col("raw"), 9).alias("raw")).groupBy("kind", "raw").agg(
        F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("raw")).collect()
    rows.unpersist()
    least = []
    for kind in range(len(KINDS)):
        good = n = 0
        lowest = float("inf")
        for row in held:
            if row["kind"] == kind:
                good, n = good + row["good"], n + row["n"]
                if good >= precision * n:
                    lowest = row["raw"]
        least.append(lowest - 1e-6)
    return SpanJudge(trees, least)


def _written_out(spans: Column) -> Column:
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def find_private_data(df: DataFrame, judge: SpanJudge, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row with the plain spans of each kind in ``base`` and all spans in ``found``.

    Both are arrays ordered by start, of places in code points, end exclusive.
    A null text is empty, repeated rows agree, other columns play no part and
    an empty table gives an empty result.
    """
    rows = df.select(*[F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)], F.coalesce(text, F.lit("")).alias("_text"))
    for kind in KINDS:
        if kind in STRICT:
            rows = _with_spans(rows, "_text", kind, STRICT[kind], f"_{kind}")
            rows = rows.withColumn(f"_{kind}", _valid(f"_{kind}", VALID[kind]))
        rows = _with_spans(rows, "_text", kind, LOOSE[kind], f"_more_{kind}")
    base = F.array_sort(F.concat(*(f"_{kind}" for kind in STRICT)))
    more = F.filter(F.concat(*(f"_more_{kind}" for kind in KINDS)), judge.accepts)
    rows = rows.select(*[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)], base.alias("base"), more.alias("found"))
    return rows.withColumn("found", F.array_sort(F.array_distinct(F.concat("base", "found"))))


def redact(text: Column, found: Column) -> Column:
    """The text with every span of ``found`` replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("done"))
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    def add(acc: Column, x: Column) -> Column:
        piece = F.concat(F.substring(text, (acc["done"] + 1).cast("int"), (x["start"] - acc["done"]).cast("int")), F.lit("["), name(x), F.lit("]"))
        return F.struct(
            F.concat(acc["text"], F.when(x["start"] >= acc["done"], piece).otherwise("")).alias("text"),
            F.greatest(acc["done"], x["end"]).alias("done"))
    return F.aggregate(found, start, add, lambda acc: F.concat(acc["text"], F.substring(text, (acc["done"] + 1).cast("int"), F.length(text))))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(read(spark, data_dir, "documents"), fit_judge(spark), ["doc_id"])
    of_kind = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *(of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(STRICT)),
        F.sha2(_written_out(F.col("base")), 256).alias("base_sha256"), _written_out(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_found"))
