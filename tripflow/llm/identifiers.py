"""Personal data in texts: known forms, and identifiers that stand where known ones do.

E-mail and IP addresses, card and phone numbers are found by their form. They
are the seeds of a bootstrap: the words before them are patterns, everything
with a digit that follows a pattern is an instance, and patterns and instances
score each other over a few rounds. Instances of patterns that nearly always
introduce one kind of identifier are taken as that kind, whatever their form.
All of it is SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

# The forms match what the plain expressions in the comments match, leftmost and without
# overlap. Possessive repeats and the look back to the start of a run keep long runs linear.
FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
_SIGN = {"email": "@", "ip": ".", "phone": "+"}
_WORD_WITH_DIGIT = r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
# Adjacent words of one line, so that an identifier written in groups is found whole.
_WORDS_WITH_DIGITS = rf"(?<![^\x20\x09-\x0D]){_WORD_WITH_DIGIT}(?:[\x20\x09]++{_WORD_WITH_DIGIT})*+"

CONTEXT_WORDS = 2
CONTEXT_CHARS = 64
ROUNDS = 3
#: Different seeds that a pattern must introduce, and its least score.
SUPPORT, CONFIDENCE = 3, 0.6

_FOUND = "struct<at: int, before: string, found: array<struct<start: int, end: int, value: string, context: string>>>"


def _occurrences(text: Column, form: str) -> Column:
    """Start, end, value and words before each match of ``form``, in code points; in the words before, ``#`` is one with a digit."""
    between = F.split(text, form, -1)
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(values)), values,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    before = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+){%d}$" % CONTEXT_WORDS

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.value)
        near = F.right(F.concat(state.before, pair.gap), F.lit(CONTEXT_CHARS))
        context = F.regexp_replace(F.lower(F.regexp_extract(near, before, 0)), _WORD_WITH_DIGIT, "#")
        passed = F.right(F.concat(near, pair.value), F.lit(CONTEXT_CHARS))
        return F.struct(end.alias("at"), passed.alias("before"), F.concat(state.found, F.array(F.struct(
            start.alias("start"), end.alias("end"), pair.value.alias("value"),
            F.regexp_replace(context, r"[\x20\x09-\x0D]+", " ").alias("context")))).alias("found")).cast(_FOUND)

    return F.aggregate(pairs, F.struct(F.lit(0), F.lit(""), F.array()).cast(_FOUND), add, lambda state: state.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' checksum is a multiple of ten, every second from the right doubled."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*(F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
        .otherwise(d.cast("int")))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_forms(documents: DataFrame) -> DataFrame:
    """Adds ``email``, ``ip``, ``card`` and ``phone``, each an array of occurrences, and ``others``: runs of words with digits."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<start:int,end:int,value:string,context:string>>")
    digit = text.rlike("[0-9]")
    columns = {}
    for kind, form in FORMS.items():
        possible = digit & text.contains(_SIGN[kind]) if kind in _SIGN and kind != "email" else (
            text.contains("@") if kind == "email" else digit)
        columns[kind] = F.when(possible, F.filter(
            _occurrences(text, form), lambda x: _valid(kind, x.value))).otherwise(none)
    columns["others"] = F.when(digit, _occurrences(text, _WORDS_WITH_DIGITS)).otherwise(none)
    return documents.withColumns(columns)


def score_patterns(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """``context`` and ``kind`` of the patterns that nearly always introduce that kind.

    ``seeds`` (``kind``, ``context``, ``value``) are certain instances,
    ``others`` (``context``, ``value``) possible ones. In each round a
    pattern's score is the mean of its instances' and an instance's the mean
    of its patterns'; seeds keep 1.
    """
    spark = seeds.sparkSession
    supported = seeds.filter("context != ''").groupBy("context", "kind").agg(
        F.count_distinct("value").alias("n")).filter(F.col("n") >= SUPPORT).select("context", "kind")
    known = seeds.select("kind", "context", "value").distinct().join(supported, ["context", "kind"], "left_semi")
    unknown = others.distinct().join(supported, "context").join(known, ["kind", "context", "value"], "left_anti")
    edges = materialize(known.withColumn("seed", F.lit(True)).unionByName(unknown.withColumn("seed", F.lit(False)))
                        .withColumn("score", F.col("seed").cast("double")), work_dir(spark, "pattern_instances"))
    patterns = edges.groupBy("context", "kind").agg(F.avg("score").alias("confidence"))
    for _ in range(ROUNDS - 1):
        instances = edges.join(patterns, ["context", "kind"]).groupBy("kind", "value").agg(
            F.when(F.max("seed"), F.lit(1.0)).otherwise(F.avg("confidence")).alias("belief"))
        patterns = edges.join(instances, ["kind", "value"]).groupBy("context", "kind").agg(
            F.avg("belief").alias("confidence"))
    return patterns.filter(F.col("confidence") >= CONFIDENCE).select("context", "kind")


def find_identifiers(documents: DataFrame) -> DataFrame:
    """Personal data of each row of ``documents``.

    Returns ``doc_id``, ``text``, ``base`` and ``spans``: arrays of ``start``,
    ``kind`` (its place in ``KINDS``) and ``end`` in code points, end
    exclusive, in this order. ``base`` has what the known forms match;
    ``spans`` also has the runs of words with digits that follow a
    high-confidence pattern, up to the first word that a base span touches. Null texts have none. Rows that share an id
    must have the same text.
    """
    spark = documents.sparkSession
    found = materialize(known_forms(documents.select("doc_id", "text")).drop("text"), work_dir(spark, "identifiers"))
    seeds = None
    for kind in KINDS:
        rows = found.select(F.lit(kind).alias("kind"), F.inline(kind)).select("kind", "context", "value")
        seeds = rows if seeds is None else seeds.unionByName(rows)
    others = found.select("doc_id", F.inline("others"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    discovered = others.join(score_patterns(seeds, others.select("context", "value")), "context").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", place.alias("kind"), "value")).alias("more"))
    base = F.array_sort(F.concat(*(F.transform(kind, lambda x: F.struct(
        x.start.alias("start"), F.lit(i).alias("kind"), x.end.alias("end"))) for i, kind in enumerate(KINDS))))

    def free(x: Column) -> Column:
        taken = F.array_min(F.transform(F.filter("base", lambda b: (b.start < x.start + F.length(x.value)) & (x.start < b.end)),
                                        lambda b: b.start))
        whole_words = F.regexp_extract(F.left(x.value, taken - x.start), r"^([\s\S]*[^\x20\x09])[\x20\x09]+[^\x20\x09]*$", 1)
        return F.struct(x.start.alias("start"), x.kind.alias("kind"), (x.start + F.length(
            F.when(taken.isNull(), x.value).otherwise(whole_words))).alias("end"))

    more = F.filter(F.transform(F.coalesce("more", F.array()), free), lambda x: x.end > x.start)
    return found.select("doc_id", base.alias("base")).join(discovered, "doc_id", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x.kind + 1), x.start, x.end)), ",")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each identifier in ``text`` replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for all. Null texts and other columns stay, whatever their names.
    """
    spans = find_identifiers(documents).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("of_doc"), "spans").dropDuplicates(["of_doc"])
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    state = "struct<at: int, parts: array<string>>"

    def add(done: Column, x: Column) -> Column:
        fresh = F.concat(done.parts, F.array(F.substr("row.text", done.at + 1, x.start - done.at), F.element_at(names, x.kind + 1)))
        return F.struct(F.greatest(done.at, x.end).alias("at"),
                        F.when(x.start >= done.at, fresh).otherwise(done.parts).alias("parts")).cast(state)

    clean = F.aggregate("spans", F.struct(F.lit(0), F.array()).cast(state), add, lambda done: F.concat(
        F.array_join(done.parts, ""), F.substr("row.text", done.at + 1)))
    joined = documents.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("of_doc"), "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(clean)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_identifiers(load_table(spark, root, "documents"))
    counts = [F.size(F.filter("base", lambda x: x.kind == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
