"""Finding and removing personal data, and the words that would still reveal it.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Removing them is not
enough where another word stands for the same person throughout the corpus.  Each value found
is a protected entity; the words of all texts that mention it are measured by pointwise mutual
information over the whole corpus.  A word that gives away more than ``DISCLOSURE`` of the information in
an entity is replaced too, in the texts that mention the entity.

Everything runs as DataFrame expressions.  Positions are code points, with exclusive ends.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.sources.workspace import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive forms of the plain patterns: same matches, without backtracking over long texts.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TEXTS = 3
DISCLOSURE = 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    backwards = F.split(F.reverse(digits), "(?<=.)(?=.)")
    double = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    value = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, double(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(value, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    digits = _digits(match)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["value"])


def _located(text: Column, pattern: Column | str, matches: Column, kind: str) -> Column:
    """Spans of the matches: the text between them gives their positions."""
    gaps = F.split(text, pattern)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gaps"])
        end = begin + F.length(pair["matches"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["matches"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gaps"), matches.alias("matches"))
    return F.aggregate(pairs, start, step, lambda s: s["spans"])


def with_base_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``_base``: kind, start, end and value of each valid match, by kind and start.

    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumns(
        {f"_{k}": F.when(text.contains(NEEDED[k]), F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0))) for k in KINDS}
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    located = found.withColumns(
        {
            f"_{k}": F.when(
                F.exists(f"_{k}", partial(_valid, k)),
                F.filter(_located(text, F.lit(PATTERNS[k]), F.col(f"_{k}"), k), partial(_valid_span, k)),
            ).otherwise(none)
            for k in KINDS
        }
    )
    return located.withColumn("_base", F.concat(*[f"_{k}" for k in KINDS])).drop(*[f"_{k}" for k in KINDS])


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]{2,}"), F.lit(0)))


def revealing_terms(found: DataFrame, text_column: str = "text") -> DataFrame:
    """(digest, terms): for each text that mentions a value, the words that reveal one of its values.

    Takes the output of ``with_base_spans``.  An entity is a value found.  With N texts, the share
    of an entity's information that a term gives away is
    log(N * n(e,t) / (n(e) * n(t))) / log(N / n(e)).  Copies count in all of these numbers alike,
    so they don't move the shares; as evidence they count once.  An entity or pair that fewer than
    ``TEXTS`` different texts hold has no revealing words: so few say too little about which of
    their words belong to a value.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Values stand apart from the words: parts of an address don't reveal it.
    rest = F.aggregate("_base.value", text, lambda t, value: F.replace(t, value, F.lit(" ")))
    held = F.struct(F.array_distinct("_base.value").alias("entities"), _words(rest).alias("terms"))
    mentioning = found.where(F.size("_base") > 0).select(F.xxhash64(text).alias("digest"), held.alias("held"))
    mentioning = stored(mentioning.groupBy("digest").agg(F.first("held").alias("held"), F.count(F.lit(1)).alias("copies")), "mentions")
    # Entities that the same texts mention have the same revealing words; one stands for all.
    mentions = mentioning.select("digest", "copies", F.explode("held.entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.bit_xor("digest").alias("texts"), F.count(F.lit(1)).alias("n_texts"))
    entities = entities.where(F.col("n_texts") >= TEXTS).groupBy("n_entity", "n_texts", "texts").agg(F.min("entity").alias("entity"))
    mentions = stored(mentions.join(entities.select("entity", "n_entity"), "entity"), "entities")
    pairs = mentions.join(mentioning.select("digest", "held.terms"), "digest").select("entity", "n_entity", "copies", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("entity", "n_entity", "term").agg(F.sum("copies").alias("n_both"), F.count(F.lit(1)).alias("n_texts"))
    pairs = stored(pairs.where(F.col("n_texts") >= TEXTS), "pairs")
    frequencies = found.select(F.explode(_words(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    n = F.lit(float(max(found.count(), 2)))
    information = F.log(n / F.col("n_entity"))
    shared = F.log(n * F.col("n_both") / F.col("n_entity") / F.greatest("n_term", "n_both"))
    revealing = pairs.join(frequencies, "term").where((information > 0) & (shared >= DISCLOSURE * information)).select("entity", "term")
    return mentions.join(revealing, "entity").groupBy("digest").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def with_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: the latter also has the terms that reveal a value.

    Only texts that mention a value are brought together with terms; the others stay where they are.
    """
    found = with_base_spans(docs, text_column)
    terms = stored(revealing_terms(found, text_column), "terms").select(F.col("digest").alias("_digest"), F.array_join("terms", "|").alias("_terms"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    joined = found.where(F.size("_base") > 0).withColumn("_digest", F.xxhash64(text)).join(terms, "_digest", "left").withColumn("_pattern", pattern)
    matched = joined.withColumn("_matches", F.when(F.col("_pattern").isNotNull(), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))))
    added = F.when(F.size("_matches") > 0, _located(text, F.col("_pattern"), F.col("_matches"), "term"))
    # A term within an e-mail address is already covered.
    outside = F.filter(added, lambda t: ~F.exists("_base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    spans = F.when(added.isNull(), F.col("_base")).otherwise(F.concat("_base", outside))
    matched = matched.withColumn("_spans", spans).drop("_digest", "_terms", "_pattern", "_matches")
    return matched.unionByName(found.where(F.size("_base") == 0).withColumn("_spans", F.col("_base")))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = with_spans(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("_base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed("_base").cast("binary"), 256).alias("base_sha256"), listed("_spans").alias("spans"))


def _replaced(found: DataFrame, spans: str) -> DataFrame:
    """``found`` with the spans of ``text`` replaced by their kind, as in ``[EMAIL]``."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("text")

    def step(state, s):
        gap = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.when(s["start"] >= state["at"], gap).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at")
        )

    def rest(state):
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    clean = F.aggregate(ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, rest)
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by labels, and ``n_chars`` to match.

    Overlapping spans are replaced together, by the kind of the first.  A number that only a
    neighbouring one kept from matching shows once that is gone, so the patterns run again on
    the result.  Null texts stay null.
    """
    first = _replaced(with_spans(docs), "_spans").withColumnRenamed("_spans", "_first").drop("_base")
    second = _replaced(with_base_spans(first), "_base")
    if "n_chars" in docs.columns:
        changed = (F.size("_first") > 0) | (F.size("_base") > 0)
        second = second.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return second.select(*docs.columns)
