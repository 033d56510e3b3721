"""Toxicity scores from a learned lexicon, matched with tolerance for misspellings.

The lexicon holds words, and stems of words, that occur significantly more often in texts
marked toxic.  Its words form a trie; a Levenshtein automaton for each word of a text walks
the trie and accepts entries within the allowed edits.  Hits are weighed by their context: a hit within
quotation marks or on a quoted line counts apart from direct abuse.  A logistic regression on
the hit counts turns them into a score between 0 and 1.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.llm.tables import read, sampled
from adfunnel.sources.workspace import ensure_checkpoint_dir

TRAINING_TEXTS = 12_000
LEXICON_SIZE = 5_000
THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6, 7)
FEATURES = ["direct", "quoted", "misspelled", "share"]

_WORD = re.compile(r"[^\W\d_]+")
_QUOTED = re.compile(r'"[^"\n]+"|“[^”\n]+”|«[^»\n]+»|^[ \t]*>.*$', re.MULTILINE)


class Lexicon:
    """Toxic words and stems, with a trie over the words for matching within one edit.

    ``clean`` holds words near a toxic one that are ordinary words themselves.  Words of fewer
    than five letters match exactly only, as one edit makes them other words.
    """

    def __init__(self, words: set[str], stems: set[str], clean: set[str] = frozenset()):
        self.words, self.stems, self.clean = words, stems, clean
        self.stem_lengths = sorted({len(s) for s in stems})
        self.trie: dict = {}
        self.heads: dict[int, set[str]] = {}
        self.tails: dict[int, set[str]] = {}
        for word in (w for w in words if len(w) >= 5):
            node = self.trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = word
            half = len(word) // 2
            self.heads.setdefault(half, set()).add(word[:half])
            self.tails.setdefault(len(word) - half, set()).add(word[half:])
        self.known: dict[str, str] = {}

    def kind(self, word: str) -> str:
        """'exact', 'misspelled' or '' for a word in lower case."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[word] = self._kind(word)
        return found

    def _kind(self, word: str) -> str:
        if word in self.words or any(word[:n] in self.stems for n in self.stem_lengths if n < len(word)):
            return "exact"
        if len(word) < 4 or word in self.clean:
            return ""
        # One edit leaves the first or the second half of an entry as it is.
        if any(word[:n] in s for n, s in self.heads.items()) or any(word[-n:] in s for n, s in self.tails.items()):
            return "misspelled" if self.within_one_edit(word) else ""
        return ""

    def within_one_edit(self, word: str) -> bool:
        """Walk the trie with the word's Levenshtein automaton; states are (place, edits)."""
        end = len(word)
        stack = [(self.trie, frozenset({(0, 0), (1, 1)}))]
        while stack:
            node, states = stack.pop()
            if "" in node and any(end - place + edits <= 1 for place, edits in states):
                return True
            for letter, child in node.items():
                if not letter:
                    continue
                after = set()
                for place, edits in states:
                    if place < end and word[place] == letter:
                        after.add((place + 1, edits))
                    if edits == 0:
                        after |= {(place, 1), (place + 1, 1)}
                        if place + 1 < end and word[place + 1] == letter:
                            after.add((place + 2, 1))
                after = frozenset((p, e) for p, e in after if p <= end)
                if after:
                    stack.append((child, after))
        return False

    def features(self, text: str | None) -> list[float]:
        """Direct, quoted and misspelled hits, and the share of words that are direct hits."""
        lowered = (text or "").lower()
        words = _WORD.findall(lowered)
        kinds = {w: k for w in set(words) if (k := self.kind(w))}
        if not kinds:
            return [0.0] * len(FEATURES)
        quotes = [m.span() for m in _QUOTED.finditer(lowered)]
        counts = {"exact": 0, "misspelled": 0, "quoted": 0}
        for m in _WORD.finditer(lowered):
            if kind := kinds.get(m.group()):
                within = any(a <= m.start() < b for a, b in quotes)
                counts["quoted" if within else kind] += 1
        direct = counts["exact"]
        return [*np.log1p([direct, counts["quoted"], counts["misspelled"]]).tolist(), 10 * direct / len(words)]


def _terms(texts: DataFrame) -> DataFrame:
    """How many toxic and clean texts hold each word."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    return (
        texts.select("toxic", F.explode(words).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )


def _stems(terms: DataFrame) -> DataFrame:
    """Counts for the beginnings that at least three words share."""
    lengths = F.array(*[F.lit(n) for n in STEM_LENGTHS])
    start = F.transform(lengths, lambda n: F.when(F.length("term") > n, F.substring(F.col("term"), F.lit(1), n)))
    return (
        terms.select(F.explode(start).alias("stem"), "bad", "good")
        .where("stem is not null")
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("forms"))
        .where("forms >= 3")
        .select(F.col("stem").alias("term"), "bad", "good", F.lit(True).alias("stem"))
    )


def _significant(terms: DataFrame) -> list:
    """Words and stems whose share of toxic texts can't be chance, given how many words there are.

    The log-likelihood ratio against the overall share has to exceed the logarithm of the
    number of words, and nearly all texts with the entry have to be toxic.
    """
    bad, good, several = terms.agg(F.sum("bad"), F.sum("good"), F.count_if(F.col("bad") >= 2)).first()
    if not bad or not good:
        return []
    share, n = bad / (bad + good), F.col("bad") + F.col("good")
    evidence = F.col("bad") * F.log(F.col("bad") / n / F.lit(share)) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / n / F.lit(1 - share))
    ).otherwise(0.0)
    entries = terms.withColumn("stem", F.lit(False)).unionByName(_stems(terms)).where("bad >= 2 and bad >= 9 * good")
    entries = entries.withColumn("evidence", evidence).where(F.col("evidence") >= float(np.log(max(several, 2)) + 2))
    return entries.orderBy(F.desc("evidence"), "term").limit(LEXICON_SIZE).collect()


def learn(labelled: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and regression weights from columns ``text`` and ``toxic`` (0 or 1).

    The strongest entries enter the lexicon first; texts that they explain are set aside, and
    the rest is counted anew.  Words that merely stand beside a toxic one thus stay out.
    Learns from the rows given; the caller bounds them.  Without toxic rows or without clean
    ones the lexicon is empty and every text scores the share of toxic rows.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("long").alias("toxic"))
    labelled = labelled.dropDuplicates(["text", "toxic"]).checkpoint()
    words, stems, unexplained, first = set(), set(), labelled, None
    while True:
        terms = _terms(unexplained).checkpoint()
        first = terms if first is None else first
        found = _significant(terms)
        strong = [r for r in found if r["evidence"] >= found[0]["evidence"] / 3]
        if not strong:
            break
        words |= {r["term"] for r in strong if not r["stem"]}
        stems |= {r["term"] for r in strong if r["stem"]}
        measured = with_features(unexplained, Lexicon(words, stems), ["toxic", "text"])
        unexplained = measured.where("features[0] + features[1] = 0").select("row.text", "row.toxic")
    lexicon = Lexicon(words, stems)

    def near(batches):
        for batch in batches:
            close = [lexicon.kind(t) == "misspelled" for t in batch.column(0).to_pylist()]
            yield batch.filter(pa.array(close, pa.bool_()))

    ordinary = first.where("good > 0").select("term").mapInArrow(near, "term string").collect()
    lexicon = Lexicon(words, stems, {r["term"] for r in ordinary})
    rows = with_features(labelled, lexicon, ["toxic"]).select("row.toxic", "features").toPandas()
    if not rows["toxic"].nunique() == 2:
        share = rows["toxic"].mean() if len(rows) else 0.0
        return lexicon, np.array([np.log((share + 1e-3) / (1 - share + 1e-3))] + [0.0] * len(FEATURES))
    return lexicon, _fit(np.array(rows["features"].tolist(), float), rows["toxic"].to_numpy(float))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge keeps the weights of unseen features at 0."""
    x = np.c_[np.ones(len(x)), x]
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def with_features(texts: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """``row``, a struct of the columns ``keep`` whatever their names, and ``features`` of the text."""
    texts = texts.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    schema = T.StructType([texts.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measure(batches):
        for batch in batches:
            rows = [lexicon.features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["row", "features"])

    return texts.mapInArrow(measure, schema)


def scored(texts: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """``row``, a struct of the columns ``keep``, and ``score`` from 0 to 1."""
    lexicon, weights = learn(labelled)
    z = F.lit(float(weights[0]))
    for i, w in enumerate(weights[1:]):
        z = z + F.col("features")[i] * float(w)
    return with_features(texts, lexicon, keep).select("row", (1 / (1 + F.exp(-z))).alias("score"))


def toxicity(texts: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``texts`` with ``score`` from 0 to 1; null and empty texts score as texts without hits."""
    return scored(texts, labelled, keep).select("row.*", "score")


def held_out(doc_id) -> F.Column:
    """A quarter of the documents, by a checksum of their id, from which no labels are learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """About ``TRAINING_TEXTS`` labelled documents that aren't held out, taken by hash of their id."""
    labels = read(spark, folder, "labels").where("toxic is not null and doc_id is not null").where(~held_out("doc_id"))
    chosen = sampled(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), TRAINING_TEXTS, "doc_id")
    return read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document: doc_id, held_out, score, predicted."""
    scores = toxicity(read(spark, folder, "documents"), training_rows(spark, folder), ["doc_id"])
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score under the threshold, with their columns."""
    return scored(docs, labelled, docs.columns).where(F.col("score") < THRESHOLD).select("row.*")
