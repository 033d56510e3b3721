"""Conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level.  Lines of one level that follow each other are
read as one text, whatever width a mail program wrapped them at, and cut into passages: its
sentences, and its lines as they stand.  Each passage is normalised and hashed; a quoted one
belongs to the latest earlier message of the conversation that has it as its own.  A message
answers the one from which most of its first-level quotes come, or those of the next level where
no quote of the first has a source.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.sources.workspace import ensure_checkpoint_dir, stored

_MARKS = r"^((?:[ \t]*>)*)"
# A change of level, and a blank line, within the lines put together again.
_LEVEL, _BLANK = "\x01", "\x02"
_SENTENCE_END = rf"[.!?…]+[\"'”’»)\]]*(?=\s|$|[{_LEVEL}{_BLANK}])|[。！？]|{_BLANK}"
# Message numbers that one task handles of a conversation's thread or passage.
SLICE = 4096


def _level(line: F.Column) -> F.Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", ""))


def _hashed(level: F.Column, text: F.Column) -> F.Column:
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.struct(level.alias("level"), F.when(plain != "", F.xxhash64(plain)).alias("hash"))


def _passages(text: str) -> F.Column:
    """Level and hash of each line and each sentence that has letters or digits."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), f"[\r{_LEVEL}{_BLANK}]", ""), "\n")
    pairs = F.slice(F.arrays_zip(lines.alias("line"), F.concat(F.array(F.lit(None).cast("string")), lines).alias("above")), 1, F.size(lines))

    def joined(pair):
        level, content = _level(pair["line"]), F.regexp_replace(pair["line"], _MARKS, "")
        same = level.eqNullSafe(_level(pair["above"]))
        return F.concat(F.when(same, " ").otherwise(F.concat(F.lit(_LEVEL), level, F.lit(">"))), F.when(F.trim(content) == "", _BLANK).otherwise(content))

    runs = F.filter(F.split(F.array_join(F.transform(pairs, joined), ""), _LEVEL), lambda run: run != "")

    def sentences(run):
        level = F.substring_index(run, ">", 1)
        return F.transform(F.split(F.substr(run, F.length(level) + 2), _SENTENCE_END), lambda x: _hashed(level.cast("int"), x))

    whole = F.transform(lines, lambda line: _hashed(_level(line), line))
    return F.array_distinct(F.filter(F.concat(whole, F.flatten(F.transform(runs, sentences))), lambda x: x["hash"].isNotNull()))


def _over_earlier(rows: DataFrame, keys: list[str], value: F.Column, combine: Callable, name: str) -> DataFrame:
    """``rows`` with ``value`` combined (F.max or F.sum) over the smaller message numbers of the same ``keys``.

    Messages are taken in slices, whose results are then combined, so long conversations are spread over tasks.
    """
    rows = rows.withColumns({"_slice": F.floor(F.col("message") / SLICE), "_value": value})
    slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys, "_slice").agg(combine("_value").alias("_whole")).withColumn("_before", combine("_whole").over(slices)).drop("_whole")
    within = combine("_value").over(Window.partitionBy(*keys, "_slice").orderBy("message").rangeBetween(Window.unboundedPreceding, -1))
    both = rows.withColumn("_within", within).join(before, [*keys, "_slice"])
    total = F.greatest("_within", "_before") if combine is F.max else F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return both.withColumn(name, total).drop("_slice", "_value", "_within", "_before")


def unquoted(text: str) -> F.Column:
    """The text without its quoted lines and the blank lines around them."""
    own = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(r"^[ \t]*>"))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def replies(messages: DataFrame) -> DataFrame:
    """(conversation, message, reply_to) for each message that quotes an earlier one.

    ``messages`` has conversation, message (numbers in sending order) and text.
    """
    known = messages.where("conversation is not null and message is not null")
    passages = known.select("conversation", "message", F.explode(_passages("text")).alias("passage")).select("conversation", "message", "passage.*").distinct()
    passages = stored(passages, "passages")
    own = F.when(F.col("level") == 0, F.col("message"))
    quotes = _over_earlier(passages, ["conversation", "hash"], own, F.max, "source").where("level > 0 and source is not null")
    votes = quotes.groupBy("conversation", "message", "level", "source").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("conversation", "message").agg(F.max(F.struct(-F.col("level"), "n", "source"))["source"].alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """``messages`` with reply_to, thread, depth and position, and ``text`` without quotes.

    A thread is the message that started it and all direct and indirect replies; ``position``
    puts each reply after what it answers.  A message without known quotes starts a thread.
    Repeated rows stay and have positions of their own.  Rows without a conversation or message
    number are linked to nothing.  Columns of ``messages`` that are named like the added ones
    are replaced.
    """
    messages = messages.drop("reply_to", "thread", "depth", "position")
    ensure_checkpoint_dir(messages.sparkSession)
    parents = replies(messages).checkpoint()
    # Each round doubles the distance to the ancestor that a message points at.  Messages that
    # point at the start of their thread are done, and only the others go on.
    links = parents.select("conversation", "message", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    done, open_links = links.limit(0), links
    while True:
        above = links.select("conversation", F.col("message").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        stepped = open_links.join(above, ["conversation", "thread"], "left").checkpoint()
        done = done.unionByName(stepped.where("higher is null").select("conversation", "message", "thread", "depth"))
        open_links = stepped.where("higher is not null").select("conversation", "message", F.col("higher").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"))
        links = done.unionByName(open_links)
        if open_links.isEmpty():
            break
    known = parents.join(links, ["conversation", "message"])
    sizes = messages.where("conversation is not null and message is not null").groupBy("conversation", "message").agg(F.count(F.lit(1)).alias("_rows"))
    placed = sizes.join(known, ["conversation", "message"], "left").withColumn("thread", F.coalesce("thread", "message"))
    placed = _over_earlier(placed, ["conversation", "thread"], F.col("_rows"), F.sum, "_earlier").drop("_rows")
    joined = messages.join(placed, ["conversation", "message"], "left")
    copies = Window.partitionBy("conversation", "message").orderBy(F.xxhash64("text"))
    return joined.withColumns(
        {
            "thread": F.coalesce("thread", "message"),
            "depth": F.coalesce("depth", F.lit(0)),
            "position": (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(copies)).cast("int"),
            "text": unquoted("text"),
        }
    ).drop("_earlier")
