"""Conversations rebuilt from quotations.

Replies quote what they answer, with one > for every level of quoting. Mail programs wrap quotes
anew and people shorten them, so lines can't be compared as they stand. Consecutive lines of one
level are joined to a passage, and passages compared by pieces: sentences, and runs of `RUN_WORDS`
words. A quoted piece is hashed and looked up among those that earlier messages of the conversation
wrote themselves. The message that most of the least deeply quoted pieces come from is the one
answered. Quotes are then removed, and the replies ordered by thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.llm.tables import pinned

#: Words by which a part of a sentence is recognised.
RUN_WORDS = 8

_QUOTE = r"^[ \t]*+>[ \t>]*+"
_WHITE = " \t\n\x0b\f\r"
_SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])\s*(?=\S)"


def quote_level(line: Column) -> Column:
    """Number of > signs a line begins with, white space between them ignored."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), r"[^>]", "")).cast("int")


def normalised(line: Column) -> Column:
    """A line without quote signs, case and repeated or outer white space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _QUOTE, "")), r"\s+", " "))


def without_quotes(text: Column) -> Column:
    """A text's own lines, without empty lines at either end."""
    own = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(_QUOTE))
    return F.btrim(F.array_join(own, "\n"), F.lit(_WHITE))


def passages(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, lines) of every run of consecutive lines of one quote level, the
    lines normalised and without empty ones."""
    line = lambda raw: F.struct(quote_level(raw).alias("level"), normalised(raw).alias("line"))
    lines = messages.select("conv_id", "turn", F.filter(F.transform(F.split("text", "\n"), line), lambda x: x.line != "").alias("lines"))
    begins = lambda x, i: F.when((i == 0) | (F.get("lines", i - 1).level != x.level), i)
    lines = lines.select("*", F.array_compact(F.transform("lines", begins)).alias("starts"))
    run = lambda start, k: F.slice("lines", start + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - start)
    runs = lines.select("conv_id", "turn", F.explode_outer(F.transform("starts", run)).alias("run")).where("run is not null")
    return runs.select("conv_id", "turn", F.col("run")[0].level.alias("level"), F.col("run.line").alias("lines"))


def pieces(found: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage): hashes of the pieces of every passage. Sentences are taken
    from the joined lines and from each line, for headings without a full stop. Of written text
    every run of words counts; of quoted text, runs that cover it are enough to find it."""
    found = found.withColumn("joined", F.array_join("lines", " ")).withColumn("words", F.split("joined", " "))
    last = F.size("words") - RUN_WORDS
    every = F.sequence(F.lit(0), last)
    covering = F.array_union(F.sequence(F.lit(0), last, F.lit(RUN_WORDS)), F.array(last))
    starts = F.when(last < 0, F.array().cast("array<int>")).when(F.col("level") == 0, every).otherwise(covering)
    runs = F.transform(starts, lambda k: F.xxhash64(F.array_join(F.slice("words", k + 1, RUN_WORDS), " ")))
    sentences = F.concat(F.split("joined", _SENTENCE_END), F.flatten(F.transform("lines", lambda line: F.split(line, _SENTENCE_END))))
    hashes = F.array_distinct(F.concat(F.transform(sentences, lambda text: F.xxhash64(text)), runs))
    # A plain explode() makes Spark test the arrays beforehand, which repeats the work for every word.
    return found.select("conv_id", "turn", "level", F.explode_outer(hashes).alias("passage")).where("passage is not null")


def answered_messages(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, parent) of every message that quotes an earlier one. A piece written by
    several messages belongs to the first, so a lookup finds one message at most, however often
    a piece occurs."""
    found = pieces(passages(messages))
    written = found.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("parent"))
    quoted = found.where("level > 0").join(written, ["conv_id", "passage"]).where("parent < turn")
    votes = quoted.groupBy("conv_id", "turn", "level", "parent").agg(F.count("*").alias("pieces"))
    best = F.max_by("parent", F.struct(-F.col("level"), F.col("pieces"), F.col("parent")))
    return votes.groupBy("conv_id", "turn").agg(best.alias("parent"))


def threads(parents: DataFrame) -> DataFrame:
    """(conv_id, turn, thread, depth): the first message above each reply and the number of steps
    to it. Every round doubles the steps taken, so a thread of n replies takes log2(n) rounds, and
    replies that have reached their first message are left alone."""
    above = parents.select("conv_id", F.col("turn").alias("parent"), F.lit(False).alias("first"))
    state = parents.join(above, ["conv_id", "parent"], "left").select(
        "conv_id", "turn", F.col("parent").alias("thread"), F.lit(1).cast("bigint").alias("depth"), F.coalesce("first", F.lit(True)).alias("done")
    )
    while True:
        state = pinned(state)
        open_ = state.where("not done")
        if open_.isEmpty():
            return state.drop("done")
        above = state.selectExpr("conv_id", "turn thread", "thread higher", "depth more", "done above_done")
        moved = open_.join(above, ["conv_id", "thread"]).selectExpr("conv_id", "turn", "higher thread", "depth + more depth", "above_done done")
        state = state.where("done").unionByName(moved)


def link_quotations(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, parent, thread, depth, text) of every message (conv_id, turn, role,
    text); sorted by conv_id, thread and turn, a reply follows what it answers.

    `parent` is the turn answered, NULL where nothing earlier is quoted; `thread` the turn its
    thread began with; `text` has the message's own lines. Repeated rows are one message. Different
    texts of one conv_id and turn are all kept and share their place in the thread. A message without a turn can't be ordered: it begins a
    thread of its own, with a NULL thread. A NULL text is empty.
    """
    messages = messages.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), "role", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    known = pinned(messages.where("conv_id is not null and turn is not null").distinct())
    parents = pinned(answered_messages(known))
    placed = known.join(parents, ["conv_id", "turn"], "left").join(threads(parents), ["conv_id", "turn"], "left")
    loose = messages.where("conv_id is null or turn is null").withColumn("parent", F.lit(None).cast("bigint")).withColumns(
        {"thread": F.lit(None).cast("bigint"), "depth": F.lit(0).cast("bigint")}
    )
    placed = placed.withColumns({"thread": F.coalesce("thread", "turn"), "depth": F.coalesce("depth", F.lit(0))})
    return placed.unionByName(loose).select("conv_id", "turn", "role", "parent", "thread", "depth", without_quotes(F.col("text")).alias("text"))
