"""Conversations from messages that quote each other."""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from torbido.llm.texts import free_name
from torbido.workspace import materialize

QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+")
_LINE_END = re.compile(r"\r?\n")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")

#: Turns of a conversation in which one task looks for the author of a passage.
BUCKET_TURNS = 256


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str, str]]]:
    """A message without its quotes, and its passages as ``(level, passage, part)``.

    A passage is a run of lines at one quote level, parted by blank lines or changes
    of level.  Level 0 is the author's own text, level 1 a quote, level 2 a quote in it.  ``passage`` and ``part`` are
    digests that ignore case, quote marks and how white space is set.  The first part of a passage is
    the passage itself; its lines and sentences follow, since a quote may have been trimmed to them.
    """
    own, runs, open_ = [], [], False
    for line in _LINE_END.split(text or ""):
        marks = QUOTE_MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end():].removeprefix(" ") if marks else line
        if not level:
            own.append(rest)
        plain = " ".join(rest.lower().split())
        if plain and open_ and runs[-1][0] == level:
            runs[-1][1].append(plain)
        elif plain:
            runs.append((level, [plain]))
        open_ = bool(plain)
    found = []
    for level, lines in runs:
        whole = " ".join(lines)
        parts = dict.fromkeys([whole, *lines, *_SENTENCE_END.split(whole)])
        digests = [xxh3_128_hexdigest(p.encode("utf-8", "replace")) for p in parts]
        found += [(level, digests[0], d) for d in digests]
    return "\n".join(own).strip(" \t\r\n"), found


def parse_quotes(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """``messages`` with ``own``, the text without quotes, and ``passages`` (see :func:`split_quotes`).

    Columns of these names are replaced.  Null and empty texts have no passages and an empty ``own``.
    """
    @F.pandas_udf("own string, passages array<struct<level int, passage string, part string>>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        found = [split_quotes(t) for t in texts]
        return pd.DataFrame({"own": [own for own, _ in found], "passages": [
            [dict(zip(("level", "passage", "part"), p)) for p in passages] for _, passages in found]})

    parsed = free_name(messages, "parsed")
    return messages.withColumn(parsed, parse(F.col(text_col))).withColumns(
        {"own": F.col(parsed)["own"], "passages": F.col(parsed)["passages"]}).drop(parsed)


def _latest_authors(passages: DataFrame) -> DataFrame:
    """Each quoted passage with ``author``, the latest turn before it that has it as own text, or null.

    A turn whose whole passage was quoted comes before one of which only a line or sentence was.  If nobody
    wrote the quote as a whole, the latest author of one of its lines or sentences counts.

    Turns are bucketed.  A bucket holds the authors and quotes of one digest, and gets the latest
    authors of the buckets before it, so a passage that is said all the time is spread over tasks.
    """
    turn, whole = F.col("turn"), F.col("passage") == F.col("part")
    before = Window.partitionBy("conv_id", "part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    own = F.col("level") == 0
    buckets = (passages.where("conv_id is not null and turn is not null")
               .groupBy("conv_id", "part", F.floor(turn / BUCKET_TURNS).alias("bucket"))
               .agg(F.collect_set(F.when(own & whole, turn)).alias("authors"),
                    F.collect_set(F.when(own & ~whole, turn)).alias("in_part"),
                    F.collect_set(F.when(~own, F.struct("turn", "level", "passage"))).alias("quotes"))
               .withColumns({f"earlier_{c}": F.max(F.array_max(c)).over(before) for c in ("authors", "in_part")}))
    quote = buckets.where(F.size("quotes") > 0).withColumn("quote", F.explode("quotes"))

    def latest(authors: str) -> Column:
        return F.coalesce(F.array_max(F.filter(authors, lambda t: t < F.col("quote.turn"))), f"earlier_{authors}")

    found = quote.select("conv_id", "part", "quote.*", F.coalesce(latest("authors"), latest("in_part")).alias("author"))
    return found.groupBy("conv_id", "turn", "level", "passage").agg(F.coalesce(
        F.max(F.when(whole, F.col("author"))), F.max("author")).alias("author"))


def link_quotations(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    text_col: str = "text", role_col: str = "role") -> DataFrame:
    """Messages without quotes, each with the message that it answers.

    Returns conv_id, turn, role, text (without quotes), n_quotes, n_linked, parent_turn, thread_turn
    and depth, one row per message.  Sorted by conv_id, thread_turn, depth and turn they
    read in order of replies, every message after the one it answers.

    A quoted passage belongs to the latest message before it in the conversation with that
    passage as own text, or else as a line or sentence of it.  A message answers the latest of the messages that it
    quotes at level 1.  One that quotes nothing known starts a thread: thread_turn is its own
    turn and depth 0.  Rows with equal conversation and turn are versions of one message; they
    share the latest parent.  Rows without a conversation or turn are kept, unlinked.

    Authors are found without a join, and joins by conversation and turn have one row per key on
    one side, so frequent greetings and long conversations don't multiply rows.
    """
    parsed = materialize(parse_quotes(messages.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text"))), "quotes")
    passages = parsed.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    linked = (_latest_authors(passages).where("author is not null")
              .groupBy("conv_id", "turn").agg(F.count("*").alias("n_linked"),
                                              F.max(F.when(F.col("level") == 1, F.col("author"))).alias("parent_turn")))
    linked = materialize(linked, "quote-links")

    # Only messages below their thread's first one climb on, so a long thread doesn't hold up the short ones.
    climbing = linked.where("parent_turn is not null").select("conv_id", "turn", F.col("parent_turn").alias("top"),
                                                              F.lit(1).alias("depth"))
    arrived: list[DataFrame] = []
    while True:
        above = reduce(DataFrame.union, arrived, climbing).select(
            "conv_id", F.col("turn").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        up = materialize(climbing.join(above, ["conv_id", "top"], "left").select(
            "conv_id", "turn", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "quote-threads")
        arrived.append(up.where("not moved").drop("moved"))
        climbing = up.where("moved").drop("moved")
        if climbing.isEmpty():
            break

    threads = linked.join(reduce(DataFrame.union, arrived), ["conv_id", "turn"], "left")
    quoted = F.filter("passages", lambda p: (p["level"] > 0) & (p["passage"] == p["part"]))
    n_quotes = F.size(F.array_distinct(quoted))
    return parsed.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", F.col("own").alias("text"), n_quotes.alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"), "parent_turn",
        F.coalesce("top", "turn").alias("thread_turn"), F.coalesce("depth", F.lit(0)).alias("depth"))
