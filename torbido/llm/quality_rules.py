"""Rules of thumb for text quality, weighed by how far they can be trusted."""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.llm.texts import WHITE_SPACE, free_name

REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_common")

RULES = ("symbols", "capitals", "marks", "common_words", "repeats", "lines")

#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = ("the of and to in is was that for with die der und das ist ein mit nicht für auf "
                "le la les des est que une dans pour et el los las con una por para del se").split()


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, also where lambdas use it per element."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur more than once in the text."""
    w = REPEAT_WINDOW
    hashes = F.when(F.size(words) >= w, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - w + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, w)))).otherwise(F.array().cast("array<long>"))

    def covered(placed: Column) -> Column:
        n = F.size(placed) - 1
        pairs = F.zip_with(F.slice(placed, 1, n), F.slice(placed, 2, n), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda s, i: F.struct(
            (s["n"] + i + w - F.greatest(i, s["end"])).alias("n"), (i + w).alias("end")))["n"]

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))


def measures(text: Column) -> Column:
    """Struct of counts over a whole text, with null as empty.

    n_words and word_chars (words between white space and their characters), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in repeated 5-word windows), n_capitals, n_marks (``!`` and ``?``) and n_common
    (frequent short words).
    """
    text = F.coalesce(text, F.lit(""))
    blank = r"[\x20\x09-\x0D]+"
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words = F.filter(F.split(text, blank), lambda w: w != "")

    def left(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, ""))

    common = F.array(*[F.lit(w) for w in COMMON_WORDS])
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        left(blank).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        left(r"[^A-Z]+").cast("long").alias("n_capitals"),
        left(r"[^!?]+").cast("long").alias("n_marks"),
        F.size(F.filter(w, lambda x: F.array_contains(common, x))).cast("long").alias("n_common")))


def base_failed(m: Column) -> Column:
    """Too short, or over a fifth of the words repeated: rejected whatever the rules say."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def votes(m: Column) -> list[Column]:
    """Each of the RULES votes 1 (good), -1 (bad) or 0 (abstains)."""
    n, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return [
        rule(m["n_symbols"] * 50 < n, m["n_symbols"] * 5 > n),
        rule(m["n_capitals"] * 8 < chars, m["n_capitals"] * 2 > chars),
        rule(m["n_marks"] * 50 < n, m["n_marks"] * 4 > n),
        rule(m["n_common"] * 20 > n, (n >= 50) & (m["n_common"] * 100 < n)),
        rule(m["n_repeat_words"] * 50 < n, m["n_repeat_words"] * 7 > n),
        rule(m["n_dup_lines"] == 0, m["n_dup_lines"] * 20 > n),
    ]


#: Expected shares of the votes -1, 0 and 1 of a rule on good and on bad documents,
#: before any are seen; they count as much as PRIOR_VOTES votes.
EXPECTED = {True: (0.02, 0.18, 0.8), False: (0.3, 0.2, 0.5)}
PRIOR_VOTES = 20


def weigh_votes(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[list[float]]]:
    """Log-odds that a document is good: without votes, and for each rule's votes -1, 0 and 1.

    Expectation-maximisation over the counts of vote patterns (Dawid and Skene, 1979): how
    often a rule votes which way on good and on bad documents is estimated without labels, from
    its agreement with the others.  A rule that is rarely wrong when it objects thus outweighs
    many that approve of nearly everything.
    """
    rules = range(len(RULES))
    prior, weights = log(0.9 / 0.1), [[log(g / b) for g, b in zip(EXPECTED[True], EXPECTED[False])] for _ in rules]
    for _ in range(rounds):
        seen = {y: [[PRIOR_VOTES * e for e in EXPECTED[y]] for _ in rules] for y in (True, False)}
        size = {True: 9.0, False: 1.0}
        for pattern, count in patterns.items():
            odds = prior + sum(w[v + 1] for w, v in zip(weights, pattern))
            good = 1 / (1 + exp(-max(-500.0, odds)))
            for y, share in ((True, good), (False, 1 - good)):
                size[y] += share * count
                for counts, v in zip(seen[y], pattern):
                    counts[v + 1] += share * count
        prior = log(size[True] / size[False])
        weights = [[log(g / sum(a)) - log(b / sum(c)) for g, b in zip(a, c)] for a, c in zip(seen[True], seen[False])]
    return prior, weights


def judge(measured: DataFrame, into: str = "quality") -> DataFrame:
    """``measured`` with base_failed, probability and kept added to its struct column of ``measures``.

    Rules vote on every document; the counts of vote patterns, at most 3 to the power of the
    number of rules, tell how far each vote can be trusted, and so weighed the votes give the
    probability that the document is good.  It is kept at 0.5 or more unless ``base_failed``.
    Null, empty and blank texts fail.  An empty table gives an empty result.

    ``measured`` is read twice.  Write it first if that costs less than measuring twice.
    """
    pattern = let(F.col(into), lambda m: F.when(~base_failed(m), F.array(*votes(m))))
    counts = measured.select(pattern.alias("pattern")).groupBy("pattern").count().collect()
    prior, weights = weigh_votes({tuple(r["pattern"]): r["count"] for r in counts if r["pattern"]})

    def verdict(m: Column) -> Column:
        odds = F.lit(prior)
        for vote, (bad, none, good) in zip(votes(m), weights):
            odds = odds + F.when(vote < 0, bad).when(vote > 0, good).otherwise(none)
        return F.struct(*[m[c].alias(c) for c in MEASURES], base_failed(m).alias("base_failed"),
                        (1 / (1 + F.exp(-odds))).alias("probability"), (~base_failed(m) & (odds >= 0)).alias("kept"))

    return measured.withColumn(into, let(F.col(into), verdict))


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns as they are."""
    into = free_name(docs, "quality")
    return judge(docs.withColumn(into, measures(F.col(text_col))), into).where(F.col(into)["kept"]).drop(into)
