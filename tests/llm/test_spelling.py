"""Spelling variants against a comparison of all pairs of words."""

import numpy as np

from torbido.llm.spelling import group_spellings, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, min_length=5, min_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_variants_match_all_pairs_in_one_and_in_many_filters(spark):
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("abçé"), rng.integers(4, 8))): int(rng.integers(1, 60)) for _ in range(700)}
    # Made up: a chain of forms, a tie, and words far longer than others.
    counts |= {"kettle": 100, "ketle": 50, "kete": 25, "kkete": 12, "binder": 9, "cinder": 9, "tinder": 4,
               "x" * 3000: 9, "x" * 3001: 3}
    rows = [(w, n) for w, n in counts.items()] + [(None, 5), ("", 50)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(3)
    halves = words.selectExpr("word", "n div 2 as n").union(words.selectExpr("word", "n - n div 2 as n"))
    for given, sizes in ((words, {}), (halves, {"filter_words": 40, "broadcast_blocks": 9000})):
        found = group_spellings(given, **sizes)
        assert {tuple(r) for r in found.collect()} == expected(counts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Zoë's ÉCOLE, école_2x", "42 ☃ ", "a" * 100_000]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    assert sorted(w for w, _ in words_of(docs).collect()) == sorted(
        ["zoë", "s", "École", "école", "x", "a" * 100_000])
    assert group_spellings(words_of(docs.limit(0))).count() == 0
