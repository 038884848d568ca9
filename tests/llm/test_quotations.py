"""Reply links against a plain search through each conversation, with trimmed and nested quotes."""

import re
import time

import numpy as np

from torbido.llm.quotations import link_quotations, split_quotes


def plain_links(said, quoted):
    """For each turn: the latest earlier turn that wrote what it quotes, as a whole or else in part."""
    parent = {}
    for turn, quotes in quoted.items():
        found = []
        for quote in quotes:
            quote = quote.replace("\n", " ")
            whole = [t for t in range(turn) if quote in [p.replace("\n", " ") for p in said[t].split("\n\n")]]
            part = [t for t in range(turn) if any(
                quote in p.split("\n") or quote in re.split(r"(?<=[.!?]) ", p.replace("\n", " ")) for p in said[t].split("\n\n"))]
            found += [max(whole)] if whole else [max(part)] if part else []
        parent[turn] = max(found, default=None)
    return parent


def test_links_match_a_plain_search(spark):
    """Made-up conversation: messages of a few paragraphs; others quote a paragraph, a line or a sentence of them."""
    rng = np.random.default_rng(8)
    sentences = ["Yes.", "No.", "Why not?", *[f"point {i} is open." for i in range(40)]]
    said, quoted = {}, {}
    for turn in range(600):
        said[turn] = "\n\n".join("\n".join(" ".join(rng.choice(sentences, rng.integers(1, 3))) for _ in range(rng.integers(1, 3)))
                                 for _ in range(rng.integers(1, 3)))
        if turn % 3 == 1:
            source = said[int(rng.integers(0, turn))].split("\n\n")[0]
            cut = [source, source.split("\n")[-1], re.split(r"(?<=[.!?]) ", source.replace("\n", " "))[0]][turn % 9 // 3]
            quoted[turn] = [cut]
    rows = [(1, t, "user", (re.sub("(?m)^", "> ", quoted[t][0]) + "\n\n" if t in quoted else "") + said[t]) for t in said]
    found = {r.turn: r for r in link_quotations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    parent = plain_links(said, quoted)
    assert {t: r.parent_turn for t, r in found.items()} == {t: parent.get(t) for t in said}
    assert all(r.text == said[t] and r.n_quotes == (t in quoted) for t, r in found.items())
    for turn, r in found.items():
        depth = 0
        while parent.get(turn) is not None:
            turn, depth = parent[turn], depth + 1
        assert (r.thread_turn, r.depth) == (turn, depth)


def test_long_messages_are_split_in_linear_time():
    text = "\n\n".join(f"> > paragraph {i}\n> answer {i}\nown {i}" for i in range(80_000))
    begun = time.monotonic()
    own, passages = split_quotes(text)
    assert time.monotonic() - begun < 20 and len(passages) == 240_000 and own.startswith("own 0\n\nown 1")
    assert split_quotes(None) == split_quotes("") == split_quotes(" \n>\n> > ") == ("", [])


def test_empty_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert link_quotations(nothing).count() == 0
