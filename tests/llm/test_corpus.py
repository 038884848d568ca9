"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from torbido.llm import (decontamination, fm_index, mixing, quality_model, quality_rules, quotations, repeated_passages,
                         secret_scan, sharding, simhash, token_counts, trigram_query)
from torbido.llm.components import connected_components

rng = np.random.default_rng(7)
VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY, n))


PASSAGE = prose(60)
LONG = prose(5000)
TEXTS = [None, "", " \n\t", "One two", "one TWO", PASSAGE, prose(40) + " " + PASSAGE + "\n" + prose(30), LONG, LONG,
         LONG.replace("w17 ", "w18 "), PASSAGE + " " + prose(300), "w1 w2 w3 " * 40, "é😀 " + prose(20)] + [
             prose(n) for n in (1, 4, 5, 49, 50, 51, 200, 300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de", "ab"[i % 2] if i % 5 else None, "clash") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, fingerprint string"
    return spark.createDataFrame(rows + rows[5:6], schema).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(spans):
    return {i for s in spans for i in range(s["start"], s["end"])}


def test_simhash_groups_match_all_pairs(docs):
    def plain(text):
        w = split(lower(text))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 1
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_groups_that_share_their_smallest_id_stay_apart(spark):
    texts = [prose(200), prose(200), prose(200)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2])])


@pytest.mark.parametrize("block", [5, 50_000])
def test_fingerprint_links_connect_near_fingerprints(spark, block):
    base = rng.integers(-2**63, 2**63, 40)
    near = np.array([b ^ np.int64(1 << int(i)) ^ np.int64(1 << int(j)) for b in base[:8] for i, j in rng.integers(0, 62, (6, 2))])
    f = np.unique(np.concatenate((base, near)))
    frame = spark.createDataFrame([(int(x),) for x in f], "f long")
    links = simhash.fingerprint_links(frame, block)
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    for a in f.tolist():
        for b in f.tolist():
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                assert found.get(a, a) == found.get(b, b)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select((F.col("id") - 1).alias("x"), F.col("id").alias("y"))
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_fm_index_finds_every_occurrence():
    s = rng.integers(0, 4, 3000)
    s[[0, -1]] = 0
    index = fm_index.FMIndex(s, every=5)
    phrases = rng.integers(1, 5, (50, 4))
    low, high = index.search(phrases)
    for p, a, b in zip(phrases, low, high):
        want = [i for i in range(len(s) - 3) if (s[i:i + 4] == p).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


@pytest.mark.parametrize("block_words", [20, 2_000_000])
def test_evaluation_passages(docs, spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [("a", PASSAGE), ("b", LONG[:300].upper()), ("c", "one-two!"), ("d", ""), ("e", None), (None, TEXTS[-1])]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        w = re.findall(pattern, lower(text))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    for r in found.collect():
        w = re.findall(pattern, lower(r.text))
        hit, ids = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        assert (r.found.n_words, covered(r.found.spans), r.found.item_ids) == (len(w), hit, sorted(ids - {None}))
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert clean.columns == docs.columns and {5, 6, 3} & {r.doc_id for r in clean.collect()} == set()


def test_quality_measures_and_verdict(docs):
    measured = docs.select("doc_id", "text", quality_rules.measures(F.col("text")).alias("quality"))
    for r in quality_rules.judge(measured).collect():
        w, q = split(r.text), r.quality
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (q.kept and q.base_failed)


def test_one_trusted_objection_outweighs_many_approvals():
    patterns = {(1, 1, 1, 1, 1, 1): 900, (-1, 1, 1, -1, 1, 1): 60, (-1, 1, 1, 0, 1, 1): 20, (1, 1, 1, 1, 0, 1): 20}
    prior, weights = quality_rules.weigh_votes(patterns)
    good = {p: prior + sum(w[v + 1] for w, v in zip(weights, p)) > 0 for p in patterns}
    assert list(good.values()) == [True, False, False, True]


def test_quality_model_on_held_out_texts(spark):
    # Made up: junk texts have symbols after their words.
    rows = [(i, prose(60) if i % 3 else prose(60).replace(" ", "### "), int(i % 3 > 0)) for i in range(300)]
    rows.append((300, None, None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts, labels = frame.select("doc_id", "text"), frame.where("doc_id < 150").select("doc_id", "quality")
    weights = quality_model.train_quality_model(texts, labels)
    assert (weights == quality_model.train_quality_model(texts.repartition(4), labels.repartition(3))).all()
    held_out = quality_model.score_quality(frame.where("doc_id >= 150"), weights).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in held_out if r.text]) > 0.97
    assert all(0 <= r.score <= 1 for r in held_out)
    assert not quality_model.train_quality_model(texts, labels.limit(0)).any()


def test_labelled_rows_are_drawn_by_their_ids_alone(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(500)] + [(7, None), (None, "no id")],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(0, 1000, 3)] + [(7, 1), (7, 1)],
                                   "doc_id long, quality int")
    order = F.xxhash64(F.lit(42), F.col("doc_id"))
    every = texts.join(labels.where("quality is not null"), "doc_id").select(
        F.col("text").cast("binary").alias("text"), F.col("quality").alias("label"), order.alias("order"))
    for most in (1, 60, 10_000):
        expected = every.orderBy("order", "text", "label").limit(most).collect()
        assert quality_model.draw_labelled(texts, labels, most).collect() == expected


def test_token_counts_are_kept(docs, spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    cache = str(tmp_path / "counts")
    for _ in range(2):
        for r in token_counts.count_tokens(docs, path, cache).collect():
            assert r.n_tokens == len(plain.encode(r.text or "", add_special_tokens=False).ids)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_trigram_queries():
    assert trigram_query.trigrams_of("[0-9a-f]+") == ()
    assert {frozenset({"aki"}), frozenset({"kia"})} == set(trigram_query.trigrams_of("AKIA[A-Z0-9]+"))
    for one_of in trigram_query.trigrams_of("(abcd|xyz)?[0-9]+(foo|bar)"):
        assert one_of == {"foo", "bar"}


def test_secrets_match_a_full_scan(spark):
    # Made-up credentials.
    texts = [None, "", 'é API_KEY = "abcdefgh12" token:short', "AKIA" + "B" * 12 + " akiaaaaaaaaaaaaaaa", "0123456789abcdef" * 3,
             "Paſſword: abcdefghijk", "Password='" + "0a" * 20 + "' AKIAX AKIA" + "C" * 20,
             "-----BEGIN RSA PRIVATE KEY-----"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        want = []
        for n, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, r.text or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), n, m.end(), rule.kind))
        assert [(s.kind, s.start, s.end) for s in r.secrets] == [(k, a, b) for a, _, b, k in sorted(want)]
    assert [len(r.secrets) for r in sorted(found)] == [0, 0, 1, 1, 1, 0, 3, 1]


@pytest.mark.parametrize("most", [2, 200_000])
def test_repeated_passages(docs, most):
    where = defaultdict(list)
    for i, t in enumerate(TEXTS):
        w = split(lower(t))
        for a in range(len(w) - 49):
            where[tuple(w[a:a + 50])].append((i, a))
    spans, later = defaultdict(set), defaultdict(set)
    for places in where.values():
        for n, (i, a) in enumerate(places if len(places) > 1 else []):
            spans[i] |= set(range(a, a + 50))
            later[i] |= set(range(a, a + 50)) if n else set()
    found = repeated_passages.repeated_passages(docs, most_suffixes=most).collect()
    assert {r.doc_id: (covered(r.spans), covered(r.later_spans)) for r in found} == {i: (spans[i], later[i]) for i in spans}


@pytest.mark.parametrize("copies", [1, 7])
def test_one_minimiser_fills_whole_batches(spark, copies):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    docs = spark.createDataFrame([(i, " ".join(VOCABULARY[:50])) for i in range(copies)], "doc_id long, text string")
    spark.conf.set(key, "2")
    try:
        found = repeated_passages.repeated_passages(docs).collect()
    finally:
        spark.conf.set(key, before)
    assert {r.doc_id: (covered(r.spans), len(r.later_spans)) for r in found} == {
        i: (set(range(50)), int(i > 0)) for i in range(copies if copies > 1 else 0)}


def test_passages_of_a_text_with_more_words_than_places(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PLACE", np.uint64(1023))
    monkeypatch.setattr(repeated_passages, "PIECE_WORDS", 300)
    text = LONG.encode()
    found = {}
    for _, texts, before in repeated_passages._pieces([pa.record_batch({"id": [1, 2], "text": [text, b"w1 w2"]})], 50):
        if (retained := repeated_passages._retained(texts, 50)) is not None:
            for of, first, end, begin, minimiser in zip(*retained[:5]):
                for start in range(first - begin + before[of], end - begin + before[of]):
                    assert start not in found
                    found[start] = minimiser
    w = text.split()
    assert sorted(found) == list(range(len(w) - 49))
    for start in range(0, len(w) - 49, 97):
        assert found[start] == repeated_passages._retained([b" ".join(w[start:start + 50])], 50)[4][0]


def test_mix_reaches_targets(spark):
    rows = [(i, prose(int(rng.integers(0, 60))), [None, "a", "b", "b", "b", "c"][i % 6]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, [5.0, 2.0, 1.0], shards=4)
    found = sorted(plan.collect(), key=lambda r: r.doc_id)
    assert found == sorted(mixing.mix_plan(docs.repartition(5), [5.0, 2.0, 1.0], shards=4).collect(), key=lambda r: r.doc_id)
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size and len(r.shards) == r.copies
    total, left, goal = sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while left:
        rest = 1.5 * total - sum(goal.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        full = [s for s in left if share[s] > 2 * size[s]]
        goal |= {s: 2 * size[s] for s in full} or share
        left = {s: w for s, w in left.items() if s not in full} if full else {}
    for s in size:
        assert target[s] == pytest.approx(goal[s]) and abs(taken[s] - goal[s]) <= 3
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0], shards=4)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_mix_reaches_targets_without_unique_ids(spark):
    rows = [(None if i % 2 else i // 8, f"text{i} " + "w " * (i % 30), "b" if i % 3 else "a") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, size = Counter(), Counter()
    copies = Counter(mixing.mix(docs, [1.0], share=0.6, shards=4).collect())
    for row in docs.collect():
        size[row.source] += len(row.text.split())
        taken[row.source] += copies[row] * len(row.text.split())
        assert copies[row] <= 1
    assert all(abs(taken[s] - 0.3 * sum(size.values())) <= 3 for s in ("a", "b"))


def test_mix_fills_the_gap_that_a_long_document_leaves(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 8)
    # Made up: each source has one text that is longer than all its others together.
    rows = [(i, "w " * (3000 if i < 12 else 5 + i % 40), f"s{i % 12}") for i in range(1200)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1.0], share=0.5, shards=4)
    left, undrawn = {}, defaultdict(list)
    for r in plan.collect():
        left[r.source] = left.get(r.source, r.target) - r.taken
        undrawn[r.source] += [r.size] * (not r.copies)
        assert len(r.shards) == r.copies and all(0 <= s < 4 for s in r.shards)
    assert len(left) == 12 and all(-0.5 <= left[s] < min(undrawn[s]) for s in left)


def test_split_quotas_deal_everything():
    dealt = mixing.split_quotas(np.array([100, 7, 0, 53]), 6, 1)
    assert dealt.sum(axis=0).tolist() == [100, 7, 0, 53] and np.ptp(dealt.sum(axis=1)) <= 2


def test_shards_are_stable(spark):
    docs = spark.range(3000).withColumn("shard", F.lit("clash")).union(spark.createDataFrame([(None, "x"), (5, "y")], "id long, s string"))
    placed = sharding.assign_shards(docs, 7, "id").withColumn("grown", sharding.jump_hash(F.col("id"), 8)).collect()
    assert len(placed) == 3002
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 7)
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 250 < sum(r.grown == 7 for r in placed) < 500 and max(map(len, slots.values())) < 520


def test_quotations(spark):
    # A made-up exchange.
    rows = [(1, 0, "user", "Hello there.\n\nWhich one?"), (1, 1, "bot", "The red.\n> which  ONE?"),
            (1, 2, "user", "Why?\n\n> The red.\n> > Which one?"), (1, 3, "user", "New topic"),
            (1, 4, "bot", "> unknown words\nSure"), (2, 0, "user", None), (2, 1, "bot", "> Hello there."), (None, 0, "user", "x")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r.conv_id, r.turn): (r.text, r.n_quotes, r.n_linked, r.parent_turn, r.thread_turn, r.depth) for r in found.collect()}
    assert got == {
        (1, 0): ("Hello there.\n\nWhich one?", 0, 0, None, 0, 0), (1, 1): ("The red.", 1, 1, 0, 0, 1),
        (1, 2): ("Why?", 2, 2, 1, 0, 2), (1, 3): ("New topic", 0, 0, None, 3, 0), (1, 4): ("Sure", 1, 0, None, 4, 0),
        (2, 0): ("", 0, 0, None, 0, 0), (2, 1): ("", 1, 0, None, 1, 0), (None, 0): ("x", 0, 0, None, 0, 0)}


def test_a_quote_belongs_to_the_latest_message_before_it(spark):
    # Made up: a long exchange in which few short answers recur, and some messages quote one.
    said = [str(rng.choice(["Yes", "Thanks", "No"], p=[0.7, 0.29, 0.01])) for _ in range(900)]
    quoted = {t: str(rng.choice(["Yes", "Thanks", "No"])) for t in range(0, 900, 7)}
    rows = [(1, t, "user", f"> {quoted[t]}" if t in quoted else said[t]) for t in range(900)]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in found.collect():
        before = [t for t in range(r.turn) if t not in quoted and said[t] == quoted.get(r.turn)]
        assert r.parent_turn == max(before, default=None)
    chain = [(1, t, "user", f"m{t}\n> m{t - 1}") for t in range(40)]
    found = quotations.link_quotations(spark.createDataFrame(chain, "conv_id long, turn int, role string, text string"))
    assert {(r.turn, r.thread_turn, r.depth) for r in found.collect()} == {(t, 0, t) for t in range(40)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (simhash.drop_near_duplicates(none), decontamination.find_passages(none, items),
                   quality_rules.drop_low_quality(none), secret_scan.find_secrets(none), mixing.mix(none, [1.0]),
                   sharding.assign_shards(none, 3), repeated_passages.repeated_passages(none)):
        assert result.count() == 0


def test_secret_rules_read_long_runs_once():
    # Made-up text: a run that begins like a token again and again, and no token in it.
    import time
    scanner = secret_scan._Scanner(secret_scan.RULES)
    token = "eyJhbGciOi.eyJzdWIi.c2ln"
    begun = time.monotonic()
    found = scanner.scan(["eyJ" * 1_000_000 + ".eyJ", f"x={token} ({token})", f"-{token}"])
    assert time.monotonic() - begun < 30
    assert [[s["kind"] for s in spans] for spans in found] == [[], ["web_token"] * 2, []]
