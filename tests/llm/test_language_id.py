"""Language shares on made-up languages, on mixed texts and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from torbido.llm import language_id


def text(letters, n, seed):
    """Made up: a language is a set of letters, a few of them shared."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 9))) for _ in range(n))


LETTERS = {"aa": "abcdexy", "bb": "fghijxy", "cc": "éèçñxy"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(s, 80, i), lang, 7) for i in range(30) for lang, s in LETTERS.items()]
    rows += [(None, "aa", 7), ("", "bb", 7), ("no language", None, 7), ("12 ²", "cc", 7)]
    return language_id.train_languages(spark.createDataFrame(rows, "text string, lang string, n int").repartition(5))


def test_likelihoods_count_every_text(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(np.exp(model.log_likelihood.astype(float)).sum(axis=0), 1, atol=1e-3)
    again = [(text(s, 80, i), lang, 7) for i in range(30) for lang, s in LETTERS.items()]
    once = language_id.train_languages(spark.createDataFrame(again, "text string, lang string, n int").coalesce(1))
    assert np.array_equal(once.log_likelihood, model.log_likelihood)


def test_shares_of_mixed_texts(spark, model):
    texts = [text(LETTERS["aa"], 100, 1), text(LETTERS["aa"], 60, 2) + "\n" + text(LETTERS["cc"], 40, 3),
             " ".join(text(s, n, 4) for s, n in zip(LETTERS.values(), (50, 30, 20))), "ABCDE abcde", text(LETTERS["bb"], 90_000, 5)]
    rows = [(t, "old") for t in texts + [None, "", "12 + ½ ² _", texts[0]]]
    docs = spark.createDataFrame(rows, "text string, languages string")
    found = language_id.identify_languages(docs, model).collect()
    shares = [{x.lang: x.share for x in r.languages} for r in found]
    assert shares[0] == {"aa": 1.0} == shares[3] == shares[8] and shares[4] == {"bb": 1.0}
    assert shares[1].keys() == {"aa", "cc"} and abs(shares[1]["aa"] - 0.6) < 0.05
    assert list(shares[2]) == ["aa", "bb", "cc"] and abs(shares[2]["aa"] - 0.5) < 0.06
    assert shares[5:8] == [{}, {}, {}]


def test_no_languages_and_too_many(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    nothing = language_id.train_languages(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert language_id.identify_languages(docs, nothing).first().languages == []
    ids = spark.range(language_id.MOST_LANGUAGES + 1).select(F.lit("word").alias("text"), F.col("id").cast("string").alias("lang"))
    with pytest.raises(ValueError):
        language_id.train_languages(ids.coalesce(1))
