"""Language identification: accuracy on texts it has not seen, and defined odd cases."""

import os
import random

import pytest
from pyspark.sql import functions as F

from bazaar.llm.languages import fit_languages, identify_languages

# Made-up languages: syllables that words are put together from.
SYLLABLES = {
    "aa": ["the", "er", "ing", "on", "st", "wh"], "bb": ["der", "sch", "ung", "ein", "ü", "tz"],
    "cc": ["ción", "os", "ue", "ar", "ll", "ñ"],
}


def text_in(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize()


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(1)
    rows = [(n, text_in(lang, rng, rng.randint(3, 80)), lang, "s")
            for n, lang in enumerate(rng.choices(["aa", "bb", "cc"], [8, 1, 1], k=400))]
    rows += [(1000, None, "aa", "s"), (1001, "123", "bb", "s"), (1002, "unlabelled", None, "s"), (None, "x", "cc", "s")]
    return fit_languages(documents(*rows))


def test_accuracy_on_unseen_texts(documents, model):
    rng = random.Random(2)
    truth = {n: rng.choice(["aa", "bb", "cc"]) for n in range(300)}
    rows = documents(*[(n, text_in(lang, rng, rng.randint(3, 80)), "zz", "s") for n, lang in truth.items()])
    found = identify_languages(rows, model).collect()
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 294
    assert sum(r.accepted for r in found) >= 294
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(documents, model):
    rows = documents((1, None), (2, ""), (3, "12 + 3 = ?"), (4, "the " * 500_000), (None, "schung"), (5, "a"), (5, "a"))
    result = identify_languages(rows.withColumnRenamed("source", "score"), model)
    assert result.columns == ["doc_id", "text", "lang", "n_chars", "lang_pred", "score", "accepted"]
    found = [(r.doc_id, r.lang_pred, r.accepted) for r in result.collect()]
    assert found[:4] == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "aa", True)]
    assert found[4][1] == "bb" and found[5] == found[6]


def test_without_labels_all_is_unknown(documents):
    rows = documents((1, "some text"))
    assert fit_languages(rows) is None
    assert identify_languages(rows, None).first().lang_pred == "und"
    assert identify_languages(rows.limit(0), None).count() == 0


@pytest.mark.parametrize("missing", ["en", "de", "fr", "es"])
def test_languages_that_were_not_learned_are_rejected(spark, missing):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang is not null")
    learned = (F.col("lang") != missing) & (F.col("doc_id") % 4 != 2)
    found = identify_languages(docs.where(~learned), fit_languages(docs.where(learned))).where("lang_pred <> 'und'")
    shares = {r.known: r.accepted for r in found.groupBy((F.col("lang") != missing).alias("known")).agg(
        F.avg(F.col("accepted").cast("int")).alias("accepted")).collect()}
    assert shares[False] <= 0.1 and shares[True] >= 0.98
