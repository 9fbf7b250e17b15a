"""Token totals under inserts, deletes, revisions and replays."""

import os
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from bazaar.llm.token_totals import apply_changes
from bazaar.settings import new_work_dir
from bazaar.sources.store import TableStore


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "token_totals_test"))


def plain_totals(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    totals = {}
    for _, text, lang, source in rows:
        documents, tokens = totals.get((source, lang), (0, 0))
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        totals[source, lang] = (documents + 1, tokens + size)
    return totals


def as_dict(totals, tokenizer="byte_bpe_50k"):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in totals.collect() if r.tokenizer == tokenizer}


def test_totals_follow_changes_and_ignore_replays(store, documents):
    old = [(1, "one text", "en", "web"), (2, "ein Text", "de", "web"), (3, None, None, "books"), (4, "", "en", None),
           (6, "a <|endoftext|> b", "en", "web"),
           (5, "word " * 30_000, "en", "web"), (5, "word " * 30_000, "en", "web")]
    assert as_dict(apply_changes(store, "first", "byte_bpe_50k", inserted=documents(*old))) == plain_totals(old)
    revised = [(1, "one much longer text", "en", "books")]
    for _ in range(2):  # the second run finds the batch published
        totals = apply_changes(store, "second", "byte_bpe_50k", documents(*revised), deleted=documents(*old[:2]))
        assert as_dict(totals) == plain_totals(revised + old[2:])
    apply_changes(store, "third", "byte_bpe_multi_50k", inserted=documents(*old))
    totals = apply_changes(store, "empty", "byte_bpe_50k", inserted=documents(*old).limit(0))
    assert as_dict(totals) == plain_totals(revised + old[2:])
    assert as_dict(totals, "byte_bpe_multi_50k").keys() == plain_totals(old).keys()


def test_first_batch_may_be_empty(store, documents):
    assert apply_changes(store, "none", "byte_bpe_50k", inserted=documents((1, "a")).limit(0)).count() == 0
    with pytest.raises(ValueError):
        apply_changes(store, "nothing given", "byte_bpe_50k")


def test_order_of_batches_does_not_matter(spark, documents):
    draft, final, other = (1, "two words", "en", "web"), (1, "now there are five words", "en", "web"), (2, "b", "de", "web")
    batches = {"load": {"inserted": documents(draft, other)}, "withdrawal": {"deleted": documents(other)},
               "revision": {"inserted": documents(final), "deleted": documents(draft)}}
    for order in permutations(batches):
        store = TableStore(spark, new_work_dir(spark, "token_totals_test"))
        for name in order:
            totals = apply_changes(store, name, "byte_bpe_50k", **batches[name])
        assert as_dict(totals) == plain_totals([final])
