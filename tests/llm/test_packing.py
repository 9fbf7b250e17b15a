"""Packing: exact round trip of token ids, valid places, and bounds that hold."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaar.llm.packing import best_fit_decreasing, fewest_bins, pack_documents, pack_groups, pack_pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_places(rows, capacity):
    """Sequences are filled from 0 without gaps or overlaps."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_come_back_whole(documents, tokenizer):
    rng = random.Random(2)
    words = ["the", "Größe", "naïve", "12345", "it's", "  ", "\n\n", "日本語", "🙂", "end.", "<|endoftext|>"]
    texts = {n: " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 400]))) for n in range(60)}
    texts |= {100: None, 101: "", 102: " ".join(["word"] * 5000), 103: "a" * 40_000}
    rows = pack_documents(documents(*texts.items()), capacity=256).collect()
    check_places(rows, 256)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.length == 256 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def fewest_by_search(lengths, capacity):
    """Smallest number of bins, by trying all assignments."""
    for bins in range(1, len(lengths) + 1):
        for chosen in product(range(bins), repeat=len(lengths)):
            if all(sum(n for n, b in zip(lengths, chosen) if b == one) <= capacity for one in range(bins)):
                return bins


def test_bound_never_exceeds_the_optimum():
    rng = random.Random(4)
    for _ in range(40):
        lengths = [rng.randint(1, 20) for _ in range(6)]
        best = fewest_by_search(lengths, 20)
        bins, _ = best_fit_decreasing(np.array(lengths), 20)
        assert fewest_bins(np.array(lengths), 20) <= best <= bins.max() + 1


def test_groups_exchange_what_does_not_fill(spark):
    rng = random.Random(6)
    lengths = [rng.randint(1, 99) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    rows = pack_pieces(pieces, 100, group_size=300).collect()
    assert sorted((r.item, r.length) for r in rows) == list(enumerate(lengths))
    alone = pack_groups(pieces, 100, groups=10, seed=0).where("offset = 0").count()
    assert fewest_bins(np.array(lengths), 100) <= check_places(rows, 100) < alone


def test_odd_rows(documents):
    rows = pack_documents(documents((1, "same"), (1, "same"), (None, "same"))).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1]
    assert check_places(rows, 1024) == 1
    assert pack_documents(documents((1, "a")).limit(0)).count() == 0
    long = pack_documents(documents((1, " ".join(["a"] * 15))), capacity=16).collect()
    assert [(r.length, r.offset) for r in long] == [(16, 0)]
