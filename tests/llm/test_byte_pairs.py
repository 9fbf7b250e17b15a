"""Byte-pair encoding against the tiktoken library and a plain merge loop, and exact round trips."""

import random

import pytest

from bazaar.llm.byte_pairs import encode_documents, encode_text, load_pieces, merge_pairs
from bazaar.llm.tokens import load_encoding, tokenizer_folder

VOCABULARY = "byte_bpe_multi_50k"


def plain_merge(piece, ranks):
    parts = [piece[at:at + 1] for at in range(len(piece))]
    while True:
        pairs = [(ranks[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[part] for part in parts]
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc"])
def test_merges_equal_a_plain_loop(alphabet):
    rng = random.Random(5)
    for _ in range(300):
        tokens = {bytes(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(rng.randint(0, 12))}
        ranks = {bytes([value]): 1000 + value for value in alphabet}
        ranks |= {token: rank for rank, token in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        piece = bytes(rng.choices(alphabet, k=rng.randint(1, 40)))
        assert merge_pairs(piece, ranks) == plain_merge(piece, ranks)


def test_every_character_is_split_as_by_tiktoken():
    library, pieces = load_encoding(tokenizer_folder(), VOCABULARY), load_pieces(tokenizer_folder(), VOCABULARY)
    letters = [chr(code) for code in [*range(0xD800), *range(0xE000, 0x34000)]]
    for start in range(0, len(letters), 5000):
        text = " a1".join(letters[start:start + 5000])
        expected = b"".join(number.to_bytes(4, "little") for number in library.encode_ordinary(text))
        assert encode_text(text, pieces) == expected


def test_documents_round_trip(documents):
    rng = random.Random(3)
    words = ["the", "Größe", "naïve", "12345", "it's", "  ", "\n\n", "\t", "日本語", "🙂", "end.", "<|endoftext|>", "ção"]
    texts = {n: "".join(rng.choices([*words, " "], k=rng.choice([1, 5, 60, 400]))) for n in range(60)}
    texts |= {100: None, 101: "", 102: " " * 30_000, 103: "ab" * 60_000, 104: "word " * 100_000}
    rows = documents(*texts.items(), (104, texts[104]), (None, "no id")).withColumnRenamed("source", "decoded")
    result = encode_documents(rows, VOCABULARY)
    assert result.columns == ["doc_id", "text", "lang", "decoded", "n_chars", "token_ids"]
    found = result.collect()
    assert len(found) == len(texts) + 2
    library = load_encoding(tokenizer_folder(), VOCABULARY)
    for row in found:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")
    assert encode_documents(rows.limit(0), VOCABULARY).count() == 0


def test_long_pieces_are_not_remembered():
    pieces = load_pieces(tokenizer_folder(), VOCABULARY)
    assert encode_text("x" * 500, pieces) and "x" * 500 not in pieces
    assert encode_text("abc", pieces) and "abc" in pieces
