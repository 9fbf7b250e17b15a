"""Byte-pair encoding of texts and decoding of ids, by rank files of public vocabularies.

A text is cut by the split pattern, and every piece is encoded for itself.  Merging
starts from single bytes and always joins the adjacent pair of lowest rank, the
leftmost if several have it.  A segment tree over the byte positions of a piece holds the
rank of the pair that starts at each position; its root is the next pair to join,
and a merge changes the leaves of the joined pair and of its live neighbours.
So a piece of n bytes takes n log n steps, also where a text has no spaces.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import PATTERN, load_encoding, tokenizer_folder

KEPT_PIECES = 1 << 19  # encoded pieces that a worker remembers
LONGEST_KEPT = 64  # characters of the longest one


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece; ``ranks`` must hold every single byte that occurs."""
    size = len(piece)
    width = 1 << (size - 1).bit_length()
    nothing = sys.maxsize
    tree = [nothing] * (2 * width)  # the leaf of a position is rank * width + position
    for at in range(size - 1):
        rank = ranks.get(piece[at:at + 2])
        if rank is not None:
            tree[width + at] = rank * width + at
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def set_pair(at: int, end: int) -> None:
        rank = ranks.get(piece[at:end]) if end else None
        node = width + at
        tree[node] = nothing if rank is None else rank * width + at
        while node > 1:
            least = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = least

    after = list(range(1, size + 1))  # end of the token that starts at a position
    before = list(range(-1, size))  # start of the token that ends at a position
    while width > 1 and tree[1] != nothing:
        at = tree[1] % width
        middle = after[at]
        end = after[at] = after[middle]
        before[end] = at
        set_pair(middle, 0)
        set_pair(at, after[end] if end < size else 0)
        if at:
            set_pair(before[at], end)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceIds(dict):
    """Ids of pieces as 32-bit numbers in bytes, encoded when first asked for; frequent pieces repeat a lot."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = array("i", [whole] if whole is not None else merge_pairs(data, self.ranks)).tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def as_ranges(characters: set[str]) -> str:
    """Characters as ranges of a pattern's class."""
    codes = sorted(map(ord, characters))
    starts = [code for at, code in enumerate(codes) if at == 0 or codes[at - 1] != code - 1]
    ends = [code for at, code in enumerate(codes) if at + 1 == len(codes) or codes[at + 1] != code + 1]
    return "".join(rf"\U{start:08x}-\U{end:08x}" for start, end in zip(starts, ends))


@lru_cache(maxsize=1)
def split_patterns() -> tuple[regex.Pattern, regex.Pattern, regex.Pattern, str]:
    """The split pattern, one for texts with disputed characters, a pattern that finds these, and the first of them.

    The pattern's letters and numbers are those of tiktoken.  ``regex`` follows a later Unicode
    version, so characters that only one of the two takes for a letter or number are named one by one.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([value]): value for value in range(256)}
    exact, disputed = {}, set()
    for name in ("L", "N"):
        kind = rf"\p{{{name}}}"
        taken = tiktoken.Encoding(name, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        known = set(bytes(taken.encode_ordinary(every)).decode())
        differing = set(regex.findall(kind, every)) - known
        exact[name] = rf"[^\P{{{name}}}{as_ranges(differing)}]"
        disputed |= differing
    other = rf"(?:(?!{exact['L']}|{exact['N']})\S)"
    careful = (PATTERN.replace(r"[^\s\p{L}\p{N}]", other).replace(r"\p{L}", exact["L"])
               .replace(r"\p{N}", exact["N"]))
    return regex.compile(PATTERN), regex.compile(careful), regex.compile(f"[{as_ranges(disputed)}]"), min(disputed)


@lru_cache(maxsize=2)
def load_pieces(folder: str, vocabulary: str) -> PieceIds:
    encoding = load_encoding(folder, vocabulary)
    return PieceIds({token: encoding.encode_single_token(token) for token in encoding.token_byte_values()})


def encode_text(text: str | None, pieces: PieceIds) -> bytes:
    """Ids of a whole text as 32-bit numbers; none for NULL."""
    text = text or ""
    plain, careful, disputed, first_disputed = split_patterns()
    pattern = careful if max(text, default="") >= first_disputed and disputed.search(text) else plain
    return b"".join(map(pieces.__getitem__, pattern.findall(text)))


def encode(text: Column | str, vocabulary: str, folder: str | None = None) -> Column:
    """Token ids of a whole text as an array; an empty one for a NULL or empty text.

    Markers such as ``<|endoftext|>`` are ordinary text.
    """
    folder = folder or tokenizer_folder()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(folder, vocabulary)
        for texts in batches:
            encoded = [encode_text(text.as_py(), pieces) for text in texts]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(encoded), "i4"))

    return ids(text)


def decode(ids: Column | str, vocabulary: str, folder: str | None = None) -> Column:
    """Bytes that an array of ids stands for; NULL for NULL.  An id that the vocabulary lacks is an error."""
    folder = folder or tokenizer_folder()

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {number: token for token, number in load_pieces(folder, vocabulary).ranks.items()}
        for lists in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, one.values.to_numpy().tolist())) if one.is_valid else None
                            for one in lists], pa.binary())

    return joined(ids)


def encode_documents(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes these ids stand for, to every document.

    Columns of these names are replaced.  Every row is encoded by its text alone, so repeated rows
    and rows without an id need no care.
    """
    encoded = docs.withColumn("token_ids", encode("text", vocabulary, folder))
    return encoded.withColumn("decoded", decode("token_ids", vocabulary, folder))
