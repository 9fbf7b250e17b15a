"""Packing of tokenised documents into training sequences of fixed length.

A document longer than a sequence is cut into full sequences and one shorter
first piece; all other pieces are packed by best-fit decreasing.  Pieces are
packed in groups of bounded size, each in one task.  Dual-feasible functions
give a lower bound on the sequences any packing of a group needs; a group that
reaches its bound is certified.  Groups above their bound exchange the pieces of
their unfilled sequences with each other and are packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import load_encoding, token_ids, tokenizer_folder
from bazaar.settings import ensure_checkpoint_dir

END_OF_DOCUMENT = 2
GROUP_SIZE = 50_000  # pieces packed in one task
ROUNDS = 4  # exchanges between groups at most


def tokenised_pieces(docs: DataFrame, capacity: int, folder: str, vocabulary: str) -> DataFrame:
    """Pieces of every document's ids: ``doc_id, piece, start, length, ids_crc32``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(folder, vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(encoding, text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                         for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))]
            columns = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield columns.astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins of ``capacity`` that hold ``lengths``.

    Takes the best of two families of dual-feasible functions: one counts
    pieces above ``capacity - t`` as full and ignores those below ``t``; the
    other rounds lengths down to multiples of ``capacity / k`` where they do not divide evenly.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    best = -(-int((counts * sizes).sum()) // capacity)
    for t in range(1, capacity // 2 + 1):
        full = int(counts[capacity - t + 1:].sum())
        rest = int((counts[t:capacity - t + 1] * sizes[t:capacity - t + 1]).sum())
        best = max(best, full + -(-rest // capacity))
    for k in range(1, 51):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece: longest first, into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[at], offsets[at] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def pack_groups(pieces: DataFrame, capacity: int, groups: int, seed: int) -> DataFrame:
    """Pack ``item, length`` in ``groups`` groups; adds ``sequence_id, offset`` and, for
    exchanges, the sequence's ``room`` and the group's ``excess`` over its bound."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        items = group["item"].to_numpy()
        first = np.zeros(bins.max() + 1, np.int64)
        first[bins[offsets == 0]] = items[offsets == 0]
        room = capacity - np.bincount(bins, lengths).astype(np.int64)
        excess = len(room) - fewest_bins(lengths, capacity)
        return pd.DataFrame({"item": items, "length": lengths, "sequence_id": first[bins], "offset": offsets,
                             "room": room[bins], "excess": excess})

    return (pieces.select("item", "length", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(groups)).alias("group"))
            .groupBy("group")
            .applyInPandas(pack, "item long, length long, sequence_id long, offset long, room long, excess long"))


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Place ``item, length`` (unique items, lengths 1 to ``capacity``): adds ``sequence_id, offset``.

    A sequence is named after the item at its start.
    """
    def groups_for(count: int) -> int:
        return max(1, -(-count // group_size))

    is_open = (F.col("room") > 0) & ((F.col("excess") > 0) | (2 * F.col("room") > capacity))
    sequences = F.count(F.when(F.col("offset") == 0, 1))
    packed = pack_groups(pieces, capacity, groups_for(pieces.count()), 0).checkpoint()
    settled = []
    for seed in range(1, ROUNDS + 1):
        unfilled = packed.where(is_open)
        count, before = unfilled.agg(F.count("*"), sequences).first()
        if before < 2:
            break
        again = pack_groups(unfilled, capacity, groups_for(count), seed).checkpoint()
        if again.agg(sequences).first()[0] >= before:
            break
        settled.append(packed.where(~is_open))
        packed = again
    for part in settled:
        packed = packed.union(part)
    return packed.select("item", "length", "sequence_id", "offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, folder: str | None = None,
                   vocabulary: str = "byte_bpe_50k") -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the method finds.

    Every document is its text's ids and an end-of-document id, so a NULL or
    empty text takes one token.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` (its place in the sequence).  Only documents longer than a
    sequence are cut.  Repeated rows and rows without a doc_id are packed
    like any other; further columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = (tokenised_pieces(docs, capacity, folder or tokenizer_folder(), vocabulary)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    full = F.col("length") == capacity
    placed = pack_pieces(pieces.where(~full).select("item", "length"), capacity)
    partly = pieces.where(~full).join(placed.drop("length"), "item")
    whole = pieces.where(full).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    return whole.unionByName(partly).drop("item")
