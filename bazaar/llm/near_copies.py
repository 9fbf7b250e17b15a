"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit *i* is set when more than half of the hashes of
the document's word shingles have it set.  Documents whose fingerprints
differ in few bits are near copies.

Two fingerprints within distance *d* always share a value at distance *d/2*
from both.  So every distinct fingerprint emits all values within half the
distance, one shuffle brings equal values together, and fingerprints that meet
are verified by their differing bits.  All fingerprints around one value are
within *d* of each other, so linking each to the next one joins them
all without forming pairs.  Copies of a document share one fingerprint and are
searched once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.settings import ensure_checkpoint_dir

SEED = 42
BLOCK = 1 << 16  # hashes whose bits are counted at a time


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; of the whole sequence if shorter."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; zero without words."""
    hashes = shingle_hashes(text, words)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK].astype("<u8")
        counts += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""
    @F.pandas_udf("long")
    def of_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, words) for text in batch], dtype="int64")

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def ball(column: str, radius: int) -> F.Column:
    """All values within ``radius`` bits of a 64-bit column, as an array."""
    flips = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    signed = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
    masks = F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")
    return F.transform(masks, lambda mask: F.col(column).bitwiseXOR(mask))


def near_copy_groups(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents linked by chains of near-equal fingerprints.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed
    64-bit) and ``component_id``, the smallest doc_id of its group.  NULL and
    empty texts have fingerprint zero and link like any other; other columns
    are ignored.  Repeated rows stay repeated.  A group whose doc_ids are all
    NULL has a NULL component_id.  ``max_distance`` must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet at half the distance from both")
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    variants = distinct.select("fingerprint", F.explode(ball("fingerprint", max_distance // 2)).alias("variant"))
    meeting = Window.partitionBy("variant").orderBy("fingerprint")
    links = (variants.withColumn("other", F.lag("fingerprint").over(meeting))
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance)
             .select("fingerprint", "other"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = (distinct.join(groups, "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    All columns stay.  Rows that repeat a doc_id are one document and stay or
    go together; rows without a doc_id stay, since nothing tells them apart.
    """
    groups = near_copy_groups(docs, words, max_distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
