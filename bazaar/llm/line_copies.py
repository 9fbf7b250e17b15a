"""Removal of lines that many documents repeat: menus, licence lines, footers.

Lines are compared by a normal form (white space stripped at both ends, A-Z
lower-cased) through its 128-bit hash.  Only hashes are shuffled: they are
counted by documents, the frequent ones are joined back to the places where
they stand, and each document is put together again without those lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir

WHITE = b" \t\n\x0b\x0c\r"


def long_lines(text: str | None, min_length: int) -> dict[bytes, list[int]]:
    """Positions of each different line of at least ``min_length`` characters, by its hash."""
    places: dict[bytes, list[int]] = {}
    for position, line in enumerate((text or "").encode().split(b"\n")):
        key = line.strip(WHITE).lower()
        if len(key) >= min_length and len(key.decode()) >= min_length:
            places.setdefault(xxhash.xxh3_128_digest(key), []).append(position)
    return places


def line_places(docs: DataFrame, min_length: int) -> DataFrame:
    """One row per document and different long line: ``doc_id, line, positions``."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                rows = [(doc_id, line, positions) for doc_id, text in zip(part["doc_id"], part["text"])
                        for line, positions in long_lines(text, min_length).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "line", "positions"]).astype({"doc_id": "int64"})

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(explode, "doc_id long, line binary, positions array<int>"))


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, except in one of them.

    Returns ``docs`` with ``text`` rewritten and two columns added (replaced if
    present): ``n_lines``, the lines before dropping, and ``n_dropped``.  Lines
    are separated by ``\\n``; those shorter than ``min_length`` characters
    after stripping always stay.  The largest doc_id holding a line keeps it.
    A NULL or empty text is one empty line and stays as it is.  Rows that
    repeat a doc_id must be copies; they count as one document and are rewritten alike.  Rows without a doc_id are not counted and stay whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = line_places(docs, min_length).checkpoint()
    # Stored before they are joined, lines are shuffled anew, which lets Spark split the places of a very common one.
    repeated = places.groupBy("line").count().where(F.col("count") >= min_documents).select("line").checkpoint()
    held = places.join(repeated, "line").checkpoint()
    frequent = (held.select("line", "doc_id").distinct()
                .groupBy("line").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
                .where(F.col("holders") >= min_documents).checkpoint())
    dropped = (held.join(frequent, "line").where("doc_id <> keeper")
               .groupBy("doc_id").agg(F.flatten(F.collect_set("positions")).alias("_dropped")))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, at: ~F.array_contains("_dropped", at))
    return (docs.drop("n_lines", "n_dropped").join(dropped, "doc_id", "left")
            .withColumns({"n_lines": F.coalesce(F.array_size(lines), F.lit(1)).cast("long"),
                          "n_dropped": F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"),
                          "text": F.when(F.col("_dropped").isNull(), F.col("text"))
                                   .otherwise(F.array_join(kept, "\n"))})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))
