"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of changes inserts documents, deletes documents, or both: a revised
document is deleted in its old form and inserted in its new one.  Each
batch is reduced to signed sums, added to the stored totals, and published
together with the batch's name in one step.  A batch that was published before
changes nothing, so a job that stopped half way can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import load_encoding, token_ids, tokenizer_folder
from bazaar.sources.store import TableStore

TABLE = "token_totals"
KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")


def token_counts(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; NULL is a source or language of its own.

    Whole texts are counted; a NULL text has no tokens.
    """
    folder = folder or tokenizer_folder()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(folder, tokenizer)
        for batch in texts:
            yield pd.Series([len(token_ids(encoding, text)) for text in batch], dtype="int64")

    return (docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))
            .groupBy(*KEYS).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")))


def apply_changes(store: TableStore, batch: str, tokenizer: str, inserted: DataFrame | None = None,
                  deleted: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Add one named batch of changes to the stored totals and return all totals.

    Returns ``source, lang, tokenizer, documents, tokens``; keys without
    documents are left out.  Batches may come in any order: a delete that arrives before the
    insert it refers to leaves sums that the insert then completes.  Tables without rows change
    nothing but still record the batch.  A store takes one batch at a time.
    """
    if inserted is None and deleted is None:
        raise ValueError("a batch inserts documents, deletes documents, or both")
    if not store.batch_published(batch):
        parts = [store.read(TABLE)]
        if inserted is not None:
            parts.append(token_counts(inserted, tokenizer, folder))
        if deleted is not None:
            counts = token_counts(deleted, tokenizer, folder)
            parts.append(counts.withColumns({name: -F.col(name) for name in SUMS}))
        parts = [part for part in parts if part is not None]
        changed = parts[0]
        for part in parts[1:]:
            changed = changed.unionByName(part)
        totals = changed.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in SUMS]).where("documents <> 0 OR tokens <> 0")
        store.publish({TABLE: totals}, batch=batch)
    return store.read(TABLE).where("documents <> 0")
