"""Continuous Type 2 history of customers from the change feed.

Each micro-batch is merged into the current published history with
:func:`bazaar.operators.scd.scd2_merge` and published as a new table version
tagged with the batch id.  A replayed batch finds its tag and does nothing, and
changes repeated across batches are skipped by their stored outcomes.  The
outcomes of all batches stay readable as one log.

Files should arrive in seq order (a file stream takes files in
modification-time order); within a micro-batch changes are sorted by seq.
A change that arrives later is judged against the history of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.history import apply_customer_changes, customer_versions
from bazaar.operators.scd import scd2_history
from bazaar.settings import LOAD_DATE
from bazaar.plans.conform import unique_rows
from bazaar.sources.store import TableStore
from bazaar.streaming.sources import run_available, table_stream

HISTORY = "dim_customer"
OUTCOMES = "change_outcomes"


def ensure_start(store: TableStore, customers: DataFrame) -> None:
    if store.read(HISTORY) is None:
        people = unique_rows(customers, "customers").select(
            "customer_id", "customer_unique_id", "customer_city", "customer_state")
        store.publish({HISTORY: scd2_history(people, LOAD_DATE)}, batch="start")


def apply_batch(store: TableStore, changes: DataFrame, batch_id: int) -> None:
    tag = f"changes-{batch_id}"
    if store.batch_published(tag):
        return
    current = store.read(HISTORY)
    merged = apply_customer_changes(current, changes, store.read_all(OUTCOMES))
    store.publish({HISTORY: merged.history, OUTCOMES: merged.outcomes}, batch=tag)


def stream_customer_changes(spark: SparkSession, landing_dir: str, customers: DataFrame, store_dir: str,
                            checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply every change file available now; return the published history."""
    store = TableStore(spark, store_dir)
    ensure_start(store, customers)
    changes = table_stream(spark, landing_dir, "customer_updates", files_per_trigger)
    query = (changes.writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_available(query)
    return customer_versions(store.read(HISTORY))
