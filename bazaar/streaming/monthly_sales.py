"""Monthly delivered sales per customer state, maintained from streaming orders and lines.

Orders and lines arrive as one tagged stream.  Each micro-batch lands its rows
in a folder named after the batch (rewritten whole if the batch is replayed),
finds the purchase months it touches (months of new orders, and of the
orders of new lines) and recomputes just those months from everything landed
so far, so a row counts however late it arrives.  The updated aggregate is
published as a new version tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.analytics import MONTHLY_SALES_BY_REGION_SQL
from bazaar.plans.conform import unique_rows
from bazaar.sources.store import TableStore
from bazaar.streaming.sources import run_available, table_stream

AGGREGATE = "monthly_sales_by_region"
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price")


def tagged_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None) -> DataFrame:
    orders = table_stream(spark, landing_dir, "shop_orders", files_per_trigger).select(
        F.lit("order").alias("kind"), *ORDER_COLUMNS,
        F.lit(None).cast("int").alias("order_item_id"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("seller_id"), F.lit(None).cast("decimal(10,2)").alias("price"))
    lines = table_stream(spark, landing_dir, "order_items", files_per_trigger).select(
        F.lit("line").alias("kind"), "order_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("order_purchase_timestamp"),
        "order_item_id", "product_id", "seller_id", "price")
    return orders.unionByName(lines)


def _month(ts):
    return F.to_date(F.date_trunc("month", ts))


def monthly_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                  sellers: DataFrame) -> DataFrame:
    """Delivered sales and distinct orders per (year, month, customer state)."""
    loaded = (unique_rows(orders, "shop_orders").where(F.col("order_status") == "delivered")
              .join(unique_rows(customers, "customers").select("customer_id", "customer_state"), "customer_id"))
    kept = (lines.join(unique_rows(products, "products").select("product_id"), "product_id", "left_semi")
            .join(unique_rows(sellers, "sellers").select("seller_id"), "seller_id", "left_semi")
            .join(loaded.select("order_id", "order_purchase_timestamp", "customer_state"), "order_id")
            .distinct())
    per_order = kept.groupBy("order_id", "order_purchase_timestamp", "customer_state").agg(
        F.sum("price").alias("_sales"))
    ts = F.col("order_purchase_timestamp")
    return per_order.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "customer_state").agg(
        F.sum("_sales").cast("decimal(20,2)").alias("total_sales"), F.count(F.lit(1)).alias("order_count"))


def apply_batch(spark: SparkSession, store: TableStore, landed: str, batch: DataFrame, batch_id: int,
                customers: DataFrame, products: DataFrame, sellers: DataFrame) -> None:
    tag = f"sales-{batch_id}"
    if store.batch_published(tag):
        return
    batch.where(F.col("kind") == "order").select(*ORDER_COLUMNS).write.mode("overwrite") \
        .parquet(f"{landed}/orders/batch={batch_id}")
    batch.where(F.col("kind") == "line").select(*LINE_COLUMNS).write.mode("overwrite") \
        .parquet(f"{landed}/lines/batch={batch_id}")
    orders = spark.read.parquet(f"{landed}/orders").drop("batch")
    lines = spark.read.parquet(f"{landed}/lines").drop("batch")
    new_orders = spark.read.parquet(f"{landed}/orders/batch={batch_id}")
    new_lines = spark.read.parquet(f"{landed}/lines/batch={batch_id}")
    touched = (new_orders.select(_month(F.col("order_purchase_timestamp")).alias("m"))
               .unionByName(new_lines.join(orders, "order_id")
                            .select(_month(F.col("order_purchase_timestamp")).alias("m")))
               .distinct())
    # Touched months: at most one row per calendar month of the order history.
    touched = F.broadcast(touched)
    recent = orders.join(touched, _month(F.col("order_purchase_timestamp")) == F.col("m"), "left_semi")
    fresh = monthly_sales(recent, lines, customers, products, sellers)
    previous = store.read(AGGREGATE)
    if previous is not None:
        month_of = F.make_date(F.col("year"), F.col("month"), F.lit(1))
        kept = previous.join(touched, month_of == F.col("m"), "left_anti")
        fresh = kept.unionByName(fresh)
    store.publish({AGGREGATE: fresh}, batch=tag)


def stream_monthly_sales(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                         sellers: DataFrame, work_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consume every order and line file available now; return the published aggregate."""
    store = TableStore(spark, f"{work_dir}/store")
    landed = f"{work_dir}/landed"
    query = (tagged_stream(spark, landing_dir, files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, store, landed, df, batch_id,
                                                            customers, products, sellers))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    result = store.read(AGGREGATE)
    if result is None:
        return monthly_sales(spark.createDataFrame([], ", ".join(
            ["order_id string", "customer_id string", "order_status string",
             "order_purchase_timestamp timestamp_ntz"])), spark.createDataFrame([], ", ".join(
                 ["order_id string", "order_item_id int", "product_id string", "seller_id string",
                  "price decimal(10,2)"])), customers, products, sellers)
    return result


# The final aggregate equals the batch monthly sales by region.
STREAM_MONTHLY_SALES_SQL = MONTHLY_SALES_BY_REGION_SQL
