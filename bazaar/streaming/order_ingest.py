"""Continuous ingest of orders and order lines into the order-line fact.

Both raw tables are streams.  A line may arrive long before its order, so the
stream-stream join keeps unmatched lines in state with no watermark: nothing is
dropped for being late.  Repeated orders and lines are dropped by key.  Static
customers, products and sellers filter the streams through semi joins.  The
file sink and the checkpoint make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.plans.conform import unique_rows
from bazaar.plans.facts import FACT_ORDER_ITEMS_SQL
from bazaar.schemas import raw_schema
from bazaar.streaming.sources import run_available, table_stream

LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def order_line_stream(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                      sellers: DataFrame, files_per_trigger: int | None = None) -> DataFrame:
    """Loaded order lines as a stream: order known, customer, product and seller exist."""
    orders = (table_stream(spark, landing_dir, "shop_orders", files_per_trigger)
              .select("order_id", "customer_id").dropDuplicates(["order_id"])
              .join(unique_rows(customers, "customers").select("customer_id"), "customer_id", "left_semi")
              .select(F.col("order_id").alias("_order_id")))
    lines = (table_stream(spark, landing_dir, "order_items", files_per_trigger)
             .select(*LINE_COLUMNS).dropDuplicates(["order_id", "order_item_id"])
             .join(unique_rows(products, "products").select("product_id"), "product_id", "left_semi")
             .join(unique_rows(sellers, "sellers").select("seller_id"), "seller_id", "left_semi"))
    return lines.join(orders, F.col("order_id") == F.col("_order_id")).select(*LINE_COLUMNS)


def start_order_ingest(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                       sellers: DataFrame, sink_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    stream = order_line_stream(spark, landing_dir, customers, products, sellers, files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_order_lines(spark: SparkSession, landing_dir: str, customers: DataFrame, products: DataFrame,
                       sellers: DataFrame, sink_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file available now, then return the fact as stored."""
    run_available(start_order_ingest(spark, landing_dir, customers, products, sellers, sink_dir,
                                     checkpoint_dir, files_per_trigger))
    lines = StructType([raw_schema("order_items")[name] for name in LINE_COLUMNS])
    return spark.read.schema(lines).parquet(sink_dir)  # named, since there may be no line yet


# The final fact equals the batch order-line load without its surrogate key.
STREAM_ORDER_INGEST_SQL = FACT_ORDER_ITEMS_SQL
