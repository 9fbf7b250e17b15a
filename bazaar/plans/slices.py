"""Exact distinct orders and buyers for any span of years and any category, from a stored summary.

Distinct counts of overlapping groups can't be added up.  So every order and every buyer gets a
dense number, and the summary keeps for each year and category a bitmap of these numbers, cut
into blocks of a fixed size.  A slice merges the bitmaps it covers and counts their bits; order lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.keys import assign_keys
from bazaar.plans.conform import Mart

ALL = "(all)"


def distinct_summary(mart: Mart) -> DataFrame:
    """Bitmaps of delivered orders and of their buyers: ``counted, year, category, block, members``."""
    english = mart.product_english(untranslated_as_unknown=True)
    sold = (mart.items.join(english, "product_id").select("order_id", F.col("english").alias("category")).distinct()
            .join(mart.delivered_orders.select("order_id", "customer_unique_id",
                                               F.year("order_purchase_timestamp").alias("year")), "order_id"))

    def bitmaps(counted: str, column: str) -> DataFrame:
        numbers = assign_keys(sold.select(column).distinct(), [column], "number")
        return (sold.select(column, "year", "category").distinct().join(numbers, column)
                .groupBy(F.lit(counted).alias("counted"), "year", "category",
                         F.bitmap_bucket_number("number").alias("block"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")))

    return bitmaps("orders", "order_id").unionByName(bitmaps("buyers", "customer_unique_id"))


def slice_distinct_counts(summary: DataFrame, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    """(first_year, last_year, category, orders, buyers) of every span of years, for each category and all together."""
    years = range(first_year, last_year + 1)
    spans = summary.sparkSession.createDataFrame(
        [(year, first, last) for first in years for last in years for year in range(first, last + 1)],
        "year int, first_year int, last_year int")
    merged = (summary.withColumn("category", F.explode(F.array("category", F.lit(ALL))))
              .join(F.broadcast(spans), "year")  # a few rows per year
              .groupBy("first_year", "last_year", "category", "counted", "block")
              .agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("members")))

    def total(counted: str):
        return F.sum(F.when(F.col("counted") == counted, F.col("members")).otherwise(0)).alias(counted)

    return merged.groupBy("first_year", "last_year", "category").agg(total("orders"), total("buyers"))


SLICE_DISTINCT_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT product_category_name AS c, product_category_name_english AS e FROM category_translation),
p AS (SELECT DISTINCT product_id, COALESCE(e, 'unknown') AS category FROM products LEFT JOIN t ON product_category_name = c),
o AS (SELECT DISTINCT order_id, customer_unique_id, year(order_purchase_timestamp) AS y
      FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered'),
l AS (SELECT order_id, customer_unique_id, y, category FROM order_items JOIN p USING (product_id) JOIN o USING (order_id)
      WHERE seller_id IN (SELECT seller_id FROM sellers)),
b AS (SELECT * FROM l UNION ALL SELECT order_id, customer_unique_id, y, '(all)' FROM l),
years AS (SELECT unnest(range(2021, 2025)) AS y)
SELECT CAST(f.y AS INT) AS first_year, CAST(g.y AS INT) AS last_year, category, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_unique_id) AS buyers
FROM years f JOIN years g ON f.y <= g.y JOIN b ON b.y BETWEEN f.y AND g.y
GROUP BY ALL
"""
