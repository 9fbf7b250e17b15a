"""Reports answered from the published warehouse tables alone."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import quality as q
from bazaar.plans import analytics
from bazaar.plans.conform import Mart
from bazaar.plans.warehouse import STAR_TABLES
from bazaar.sources.store import TableStore


class StarMart(Mart):
    """The conformed tables read from a published star instead of raw tables.

    The star is deduplicated and its references hold, so nothing is checked
    again.  Order times have day precision: the star keeps dates.
    """

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.star = {name: store.read(name) for name in STAR_TABLES}

    def _current(self, name: str) -> DataFrame:
        return self.star[name].where("is_current")

    @cached_property
    def customers(self) -> DataFrame:
        return self._current("dim_customer")

    @cached_property
    def products(self) -> DataFrame:
        return self._current("dim_product")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.star["dim_seller"]

    @cached_property
    def translation(self) -> DataFrame:
        # A fixed list of category names (tens of rows): safe to broadcast.
        return F.broadcast(self.star["dim_category"].drop("category_key"))

    @cached_property
    def warehouses(self) -> DataFrame:
        # A fixed list of warehouses (a dozen rows): safe to broadcast.
        return F.broadcast(self._current("dim_warehouse"))

    @cached_property
    def calendar(self) -> DataFrame:
        # One row per day of the order history: safe to broadcast.
        return F.broadcast(self.star["dim_date"].select("full_date"))

    def _orders(self, status: str | None) -> DataFrame:
        orders = self.star["fact_orders"]
        if status is not None:
            orders = orders.where(F.col("order_status") == status)
        people = self.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
        midnight = {"order_purchase_timestamp": "order_purchase_date",
                    "order_estimated_delivery_date": "order_estimated_delivery_date"}
        return orders.select("order_id", "customer_id", "order_status", *[
            F.col(day).cast("timestamp_ntz").alias(name) for name, day in midnight.items()]).join(people, "customer_id")

    @cached_property
    def order_ids(self) -> DataFrame:
        return self.star["fact_orders"].select("order_id")

    @cached_property
    def items(self) -> DataFrame:
        return self.star["fact_order_items"]

    @cached_property
    def payments(self) -> DataFrame:
        return self.star["fact_payments"]

    @cached_property
    def reviews(self) -> DataFrame:
        return self.star["fact_reviews"]

    @cached_property
    def shipments(self) -> DataFrame:
        return self.star["fact_shipments"]


# Each report and the column whose sum controls it.
REPORTS = {
    "customer_churn": (analytics.customer_churn, "customer_count"),
    "warehouse_cost_rank": (analytics.warehouse_cost_rank, "shipments_count"),
    "warehouse_efficiency": (analytics.warehouse_efficiency, "total_shipping_cost"),
    "top_spenders": (analytics.top_spenders, "total_spend"),
    "rolling_product_sales": (analytics.rolling_product_sales, "daily_revenue"),
    "top_lifetime_value": (analytics.top_lifetime_value, "lifetime_value"),
    "product_shipping_time": (analytics.product_shipping_time, "avg_shipping_time"),
    "orders_above_category_avg": (analytics.orders_above_category_avg, "order_value"),
    "basket_pairs": (analytics.basket_pairs, "co_occurrence_count"),
    "monthly_sales_by_region": (analytics.monthly_sales_by_region, "total_sales"),
}


def warehouse_reports(store: TableStore) -> DataFrame:
    """Answer the analytic questions from the published star and publish each answer as a table.

    Returns (report, row_count, control_total) of the stored reports.
    """
    mart = StarMart(store)
    store.publish({f"report_{name}": report(mart) for name, (report, _) in REPORTS.items()})
    return q.union_all(
        store.read(f"report_{name}").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.sum(column).cast("double").alias("control_total"))
        .select(F.lit(name).alias("report"), "row_count", "control_total")
        for name, (_, column) in REPORTS.items())


WAREHOUSE_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, COUNT(*) AS row_count, CAST(SUM({column}) AS DOUBLE) AS control_total "
    f"FROM ({getattr(analytics, name.upper() + '_SQL')})" for name, (_, column) in REPORTS.items())
