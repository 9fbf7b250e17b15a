"""Plan shape: filters reach the scans, columns are pruned, work stays in the JVM."""

import contextlib
import io

from bazaar import jobs
from tests.oracle import data_dir


def formatted(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan(df) -> str:
    return formatted(df, "simple")


ANALYTICS = ["monthly_sales_by_region", "customer_churn", "warehouse_cost_rank", "warehouse_efficiency",
             "rolling_product_sales", "product_shipping_time", "orders_above_category_avg", "basket_pairs",
             "category_revenue", "geo_revenue", "payment_trends", "sales_by_period", "carrier_performance"]


def test_status_filter_is_pushed_to_the_order_scan(spark):
    text = formatted(jobs.monthly_sales_by_region(spark, data_dir("sf0.001")))
    assert "EqualTo(order_status,delivered)" in text


def test_scans_read_only_needed_columns(spark):
    text = formatted(jobs.monthly_sales_by_region(spark, data_dir("sf0.001")))
    assert "shipping_limit_date" not in text and "freight_value" not in text


def test_analytics_have_no_python_and_no_cartesian_product(spark):
    for name in ANALYTICS:
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text, (name, banned)


def test_product_windows_are_partitioned(spark):
    text = plan(jobs.rolling_product_sales(spark, data_dir("sf0.001")))
    window = [line for line in text.splitlines() if "Window [" in line]
    assert window and all(line.split("], [")[-2].startswith("product_id") for line in window)
    assert "SinglePartition" not in text


def test_partitioned_orders_prune_on_status(spark):
    import tempfile

    from pyspark.sql import functions as F

    from bazaar.sources.store import write_partitioned

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fact_orders"
    stored = write_partitioned(jobs.fact_orders(spark, data_dir("sf0.001")), folder, "order_status")
    text = formatted(stored.where(F.col("order_status") == "delivered"))
    assert "PartitionFilters: [isnotnull(order_status" in text and "delivered" in text.split("PartitionFilters")[1]

