"""Runnable jobs: each takes a SparkSession and a folder of raw Parquet tables.

Every job reads the raw tables it needs from ``source_dir`` (one
``<table>.parquet`` per raw table), runs its plan over the whole tables and
returns the result as a DataFrame.  Jobs that store tables write them below
the session's shared working folder, or continue from the folder that
``spark.bazaar.store.dir`` names (see :mod:`bazaar.settings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import cleanse, keys
from bazaar.plans import analytics, dashboard, dimensions, facts, history, insights, late_risk, operations, places, \
    profiling, reports, slices, warehouse
from bazaar.plans.conform import Mart
from bazaar.settings import new_work_dir, store_dir
from bazaar.sources.raw import RawTables
from bazaar.sources.store import TableStore
from bazaar.streaming import customer_changes, monthly_sales, order_ingest


def mart(spark: SparkSession, source_dir: str) -> Mart:
    return Mart(RawTables(spark, source_dir))


def monthly_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales and order counts per purchase month and customer state."""
    return analytics.monthly_sales_by_region(mart(spark, source_dir))


def customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned and active customers per state as of the reporting day."""
    return analytics.customer_churn(mart(spark, source_dir))


def warehouse_cost_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouses ranked by mean shipping cost."""
    return analytics.warehouse_cost_rank(mart(spark, source_dir))


def warehouse_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per delivered order and on-time share per warehouse, ranked."""
    return analytics.warehouse_efficiency(mart(spark, source_dir))


def top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top tenth of customer ids by total spend over all orders."""
    return analytics.top_spenders(mart(spark, source_dir))


def top_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top tenth of customer ids by delivered lifetime value."""
    return analytics.top_lifetime_value(mart(spark, source_dir))


def rolling_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily product revenue with a seven-selling-day moving average."""
    return analytics.rolling_product_sales(mart(spark, source_dir))


def product_shipping_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean transit time per product over shipments of its orders."""
    return analytics.product_shipping_time(mart(spark, source_dir))


def orders_above_category_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order spends per category above the category's mean item price."""
    return analytics.orders_above_category_avg(mart(spark, source_dir))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in more than five delivered orders."""
    return analytics.basket_pairs(mart(spark, source_dir))


# -- profiling and validation ----------------------------------------------
def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table, read with its declared schema."""
    return profiling.staging_row_counts(RawTables(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and non-NULL rows per column of orders, customers and products."""
    return profiling.null_profile(RawTables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, customer and product ids held by more than one raw row."""
    return profiling.duplicate_keys(RawTables(spark, source_dir))


def date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest purchase and review creation times."""
    return profiling.date_range(RawTables(spark, source_dir))


def numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes of product weight and line freight."""
    return profiling.numeric_range(RawTables(spark, source_dir))


def check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the non-negative rules on money and capacity."""
    return profiling.check_violations(RawTables(spark, source_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and NULL natural keys."""
    return profiling.key_violations(RawTables(spark, source_dir))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References without a parent row."""
    return profiling.orphan_keys(RawTables(spark, source_dir))


def validate_and_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule failures per table; clean and quarantined rows are written to a fresh folder."""
    out = new_work_dir(spark, "quarantine")
    return profiling.validate_and_quarantine(RawTables(spark, source_dir), out)


# -- cleansing, dimensions and facts ---------------------------------------
def exact_median_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median product weight and the integer used to fill missing weights."""
    return cleanse.exact_median(RawTables(spark, source_dir)["products"], "product_weight_g")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with missing category and weight filled."""
    return cleanse.clean_products(RawTables(spark, source_dir)["products"])


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable keys 1..n for the distinct customers."""
    people = mart(spark, source_dir).customers.select("customer_id")
    return keys.assign_keys(people, ["customer_id"], "customer_key")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one current version per customer."""
    return dimensions.dim_customer(mart(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension from cleaned products, with category keys."""
    return dimensions.dim_product(mart(spark, source_dir))


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with location keys."""
    return dimensions.dim_seller(mart(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of purchase dates."""
    return dimensions.dim_date(mart(spark, source_dir))


def dim_date_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar over every date role."""
    return dimensions.dim_date_dense(mart(spark, source_dir))


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One location per zip prefix plus the unknown location."""
    return dimensions.dim_geolocation(mart(spark, source_dir))


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension with the unknown member."""
    return dimensions.dim_category(mart(spark, source_dir))


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned warehouse dimension."""
    return dimensions.dim_warehouse(mart(spark, source_dir))


def products_with_english_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their English category name or NULL."""
    return dimensions.products_with_english_category(mart(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with calendar-resolved role dates."""
    return facts.fact_orders(mart(spark, source_dir))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact."""
    return facts.fact_order_items(mart(spark, source_dir))


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact."""
    return facts.fact_payments(mart(spark, source_dir))


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact."""
    return facts.fact_reviews(mart(spark, source_dir))


def fact_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment fact."""
    return facts.fact_shipments(mart(spark, source_dir))


def flat_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-generation orders with plain dates."""
    return facts.flat_orders(mart(spark, source_dir))


def flat_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-generation lines keeping the raw order id."""
    return facts.flat_order_items(mart(spark, source_dir))


def flat_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-generation payments."""
    return facts.flat_payments(mart(spark, source_dir))


def flat_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-generation reviews."""
    return facts.flat_reviews(mart(spark, source_dir))


# -- customer history -------------------------------------------------------
def customer_scd2_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer change feed applied as Type 2 history and published as one table version."""
    store = TableStore(spark, new_work_dir(spark, "customer-history"))
    merged = history.customer_merge(mart(spark, source_dir))
    return history.customer_versions(history.publish_history(store, "dim_customer", merged, "customer_id"))


def customer_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every customer change row."""
    return history.customer_change_report(mart(spark, source_dir))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every customer after the change feed."""
    return history.current_customers(mart(spark, source_dir))


def customers_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attributes as they were on the lookup day."""
    return history.customers_as_of(mart(spark, source_dir))


def customer_second_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every change of two deliveries, applied to one published customer history."""
    store = TableStore(spark, store_dir(spark, "customer-deliveries"))
    return history.customer_second_delivery(mart(spark, source_dir), store)


def orders_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the address their customer had when buying."""
    store = TableStore(spark, store_dir(spark, "customer-versions"))
    return history.orders_by_customer_version(mart(spark, source_dir), store)


# -- dashboard datasets -------------------------------------------------------
def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per English category."""
    return dashboard.category_revenue(mart(spark, source_dir))


def geo_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per seller location."""
    return dashboard.geo_revenue(mart(spark, source_dir))


def shipping_cost_vs_time_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean shipping cost and transit time per warehouse."""
    return dashboard.shipping_cost_vs_time_by_warehouse(mart(spark, source_dir))


def shipping_cost_vs_time_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean shipping cost and transit time per warehouse and customer state."""
    return dashboard.shipping_cost_vs_time_by_lane(mart(spark, source_dir))


def payment_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value and counts per method and purchase month."""
    return dashboard.payment_trends(mart(spark, source_dir))


DASHBOARD_YEARS = (2023,)


def dashboard_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four dashboard datasets for purchases of one year, stacked."""
    return dashboard.dashboard_slice(mart(spark, source_dir), years=DASHBOARD_YEARS)


# -- further insights ---------------------------------------------------------
def sales_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and average order value per day, week and month."""
    return insights.sales_by_period(mart(spark, source_dir))


def category_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue growth per category."""
    return insights.category_revenue_growth(mart(spark, source_dir))


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share, transit time and cost per carrier."""
    return insights.carrier_performance(mart(spark, source_dir))


def churn_and_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn and repeat-purchase rates per state."""
    return insights.churn_and_repeat_rate(mart(spark, source_dir))


def monthly_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time and late share per purchase month."""
    return insights.monthly_delivery_performance(mart(spark, source_dir))


def review_score_vs_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores by lateness bucket."""
    return insights.review_score_vs_delay(mart(spark, source_dir))


def also_bought_top5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five co-bought products per product."""
    return insights.also_bought_top5(mart(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets in at least six delivered baskets."""
    return insights.frequent_itemsets(mart(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-to-one product association rules."""
    return insights.association_rules(mart(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's units per product from a linear trend."""
    return insights.demand_forecast(mart(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary segments of buying persons."""
    return insights.customer_segments(mart(spark, source_dir))


def customer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five new products per person from co-bought products."""
    return insights.customer_recommendations(mart(spark, source_dir))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month and state."""
    return insights.approx_monthly_buyers(mart(spark, source_dir))


def approx_transit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate transit-time percentiles per carrier."""
    return insights.approx_transit_quantiles(mart(spark, source_dir))


# -- warehouse build, storage and maintenance ----------------------------------
def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, validate and publish the twelve warehouse tables; report their row counts."""
    store = TableStore(spark, store_dir(spark, "warehouse"))
    return warehouse.publish_star(mart(spark, source_dir), store)


def warehouse_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, then answer the ten analytic questions from it and store the answers."""
    store = TableStore(spark, new_work_dir(spark, "reports"))
    warehouse.publish_star(mart(spark, source_dir), store)
    return reports.warehouse_reports(store)


def fact_key_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the facts for lookups by any foreign key; rows found and files opened by one lookup per key."""
    return warehouse.fact_key_lookups(mart(spark, source_dir), new_work_dir(spark, "lookups"))


def slice_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct delivered orders and buyers by span of years and category, answered from a stored summary."""
    store = TableStore(spark, store_dir(spark, "slices"))
    store.publish({"distinct_summary": slices.distinct_summary(mart(spark, source_dir))})
    return slices.slice_distinct_counts(store.read("distinct_summary"))


def export_warehouse_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, then export raw and warehouse tables as headed CSV folders."""
    root = new_work_dir(spark, "export")
    store = TableStore(spark, root + "/warehouse")
    m = mart(spark, source_dir)
    warehouse.publish_star(m, store)
    return warehouse.export_csv(m, store, root + "/csv")


def refresh_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and publish the stored monthly sales aggregate; return the stored table."""
    store = TableStore(spark, store_dir(spark, "aggregates"))
    return warehouse.refresh_monthly_sales(mart(spark, source_dir), store)


def write_clustered_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store line and shipment facts bucketed and sorted by order id; report stored rows."""
    root = new_work_dir(spark, "clustered")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix = root.rsplit("-", 1)[-1]
    return warehouse.write_clustered_facts(mart(spark, source_dir), root, buckets, suffix)


def write_partitioned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders by status and customer history by current flag; rows per partition."""
    return warehouse.write_partitioned_tables(mart(spark, source_dir), new_work_dir(spark, "partitioned"))


def write_partitioned_orders_pruning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders by status and report which files a delivered-only read opens."""
    return warehouse.delivered_read_report(mart(spark, source_dir), new_work_dir(spark, "pruning"))


def migrate_snowflake_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, then migrate products and sellers to snowflaked keys; report coverage."""
    store = TableStore(spark, new_work_dir(spark, "snowflake"))
    m = mart(spark, source_dir)
    warehouse.publish_star(m, store)
    return warehouse.migrate_snowflake_keys(m, store, backup_suffix=TableStore.new_version())


# -- streaming ------------------------------------------------------------------
def stream_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and lines from the raw folder into the order-line fact."""
    raw = RawTables(spark, source_dir)
    work = store_dir(spark, "stream-order-ingest")
    return order_ingest.ingest_order_lines(spark, source_dir, raw["customers"], raw["products"],
                                           raw["sellers"], f"{work}/fact", f"{work}/checkpoint")


def stream_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the customer change feed into Type 2 history."""
    raw = RawTables(spark, source_dir)
    work = store_dir(spark, "stream-customer-changes")
    return customer_changes.stream_customer_changes(spark, source_dir, raw["customers"], f"{work}/store",
                                                    f"{work}/checkpoint")


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain monthly sales by region from streaming orders and lines."""
    raw = RawTables(spark, source_dir)
    work = store_dir(spark, "stream-monthly-sales")
    return monthly_sales.stream_monthly_sales(spark, source_dir, raw["customers"], raw["products"],
                                              raw["sellers"], work)


def preview_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products with the smallest ids and their categories."""
    return dimensions.preview_products(mart(spark, source_dir))


def preview_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five sellers with the smallest ids and their locations."""
    return dimensions.preview_sellers(mart(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue, orders, review score and late share per seller."""
    return insights.seller_scorecard(mart(spark, source_dir))


# -- operations ---------------------------------------------------------------
def carrier_lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share and transit time per carrier and customer state."""
    return operations.carrier_lane_performance(mart(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines."""
    return operations.payment_reconciliation(mart(spark, source_dir))


def overdue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders past their promised day, with the carrier holding them."""
    return operations.overdue_orders(mart(spark, source_dir))


def delivery_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per customer state and stage between purchase and delivery."""
    return operations.delivery_bottlenecks(mart(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers and revenue by month of first purchase."""
    return operations.cohort_retention(mart(spark, source_dir))


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight and delivery time by distance between seller and customer."""
    return operations.freight_by_distance(mart(spark, source_dir))


def warehouse_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most shipments waiting at once per warehouse and month, against capacity."""
    return operations.warehouse_utilization(mart(spark, source_dir))


def product_assortment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and revenue class of every product, unsold ones too."""
    return insights.product_assortment(mart(spark, source_dir))


def standardize_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unify city spellings, store the tables with them, and list every spelling with its standard name."""
    return places.standardize_cities(mart(spark, source_dir), TableStore(spark, store_dir(spark, "cities")))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and store a model of late deliveries; the risk of every order bought since."""
    return late_risk.late_delivery_risk(mart(spark, source_dir), store_dir(spark, "late-risk"))
