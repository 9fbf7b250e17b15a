"""Further sales, customer, logistics and product insights over the mart.

Reporting by period, category growth, carrier service, churn and repeat rates,
delivery punctuality, review scores against delay, product affinities,
demand trends, customer segments and cheap approximate measures.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import div_round, pct_round
from bazaar.operators import baskets as bk
from bazaar.plans.conform import Mart
from bazaar.plans.dashboard import mean_seconds, micros_between
from bazaar.plans.sql_parts import div_round_sql, pct_round_sql, with_loaded
from bazaar.settings import CHURN_AS_OF, CHURN_DAYS


def _order_revenue(mart: Mart) -> DataFrame:
    """Delivered orders with at least one line: (order_id, purchase timestamp, revenue)."""
    return mart.per_order(mart.delivered_orders.select("order_id", "order_purchase_timestamp"),
                          F.sum("price").alias("revenue"))


# --------------------------------------------------------------------------
def sales_by_period(mart: Mart) -> DataFrame:
    """Revenue, orders and average order value per day, ISO week (Monday) and month."""
    ts = F.col("order_purchase_timestamp")
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), F.to_date(ts).alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.to_date(F.date_trunc("week", ts)).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.to_date(F.date_trunc("month", ts)).alias("period_start")))
    per_order = _order_revenue(mart).select("revenue", F.explode(grains).alias("g"))
    return (per_order.groupBy(F.col("g.grain").alias("grain"), F.col("g.period_start").alias("period_start"))
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .withColumn("avg_order_value", div_round("revenue", "orders")))


SALES_BY_PERIOD_SQL = with_loaded(f"""
, po AS (SELECT order_id, order_purchase_timestamp AS ts, SUM(price) AS revenue
         FROM lo WHERE order_status = 'delivered' GROUP BY ALL),
g AS (
  SELECT 'day' AS grain, CAST(ts AS DATE) AS period_start, revenue FROM po
  UNION ALL SELECT 'week', CAST(date_trunc('week', ts) AS DATE), revenue FROM po
  UNION ALL SELECT 'month', CAST(date_trunc('month', ts) AS DATE), revenue FROM po
)
SELECT grain, period_start, CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS orders,
       {div_round_sql('SUM(revenue)', 'COUNT(*)')} AS avg_order_value
FROM g GROUP BY ALL
""")


# --------------------------------------------------------------------------
def category_revenue_growth(mart: Mart) -> DataFrame:
    """Month-over-month revenue growth per English category on a gap-free month grid.

    The grid is generated per category from the first to the last sales month
    (a bounded calendar span), then the monthly sums are joined onto it.
    """
    english = mart.product_english(untranslated_as_unknown=True)
    month = F.to_date(F.date_trunc("month", F.col("order_purchase_timestamp")))
    per_order = (mart.items.join(english, "product_id").groupBy("order_id", "english")
                 .agg(F.sum("price").alias("_rev"))
                 .join(mart.delivered_orders.select("order_id", "order_purchase_timestamp"), "order_id"))
    monthly = per_order.groupBy("english", month.alias("month_start")).agg(F.sum("_rev").alias("revenue"))
    bounds = monthly.agg(F.min("month_start"), F.max("month_start")).first()
    if bounds[0] is None:
        return monthly.select(F.col("english").alias("product_category_name_english"), "month_start",
                              F.col("revenue").cast("decimal(20,2)"),
                              F.lit(None).cast("decimal(20,2)").alias("prev_revenue"),
                              F.lit(None).cast("decimal(20,2)").alias("growth_pct"))
    months = F.sequence(F.lit(bounds[0]), F.lit(bounds[1]), F.expr("INTERVAL 1 MONTH"))
    grid = monthly.select("english").distinct().select("english", F.explode(months).alias("month_start"))
    filled = (grid.join(monthly, ["english", "month_start"], "left")
              .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")))
    prev = F.lag("revenue").over(Window.partitionBy("english").orderBy("month_start"))
    change = F.col("revenue") - F.col("prev_revenue")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.round(F.try_divide(change * F.lit(100), F.col("prev_revenue")), 2))
    return (filled.withColumn("prev_revenue", prev.cast("decimal(20,2)"))
            .select(F.col("english").alias("product_category_name_english"), "month_start", "revenue",
                    "prev_revenue", growth.cast("decimal(20,2)").alias("growth_pct")))


CATEGORY_REVENUE_GROWTH_SQL = with_loaded("""
, m AS (SELECT pe_all.english, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
               SUM(price) AS revenue
        FROM lo JOIN pe_all USING (product_id) WHERE order_status = 'delivered' GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(MIN(month_start), MAX(month_start), INTERVAL 1 MONTH)) AS DATE)
           AS month_start FROM m),
grid AS (SELECT english, month_start FROM (SELECT DISTINCT english FROM m), months),
f AS (SELECT grid.*, CAST(COALESCE(m.revenue, 0) AS DECIMAL(20,2)) AS revenue
      FROM grid LEFT JOIN m USING (english, month_start)),
lg AS (SELECT *, LAG(revenue) OVER (PARTITION BY english ORDER BY month_start) AS prev_revenue FROM f)
SELECT english AS product_category_name_english, month_start, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN
         CAST(SIGN(dc) * SIGN(pc) * ((2 * ABS(10000 * dc) + ABS(pc)) // (2 * ABS(pc))) AS DECIMAL(38,0)) / 100
       END AS growth_pct
FROM (SELECT *, CAST((revenue - prev_revenue) * 100 AS HUGEINT) AS dc, CAST(prev_revenue * 100 AS HUGEINT) AS pc
      FROM lg) x
""")


# --------------------------------------------------------------------------
def _carrier():
    return F.lower(F.trim(F.col("carrier")))


def carrier_performance(mart: Mart) -> DataFrame:
    """On-time share, mean transit and mean cost per carrier, for delivered orders."""
    orders = mart.delivered_orders.select(
        "order_id", F.to_date("order_estimated_delivery_date").alias("estimated_date"))
    ships = mart.shipments.join(orders, "order_id")
    on_time = F.coalesce(F.col("delivery_date") <= F.col("estimated_date").cast("timestamp_ntz"), F.lit(False))
    transit = micros_between("ship_date", "delivery_date")
    return (ships.groupBy(_carrier().alias("carrier"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.count_if(on_time).alias("_on_time"),
                 F.sum(transit.cast("decimal(38,0)")).alias("_micros"), F.count(transit).alias("_timed"),
                 F.sum("shipping_cost").alias("_cost"), F.count("shipping_cost").alias("_costed"))
            .select("carrier", "shipments", pct_round("_on_time", "shipments").alias("on_time_pct"),
                    mean_seconds("_micros", "_timed").alias("avg_transit_seconds"),
                    div_round("_cost", "_costed").alias("avg_shipping_cost")))


CARRIER_PERFORMANCE_SQL = with_loaded(f"""
SELECT lower(trim(s.carrier)) AS carrier, COUNT(*) AS shipments,
       {pct_round_sql("COUNT(*) FILTER (WHERE s.delivery_date <= CAST(CAST(o.order_estimated_delivery_date AS DATE) AS TIMESTAMP))", "COUNT(*)")} AS on_time_pct,
       AVG(epoch_us(s.delivery_date) - epoch_us(s.ship_date)) / 1e6 AS avg_transit_seconds,
       {div_round_sql('SUM(s.shipping_cost)', 'COUNT(s.shipping_cost)')} AS avg_shipping_cost
FROM s JOIN o USING (order_id) WHERE o.order_status = 'delivered' GROUP BY 1
""")


# --------------------------------------------------------------------------
def churn_and_repeat_rate(mart: Mart, as_of: _dt.date = CHURN_AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Share of churned and of repeat customers per state (customer = unique id, city, state)."""
    per_customer = (mart.delivered_orders
                    .groupBy("customer_unique_id", "customer_city", "customer_state")
                    .agg(F.max(F.to_date("order_purchase_timestamp")).alias("last_order"),
                         F.count(F.lit(1)).alias("orders")))
    churned = F.datediff(F.lit(as_of), F.col("last_order")) > days
    return (per_customer.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("_churned"),
                 F.count_if(F.col("orders") >= 2).alias("_repeat"))
            .select("customer_state", "customers", pct_round("_churned", "customers").alias("churn_rate_pct"),
                    pct_round("_repeat", "customers").alias("repeat_rate_pct")))


CHURN_AND_REPEAT_RATE_SQL = with_loaded(f"""
, pc AS (SELECT customer_unique_id, customer_city, customer_state, COUNT(DISTINCT order_id) AS orders,
                DATE '2024-09-01' - MAX(CAST(order_purchase_timestamp AS DATE)) AS since
         FROM o WHERE order_status = 'delivered' GROUP BY ALL)
SELECT customer_state, COUNT(*) AS customers,
       {pct_round_sql('COUNT(*) FILTER (WHERE since > 90)', 'COUNT(*)')} AS churn_rate_pct,
       {pct_round_sql('COUNT(*) FILTER (WHERE orders >= 2)', 'COUNT(*)')} AS repeat_rate_pct
FROM pc GROUP BY 1
""")


# --------------------------------------------------------------------------
def monthly_delivery_performance(mart: Mart) -> DataFrame:
    """Per purchase month: delivered orders, mean delivery days and share delivered late."""
    orders = mart.delivered_orders.where(F.col("order_delivered_customer_date").isNotNull())
    took = micros_between("order_purchase_timestamp", "order_delivered_customer_date")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    month = F.to_date(F.date_trunc("month", F.col("order_purchase_timestamp")))
    return (orders.groupBy(month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(took.cast("decimal(38,0)")).alias("_micros"),
                 F.count_if(late).alias("_late"))
            .select("month_start", "orders",
                    ((F.col("_micros") / F.col("orders").cast("decimal(38,0)")).cast("double") / F.lit(86400e6))
                    .alias("avg_delivery_days"),
                    pct_round("_late", "orders").alias("late_pct")))


MONTHLY_DELIVERY_PERFORMANCE_SQL = with_loaded(f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start, COUNT(*) AS orders,
       AVG(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
         AS avg_delivery_days,
       {pct_round_sql("COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))", "COUNT(*)")} AS late_pct
FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL GROUP BY 1
""")


# --------------------------------------------------------------------------
def review_score_vs_delay(mart: Mart) -> DataFrame:
    """Mean review score and share of low scores per lateness bucket."""
    orders = (mart.delivered_orders.where(F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", F.datediff(F.to_date("order_delivered_customer_date"),
                                             F.to_date("order_estimated_delivery_date")).alias("delay")))
    d = F.col("delay")
    bucket = (F.when(d < 0, "early").when(d == 0, "on_time").when(d <= 3, "1-3").when(d <= 7, "4-7")
              .otherwise("8+"))
    return (mart.reviews.join(orders, "order_id")
            .groupBy(bucket.alias("delay_bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_score"),
                 F.count_if(F.col("review_score") <= 2).alias("_low"))
            .select("delay_bucket", "reviews", div_round("_score", "reviews").alias("avg_score"),
                    pct_round("_low", "reviews").alias("low_score_pct")))


REVIEW_SCORE_VS_DELAY_SQL = with_loaded(f"""
, d AS (SELECT r.review_score,
               CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS delay
        FROM (SELECT DISTINCT * FROM order_reviews) r JOIN o USING (order_id)
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time' WHEN delay <= 3 THEN '1-3'
            WHEN delay <= 7 THEN '4-7' ELSE '8+' END AS delay_bucket,
       COUNT(*) AS reviews, {div_round_sql('SUM(review_score)', 'COUNT(*)')} AS avg_score,
       {pct_round_sql('COUNT(*) FILTER (WHERE review_score <= 2)', 'COUNT(*)')} AS low_score_pct
FROM d GROUP BY 1
""")


# --------------------------------------------------------------------------
def _baskets(mart: Mart) -> DataFrame:
    return bk.order_baskets(mart.items_of(mart.delivered_orders))


def also_bought_top5(mart: Mart, k: int = 5, min_shared: int = 2) -> DataFrame:
    """Per product, its up to five most frequent partners in delivered baskets."""
    return bk.top_partners(_baskets(mart), k, min_shared).select(
        F.col("item").alias("product_id"), "position", F.col("partner").alias("partner_id"),
        F.col("shared").alias("shared_orders"))


ALSO_BOUGHT_TOP5_SQL = with_loaded("""
, b AS (SELECT DISTINCT order_id, product_id FROM lo WHERE order_status = 'delivered'),
p AS (SELECT x.product_id, y.product_id AS partner_id, COUNT(*) AS shared_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY ALL HAVING COUNT(*) >= 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id)
                     AS INTEGER) AS position FROM p)
SELECT product_id, position, partner_id, shared_orders FROM r WHERE position <= 5
""")


def frequent_itemsets(mart: Mart, min_support: int = 6) -> DataFrame:
    """All product sets in at least ``min_support`` delivered baskets."""
    return bk.frequent_itemsets(_baskets(mart), min_support)


def association_rules(mart: Mart, min_support: int = 6) -> DataFrame:
    """One-to-one product rules with support, confidence and lift."""
    return bk.association_rules(_baskets(mart), min_support)


ASSOCIATION_RULES_SQL = with_loaded("""
, b AS (SELECT DISTINCT order_id, product_id FROM lo WHERE order_status = 'delivered'),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
sup AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS antecedent, y.product_id AS consequent, COUNT(*) AS support
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY ALL HAVING COUNT(*) >= 6)
SELECT antecedent, consequent, support, support / sa.c AS confidence,
       (support / sa.c) / (sb.c / n.n) AS lift
FROM p JOIN sup sa ON sa.product_id = antecedent JOIN sup sb ON sb.product_id = consequent, n
""")


def customer_recommendations(mart: Mart, k: int = 5) -> DataFrame:
    """Up to ``k`` products per person they never bought, scored by co-occurrence."""
    baskets = _baskets(mart)
    people = mart.delivered_orders.select(F.col("order_id").alias("basket"),
                                          F.col("customer_unique_id").alias("owner"))
    owners = baskets.join(people, "basket").select("owner", "item")
    return bk.recommendations(baskets, owners, k).select(
        F.col("owner").alias("customer_unique_id"), "position", "product_id", "score")


CUSTOMER_RECOMMENDATIONS_SQL = with_loaded("""
, b AS (SELECT DISTINCT order_id, product_id FROM lo WHERE order_status = 'delivered'),
co AS (SELECT x.product_id AS q, y.product_id AS p, COUNT(*) AS c
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
own AS (SELECT DISTINCT customer_unique_id, product_id FROM lo WHERE order_status = 'delivered'),
sc AS (SELECT own.customer_unique_id, co.p AS product_id, SUM(co.c) AS score
       FROM own JOIN co ON co.q = own.product_id GROUP BY ALL),
f AS (SELECT * FROM sc WHERE score >= 1 AND NOT EXISTS (
        SELECT 1 FROM own WHERE own.customer_unique_id = sc.customer_unique_id AND own.product_id = sc.product_id)),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id)
                     AS INTEGER) AS position FROM f)
SELECT customer_unique_id, position, product_id, CAST(score AS BIGINT) AS score FROM r WHERE position <= 5
""")


# --------------------------------------------------------------------------
FORECAST_START = _dt.date(2021, 9, 1)
FORECAST_MONTHS = 36


def demand_forecast(mart: Mart, start: _dt.date = FORECAST_START, months: int = FORECAST_MONTHS) -> DataFrame:
    """Least-squares linear trend of monthly delivered units per product, one month ahead.

    With months t = 0..m-1 fixed, the fit needs only sum(units) and
    sum(t * units) per product; months without sales add nothing to either.
    """
    t = F.months_between(F.date_trunc("month", F.col("order_purchase_timestamp")),
                         F.lit(start).cast("timestamp")).cast("int")
    per_order = mart.per_order(mart.delivered_orders.select("order_id", t.alias("t")),
                               F.count(F.lit(1)).alias("_units"), by=("product_id",))
    in_window = (F.col("t") >= 0) & (F.col("t") < months)
    sums = per_order.groupBy("product_id").agg(
        F.sum(F.when(in_window, F.col("_units")).otherwise(0)).cast("double").alias("sy"),
        F.sum(F.when(in_window, F.col("t") * F.col("_units")).otherwise(0)).cast("double").alias("sty"))
    t_mean = (months - 1) / 2.0
    sxx = months * (months * months - 1) / 12.0
    slope = (F.col("sty") - F.lit(t_mean) * F.col("sy")) / F.lit(sxx)
    intercept = F.col("sy") / F.lit(float(months)) - slope * F.lit(t_mean)
    return sums.select("product_id", slope.alias("slope"), intercept.alias("intercept"),
                       (intercept + slope * F.lit(float(months))).alias("forecast_units"))


DEMAND_FORECAST_SQL = with_loaded("""
, u AS (SELECT product_id, CAST(date_diff('month', DATE '2021-09-01', date_trunc('month', order_purchase_timestamp))
                               AS INTEGER) AS t, COUNT(*) AS y
        FROM lo WHERE order_status = 'delivered' GROUP BY ALL),
prods AS (SELECT DISTINCT product_id FROM u),
grid AS (SELECT product_id, t FROM prods, range(36) r(t)),
g AS (SELECT grid.product_id, grid.t, COALESCE(u.y, 0) AS y FROM grid LEFT JOIN u USING (product_id, t)),
f AS (SELECT product_id, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM g GROUP BY 1)
SELECT product_id, slope, intercept, intercept + slope * 36 AS forecast_units FROM f
""")


# --------------------------------------------------------------------------
SEGMENT_RULES = (
    # (segment, condition on recency r, frequency f, monetary m scores 1..5)
    ("champions", "r >= 4 AND f >= 4"),
    ("loyal", "f >= 4"),
    ("big_spenders", "m >= 4 AND r >= 3"),
    ("recent", "r >= 4"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("hibernating", "r <= 2"),
)


def customer_segments(mart: Mart, as_of: _dt.date = CHURN_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores (1-5, by quintile) and a segment per person.

    Quintile cut points come from ``percentile_approx`` (one aggregate row);
    every person is then scored against them in parallel.
    """
    value = F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
    per_order = mart.per_order(
        mart.delivered_orders.select("order_id", "customer_unique_id", "order_purchase_timestamp"),
        F.sum(value).alias("_value"))
    people = (per_order.groupBy("customer_unique_id")
              .agg(F.datediff(F.lit(as_of), F.max(F.to_date("order_purchase_timestamp"))).alias("recency_days"),
                   F.count(F.lit(1)).alias("frequency"),
                   F.sum("_value").cast("decimal(20,2)").alias("monetary")))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = people.agg(*[F.percentile_approx(c, probs, 10000).alias(c)
                        for c in ("recency_days", "frequency", "monetary")]).first()
    if cuts is None or cuts["frequency"] is None:
        cuts = {"recency_days": [0] * 4, "frequency": [0] * 4, "monetary": [0] * 4}

    def score(column: str, higher_is_better: bool):
        above = sum(F.when(F.col(column) > F.lit(c), 1).otherwise(0) for c in cuts[column]) + F.lit(1)
        return (F.lit(6) - above) if not higher_is_better else above

    scored = people.select("*", score("recency_days", False).alias("r"), score("frequency", True).alias("f"),
                           score("monetary", True).alias("m"))
    segment = F.lit("others")
    for name, cond in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(cond), F.lit(name)).otherwise(segment)
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         F.col("r").cast("int").alias("r_score"), F.col("f").cast("int").alias("f_score"),
                         F.col("m").cast("int").alias("m_score"), segment.alias("segment"))


# --------------------------------------------------------------------------
def approx_monthly_buyers(mart: Mart, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying persons per purchase month and state."""
    with_lines = mart.items.select("order_id").distinct()
    orders = mart.delivered_orders.join(with_lines, "order_id", "left_semi").select(
        "order_purchase_timestamp", "customer_state", "customer_unique_id")
    ts = F.col("order_purchase_timestamp")
    return (orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate")))


def approx_transit_quantiles(mart: Mart, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile transit seconds per carrier."""
    orders = mart.delivered_orders.select("order_id")
    transit = (micros_between("ship_date", "delivery_date").cast("double") / F.lit(1e6))
    values = (mart.shipments.join(orders, "order_id")
              .select(_carrier().alias("carrier"), transit.alias("v")).where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"), q.alias("q"))
            .select("carrier", "shipments", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --------------------------------------------------------------------------
def seller_scorecard(mart: Mart) -> DataFrame:
    """Per seller: delivered revenue, orders and lines, mean review score of those
    orders and the share of them delivered after the estimate.

    Lines are reduced per (seller, order) and reviews per order before the
    joins, so a seller holding a large share of all lines is reduced map-side.
    """
    orders = mart.delivered_orders.select(
        "order_id",
        F.when(F.col("order_delivered_customer_date").isNotNull(),
               F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
        .alias("_late"))
    per_seller_order = mart.per_order(orders, F.sum("price").alias("_rev"), F.count(F.lit(1)).alias("_lines"),
                                      by=("seller_id",))
    reviews = mart.reviews.groupBy("order_id").agg(F.sum("review_score").alias("_score"),
                                                   F.count(F.lit(1)).alias("_reviews"))
    return (per_seller_order.join(reviews, "order_id", "left")
            .groupBy("seller_id")
            .agg(F.sum("_rev").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                 F.sum("_lines").alias("lines"), F.sum("_score").alias("_score"),
                 F.sum("_reviews").alias("_reviews"), F.count_if(F.col("_late")).alias("_late"),
                 F.count("_late").alias("_timed"))
            .select("seller_id", "revenue", "orders", "lines",
                    div_round("_score", "_reviews").alias("avg_review_score"),
                    pct_round("_late", "_timed").alias("late_pct")))


SELLER_SCORECARD_SQL = with_loaded(f"""
, so AS (SELECT seller_id, order_id, SUM(price) AS rev, COUNT(*) AS n FROM lo
         WHERE order_status = 'delivered' GROUP BY ALL),
rv AS (SELECT order_id, SUM(review_score) AS sc, COUNT(*) AS nr
       FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1),
od AS (SELECT order_id, CASE WHEN order_delivered_customer_date IS NOT NULL THEN
              CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) END AS late
       FROM o WHERE order_status = 'delivered')
SELECT seller_id, CAST(SUM(rev) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS orders, SUM(n) AS lines,
       {div_round_sql('SUM(sc)', 'SUM(nr)')} AS avg_review_score,
       {pct_round_sql('COUNT(*) FILTER (WHERE late)', 'COUNT(late)')} AS late_pct
FROM so JOIN od USING (order_id) LEFT JOIN rv USING (order_id)
GROUP BY 1
""")


# --------------------------------------------------------------------------
def product_assortment(mart: Mart, as_of: _dt.date = CHURN_AS_OF) -> DataFrame:
    """Every product with its delivered sales and a revenue class.

    Products that together bring the first 80% of revenue are class A, the next 15% class B, the rest C; a product's
    share counts only products with strictly more revenue, so equal revenues share a class.
    """
    day = F.to_date("order_purchase_timestamp")
    sold = (mart.per_order(mart.delivered_orders.select("order_id", day.alias("day")), F.count("*").alias("n"),
                           F.sum("price").alias("price"), by=("product_id",))
            .groupBy("product_id").agg(F.sum("n").alias("units"), F.sum("price").cast("decimal(20,2)").alias("revenue"),
                                       F.max("day").alias("last_sale")))
    least = revenue_limits(sold, {"A": 80, "B": 95}).first()
    revenue = F.col("revenue")
    grade = (F.when(F.col("units").isNull(), "unsold").when(revenue >= F.lit(least["A"]), "A")
             .when(revenue >= F.lit(least["B"]), "B").otherwise("C"))
    return (mart.product_english(untranslated_as_unknown=True).join(sold, "product_id", "left")
            .select("product_id", F.col("english").alias("category"), F.coalesce("units", F.lit(0)).alias("units"),
                    F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.datediff(F.lit(as_of), "last_sale").alias("days_since_sale"), grade.alias("revenue_class")))


def revenue_limits(sold: DataFrame, shares: dict[str, int]) -> DataFrame:
    """One row: per name the least revenue with less than that percentage of all revenue above it.

    Equal revenues are summed first.  They are then added up within bands of equal leading digits and over these few
    bands, so no task sorts all products.
    """
    cents = (F.col("revenue") * 100).cast("bigint")
    unit = F.pow(F.lit(10), F.greatest(F.length(F.abs(cents).cast("string")) - 3, F.lit(0))).cast("bigint")
    values = sold.groupBy("revenue").agg(F.sum("revenue").alias("amount")).withColumn("band", cents - cents % unit)
    bands = values.groupBy("band").agg(F.sum("amount").alias("amount"))
    higher = Window.orderBy(F.desc("band"))
    placed = bands.select("band", (F.sum("amount").over(higher) - F.col("amount")).alias("over_band"),
                          F.sum("amount").over(Window.partitionBy()).alias("total"))
    in_band = F.sum("amount").over(Window.partitionBy("band").orderBy(F.desc("revenue"))) - F.col("amount")
    # At most 900 bands per number of digits: safe to broadcast.
    above = values.withColumn("in_band", in_band).join(F.broadcast(placed), "band").withColumn(
        "above", F.col("over_band") + F.col("in_band"))
    return above.agg(*[F.min(F.when(F.col("above") * 100 < F.col("total") * share, F.col("revenue"))).alias(name)
                       for name, share in shares.items()])


PRODUCT_ASSORTMENT_SQL = with_loaded("""
, sold AS (SELECT product_id, COUNT(*) AS units, SUM(price) AS revenue, MAX(CAST(order_purchase_timestamp AS DATE)) AS last
           FROM lo WHERE order_status = 'delivered' GROUP BY 1),
ranked AS (SELECT *, SUM(revenue) OVER () AS total,
                  COALESCE(SUM(revenue) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS above
           FROM sold)
SELECT product_id, english AS category, COALESCE(units, 0) AS units, COALESCE(revenue, 0) AS revenue,
       DATE '2024-09-01' - last AS days_since_sale,
       CASE WHEN units IS NULL THEN 'unsold' WHEN above * 100 < total * 80 THEN 'A'
            WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM pe_all LEFT JOIN ranked USING (product_id)
""")
