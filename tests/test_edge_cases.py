"""Query rules on small made-up tables, one rule per test."""

import datetime as dt

from bazaar import jobs
from bazaar.plans import analytics
from bazaar.plans.conform import Mart
from bazaar.sources.raw import RawTables
from tests.builder import D, T, customer, line, order, product, write_source

SELLER = [dict(seller_id="s1", seller_zip_code_prefix="01001", seller_city="c", seller_state="ST")]


def mart(spark, tables):
    return Mart(RawTables(spark, write_source(spark, tables)))


def test_churn_boundary_is_strictly_more_than_90_days(spark):
    as_of = D(2024, 9, 1)
    tables = dict(
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        shop_orders=[order("o1", "c1", bought=T.combine(as_of - dt.timedelta(days=90), T.min.time())),
                     order("o2", "c2", bought=T.combine(as_of - dt.timedelta(days=91), T.min.time()))])
    rows = {r.churn_status: r.customer_count for r in analytics.customer_churn(mart(spark, tables), as_of).collect()}
    assert rows == {"Active": 1, "Churned": 1}


def test_cost_rank_ties_on_rounded_means(spark):
    whs = [dict(warehouse_id=i, warehouse_name=f"W{i}", warehouse_location="L", capacity=1) for i in (1, 2, 3)]
    costs = {1: 10.001, 2: 10.004, 3: 11}
    tables = dict(customers=[customer("c1")], shop_orders=[order("o1", "c1")], warehouses=whs,
                  shipments=[dict(shipment_id=i, order_id="o1", warehouse_id=i, carrier="x",
                                  ship_date=T(2024, 1, 2), shipping_cost=round(c, 2)) for i, c in costs.items()])
    ranks = {r.warehouse_id: r.cost_rank for r in analytics.warehouse_cost_rank(mart(spark, tables)).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_on_time_means_no_later_than_midnight_of_the_estimate(spark):
    est = T(2024, 1, 11)
    tables = dict(
        customers=[customer("c1")], shop_orders=[order("o1", "c1", estimate=est)],
        warehouses=[dict(warehouse_id=1, warehouse_name="W", warehouse_location="L", capacity=1)],
        shipments=[dict(shipment_id=1, order_id="o1", warehouse_id=1, carrier="x", ship_date=T(2024, 1, 2),
                        delivery_date=T(2024, 1, 11, 0, 0), shipping_cost=1),
                   dict(shipment_id=2, order_id="o1", warehouse_id=1, carrier="x", ship_date=T(2024, 1, 2),
                        delivery_date=T(2024, 1, 11, 10, 0), shipping_cost=1),
                   dict(shipment_id=3, order_id="o1", warehouse_id=1, carrier="x", ship_date=T(2024, 1, 2),
                        delivery_date=None, shipping_cost=1)])
    # The estimate day must be a purchase day for the order to count.
    tables["shop_orders"].append(order("o2", "c1", status="canceled", bought=T(2024, 1, 11)))
    row = analytics.warehouse_efficiency(mart(spark, tables)).first()
    assert float(row.on_time_delivery_pct) == 33.33


def test_top_tenth_sizes(spark):
    for n, kept in ((23, 3), (3, 1)):
        tables = dict(customers=[customer(f"c{i:02d}") for i in range(n)], products=[product("p1")],
                      sellers=SELLER, shop_orders=[order(f"o{i:02d}", f"c{i:02d}") for i in range(n)],
                      order_items=[line(f"o{i:02d}", 1, "p1", 10 + i) for i in range(n)])
        rows = analytics.top_spenders(mart(spark, tables)).collect()
        assert len(rows) == kept
        assert rows and max(r.customer_id for r in rows) == f"c{n - 1:02d}"


def test_rolling_average_over_selling_days(spark):
    tables = dict(customers=[customer("c1")], products=[product("p1")], sellers=SELLER,
                  category_translation=[dict(product_category_name="cat", product_category_name_english="Cat")],
                  shop_orders=[order("o1", "c1", bought=T(2024, 1, 1)), order("o2", "c1", bought=T(2024, 2, 1))],
                  order_items=[line("o1", 1, "p1", 1), line("o2", 1, "p1", 3)])
    rows = sorted(analytics.rolling_product_sales(mart(spark, tables)).collect(), key=lambda r: r.full_date)
    assert [float(r.rolling_7day_avg_revenue) for r in rows] == [1.0, 2.0]


def test_transit_time_weighs_lines(spark):
    wh = [dict(warehouse_id=1, warehouse_name="W", warehouse_location="L", capacity=1)]
    tables = dict(customers=[customer("c1")], products=[product("p1"), product("p2")], sellers=SELLER, warehouses=wh,
                  category_translation=[dict(product_category_name="cat", product_category_name_english="Cat")],
                  shop_orders=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
                  order_items=[line("o1", 1, "p1", 1), line("o1", 2, "p1", 1), line("o2", 1, "p1", 1),
                               line("o3", 1, "p2", 1)],
                  shipments=[dict(shipment_id=1, order_id="o1", warehouse_id=1, carrier="x",
                                  ship_date=T(2024, 1, 2), delivery_date=T(2024, 1, 3)),
                             dict(shipment_id=2, order_id="o2", warehouse_id=1, carrier="x",
                                  ship_date=T(2024, 1, 2), delivery_date=T(2024, 1, 6)),
                             dict(shipment_id=3, order_id="o3", warehouse_id=1, carrier="x",
                                  ship_date=T(2024, 1, 2), delivery_date=None)])
    rows = {r.product_id: r.avg_shipping_time for r in analytics.product_shipping_time(mart(spark, tables)).collect()}
    assert rows == {"p1": 172800.0, "p2": None}


def test_category_threshold_is_the_mean_item_price(spark):
    tables = dict(customers=[customer("c1")], products=[product("p1")], sellers=SELLER,
                  category_translation=[dict(product_category_name="cat", product_category_name_english="Cat")],
                  shop_orders=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
                  order_items=[line("o1", 1, "p1", 10), line("o1", 2, "p1", 10), line("o2", 1, "p1", 20),
                               line("o3", 1, "p1", 12)])
    rows = analytics.orders_above_category_avg(mart(spark, tables)).collect()
    assert sorted(r.order_id for r in rows) == ["o1", "o2"]
    assert {float(r.avg_category_order_value) for r in rows} == {13.0}


def test_pairs_need_six_orders_and_repeats_do_not_count(spark):
    orders, items = [], []
    for i in range(6):
        orders.append(order(f"a{i}", "c1"))
        items += [line(f"a{i}", 1, "p1", 1), line(f"a{i}", 2, "p2", 1), line(f"a{i}", 3, "p2", 1)]
    for i in range(5):
        orders.append(order(f"b{i}", "c1"))
        items += [line(f"b{i}", 1, "p3", 1), line(f"b{i}", 2, "p4", 1)]
    tables = dict(customers=[customer("c1")], products=[product(p) for p in ("p1", "p2", "p3", "p4")],
                  sellers=SELLER, shop_orders=orders, order_items=items)
    rows = [tuple(r) for r in analytics.basket_pairs(mart(spark, tables)).collect()]
    assert rows == [("p1", "p2", 6, 1)]


def test_address_change_keeps_old_sales_but_leaves_current_views(spark):
    tables = dict(customers=[customer("c1", state="AA")], products=[product("p1")], sellers=SELLER,
                  shop_orders=[order("o1", "c1")], order_items=[line("o1", 1, "p1", 5)],
                  customer_updates=[dict(customer_id="c1", customer_unique_id="c1", customer_city="city",
                                         customer_state="BB", seq=1, effective_date=D(2024, 3, 1))])
    folder = write_source(spark, tables)
    sales = jobs.monthly_sales_by_region(spark, folder).collect()
    assert [(r.customer_state, float(r.total_sales)) for r in sales] == [("AA", 5.0)]
    current = jobs.current_customers(spark, folder).collect()
    assert [r.customer_state for r in current] == ["BB"]


def test_orders_of_unknown_customers_and_calendar_misses(spark):
    tables = dict(customers=[customer("c1")],
                  shop_orders=[order("o1", "c1", bought=T(2024, 1, 1), estimate=T(2024, 1, 20)),
                               order("o2", "zz", bought=T(2024, 1, 20))])
    rows = {r.order_id: r for r in jobs.fact_orders(spark, write_source(spark, tables)).collect()}
    assert set(rows) == {"o1"}
    # 2024-01-20 is a purchase day, but only of the dropped order: still in the calendar.
    assert rows["o1"].order_estimated_delivery_date == D(2024, 1, 20)
    assert rows["o1"].order_delivered_date is None
