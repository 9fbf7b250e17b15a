"""Warehouse stock: carried over months, and netted when one shipment leaves as another arrives."""

import datetime as dt

from bazaar import jobs
from tests.builder import T, customer, order, write_source


def test_stock_is_carried_over_months_and_netted_per_moment(spark):
    waits = {"a": (T(2024, 1, 30), T(2024, 4, 1)), "b": (T(2024, 2, 5), T(2024, 2, 6)), "c": (T(2024, 2, 6), T(2024, 2, 7)),
             "never": (T(2024, 5, 2), T(2024, 5, 1)), "unapproved": (None, T(2024, 5, 1))}
    orders = [order(name, "p") | {"order_approved_at": start} for name, (start, _) in waits.items()]
    shipments = [dict(shipment_id=i, order_id=name, warehouse_id=1, carrier="x", ship_date=end)
                 for i, (name, (_, end)) in enumerate(waits.items())]
    source = write_source(spark, {
        "shop_orders": orders, "shipments": shipments, "customers": [customer("p")],
        "warehouses": [dict(warehouse_id=1, warehouse_name="n", warehouse_location="l", capacity=4)]})
    rows = sorted(tuple(r) for r in jobs.warehouse_utilization(spark, source).collect())
    assert rows == [(1, dt.date(2024, 1, 1), 1, 25.0), (1, dt.date(2024, 2, 1), 2, 50.0), (1, dt.date(2024, 3, 1), 1, 25.0)]
