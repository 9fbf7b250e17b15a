"""Risk of late delivery: ranks later orders well, and has a defined answer where nothing can be learned."""

import datetime as dt

from bazaar import jobs
from bazaar.plans import late_risk
from bazaar.plans.conform import Mart
from bazaar.sources.raw import RawTables
from tests.builder import T, customer, order, write_source
from tests.oracle import data_dir


def test_later_orders_are_ranked_and_calibrated(spark):
    source = data_dir("sf0.01")
    risk = {r.order_id: r.late_probability for r in jobs.late_delivery_risk(spark, source).collect()}
    orders = RawTables(spark, source)["shop_orders"].distinct().where("order_purchase_timestamp >= '2024-03-01'").collect()
    known = [o for o in orders if o.order_id in risk and o.order_status == "delivered" and o.order_delivered_customer_date]
    rated = sorted((risk[o.order_id], o.order_delivered_customer_date > o.order_estimated_delivery_date) for o in known)
    late = [place for place, (_, was_late) in enumerate(rated) if was_late]
    punctual = len(rated) - len(late)
    won = sum(late) - len(late) * (len(late) - 1) / 2
    assert won / (len(late) * punctual) > 0.8
    assert abs(sum(p for p, _ in rated) / len(rated) - len(late) / len(rated)) < 0.05


def test_orders_without_lines_or_places_are_scored(spark):
    day = dt.timedelta(days=1)
    past = [order(f"p{i}", "c", bought=T(2024, 1, 1), delivered=T(2024, 1, 15), estimate=T(2024, 1, 5 + i)) for i in range(20)]
    new = [order("soon", "c", "created", T(2024, 4, 1), estimate=T(2024, 4, 1) + 3 * day),
           order("far", "c", "created", T(2024, 4, 1), estimate=T(2024, 4, 1) + 24 * day),
           order("stranger", "nobody", "created", T(2024, 4, 1))]
    source = write_source(spark, {"shop_orders": past + new, "customers": [customer("c")]})
    risk = dict(jobs.late_delivery_risk(spark, source).collect())
    assert set(risk) == {"soon", "far"} and risk["soon"] > 0.9 > 0.1 > risk["far"]


def test_one_outcome_gives_its_smoothed_share(spark, tmp_path):
    rows = [order("old", "c", bought=T(2024, 1, 1), delivered=T(2024, 1, 3)), order("new", "c", "created", T(2024, 5, 1))]
    source = write_source(spark, {"shop_orders": rows, "customers": [customer("c")]})
    risk = late_risk.late_delivery_risk(Mart(RawTables(spark, source)), str(tmp_path)).collect()
    assert [tuple(r) for r in risk] == [("new", 1 / 3)]


def test_lines_and_places_are_joined_to_the_orders_once(spark, tmp_path, monkeypatch):
    joined, features = [], late_risk.purchase_features
    monkeypatch.setattr(late_risk, "purchase_features", lambda mart, orders: joined.append(orders) or features(mart, orders))
    past = [order(f"p{i}", "c", bought=T(2024, 1, 1), delivered=T(2024, 1, 15), estimate=T(2024, 1, 5 + i)) for i in range(20)]
    # Delivered after the day up to which outcomes are known: scored if bought since, and never learned from.
    across = order("across", "c", bought=T(2024, 2, 20), delivered=T(2024, 3, 9), estimate=T(2024, 3, 1))
    source = write_source(spark, {"shop_orders": [*past, across, order("new", "c", "created", T(2024, 4, 1))],
                                  "customers": [customer("c")]})
    risk = late_risk.late_delivery_risk(Mart(RawTables(spark, source)), str(tmp_path)).collect()
    assert [row.order_id for row in risk] == ["new"] and len(joined) == 1
    assert {row.order_id for row in joined[0].collect()} == {f"p{i}" for i in range(20)} | {"new"}
