"""Erased customers stay erased: in every stored version, when asked twice, and after a later delivery."""

from bazaar.plans import warehouse
from bazaar.plans.conform import Mart
from bazaar.plans.erasure import erase_customers
from bazaar.settings import new_work_dir
from bazaar.sources.raw import RawTables
from bazaar.sources.store import TableStore
from tests.builder import T, customer, order, write_source


def review(rid, oid, text):
    return dict(review_id=rid, order_id=oid, review_score=3, review_comment_message=text,
                review_creation_date=T(2024, 1, 1), review_answer_timestamp=T(2024, 1, 2))


def test_erased_values_go_and_do_not_come_back(spark):
    # Made-up people and comments.
    people = [customer("c1", "ann"), customer("c2", "ann", city="elsewhere"), customer("c3", "bob")]
    orders = [order("o1", "c1"), order("o3", "c3")]
    reviews = [review("r1", "o1", "ring at Ann's"), review("r2", "o1", None), review("r3", "o3", "fine")]
    store = TableStore(spark, new_work_dir(spark, "erasure"))
    first = write_source(spark, {"customers": people, "shop_orders": orders, "order_reviews": reviews})
    warehouse.load_delivery(Mart(RawTables(spark, first)), store, "1")
    keys = {r.customer_id: r.customer_key for r in store.read("dim_customer").collect()}
    requests = spark.createDataFrame([("ann",), ("nobody",)], "customer_unique_id string")

    def erase():
        return {tuple(r) for r in erase_customers(store, requests).collect()}

    assert erase() == {("dim_customer", 3, 2, 0), ("fact_reviews", 3, 1, 0)}
    assert erase() == {("dim_customer", 3, 0, 0), ("fact_reviews", 3, 0, 0)}
    second = write_source(spark, {"customers": people, "shop_orders": [*orders, order("o2", "c2")],
                                  "order_reviews": [*reviews, review("r4", "o2", "Ann again")]})
    warehouse.load_delivery(Mart(RawTables(spark, second)), store, "2")
    stored = {r.customer_id: r for r in store.read("dim_customer").collect()}
    assert {name: r.customer_key for name, r in stored.items()} == keys
    assert [stored[c].customer_unique_id for c in ("c1", "c2", "c3")] == ["erased", "erased", "bob"]
    assert [stored[c].customer_city for c in ("c1", "c2", "c3")] == ["erased", "erased", "city"]
    assert {r.review_id: r.review_comment for r in store.read("fact_reviews").collect()} == {
        "r1": None, "r2": None, "r3": "fine", "r4": None}
