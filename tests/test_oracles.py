"""Every query with a SQL statement gives the same rows as DuckDB on the same tables.

Surrogate-key columns are assigned freely and are checked in test_keys; they
are left out of the comparison.
"""

import importlib

import pytest

from bazaar import jobs
from tests.oracle import assert_same, data_dir

MODULES = ["bazaar.plans.analytics", "bazaar.plans.profiling", "bazaar.plans.dimensions",
           "bazaar.plans.facts", "bazaar.plans.dashboard", "bazaar.plans.insights", "bazaar.plans.operations",
           "bazaar.plans.warehouse", "bazaar.plans.reports", "bazaar.plans.slices", "bazaar.plans.places", "bazaar.streaming.order_ingest", "bazaar.streaming.monthly_sales"]


def _cases():
    for module in MODULES:
        mod = importlib.import_module(module)
        for attr in sorted(vars(mod)):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and hasattr(jobs, name):
                yield module, name


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, module, name, scale):
    source = data_dir(scale)
    sql = getattr(importlib.import_module(module), name.upper() + "_SQL")
    df = getattr(jobs, name)(spark, source)
    keys = [c for c in df.columns if c.endswith("_key")]
    assert_same(df.drop(*keys), sql, source)


def test_every_fact_and_dimension_has_sql():
    names = {n for _, n in CASES}
    for name in ["dim_customer", "dim_product", "dim_seller", "dim_date", "dim_date_dense", "dim_geolocation",
                 "dim_category", "dim_warehouse", "fact_orders", "fact_order_items", "fact_payments",
                 "fact_reviews", "fact_shipments"]:
        assert name in names
