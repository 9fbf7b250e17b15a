"""Validation rules on made-up rows that break them, and on the odd tables."""

from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.operators import quality as q
from bazaar.operators.cleanse import clean_products, exact_median
from tests.oracle import data_dir


def test_negative_rule_lets_null_and_zero_pass(spark):
    df = spark.createDataFrame([("-0.01",), ("0",), (None,)], "price string") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    assert q.negative_count(df, "t", "price").first().violations == 1


def test_key_rule_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    row = q.key_violations(df, "t", "k").first()
    assert (row.repeated_values, row.null_rows) == (1, 2)
    dups = {r.key_value: r.occurrences for r in q.duplicate_keys(df, "t", "k").collect()}
    assert dups == {"1": 2, None: 2}


def test_orphans_skip_null_references(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "p string")
    parent = spark.createDataFrame([("a",)], "p string")
    rows = q.orphan_keys(child, "c", "p", parent, "p").collect()
    assert [(r.key_value, r.child_rows) for r in rows] == [("x", 2)]


def test_median_imputation(spark):
    def run(values):
        df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)],
                                   "product_id string, product_weight_g int") \
            .withColumn("product_category_name", F.lit(None).cast("string"))
        return sorted(r.product_weight_g for r in clean_products(df).collect() if r.product_weight_g is not None)
    assert run([2, 3, None]) == [2, 2, 3]      # median 2.5 rounds half to even
    assert run([3, 4, None]) == [3, 4, 4]      # median 3.5 rounds to 4
    assert run([None, None]) == []
    m = exact_median(spark.createDataFrame([(1,), (2,), (3,), (10,)], "product_weight_g int"),
                     "product_weight_g").first()
    assert (m.median_weight, m.imputed_weight) == (2.5, 2)


def test_validation_finds_every_kind_of_defect(spark):
    rules = {(r.table_name, r.rule) for r in jobs.validate_and_quarantine(spark, data_dir("odd")).collect()}
    for expected in [("order_items", "negative"), ("order_items", "orphan"), ("shop_orders", "repeat"),
                     ("shipments", "orphan"), ("shop_orders", "orphan")]:
        assert expected in rules
