"""Lookups by any foreign key find all rows and open a small share of the files."""

from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.plans import warehouse
from bazaar.plans.warehouse import LOOKUP_KEYS
from tests.oracle import data_dir


def test_every_foreign_key_of_the_facts(spark):
    source = data_dir("sf0.01")
    found = {(r.table_name, r.key_column): r for r in jobs.fact_key_lookups(spark, source).collect()}
    assert len(found) == 13
    for name, keys in LOOKUP_KEYS.items():
        fact = getattr(jobs, name)(spark, source).select(*keys).cache()
        smallest = fact.agg(*[F.min(key).alias(key) for key in keys]).first()
        for key in keys:
            row = found[name, key]
            assert row.rows_found == fact.where(F.col(key) == F.lit(smallest[key])).count() > 0
            assert row.stored_files >= 8 and 1 <= row.touched_files <= row.stored_files / 2, row


def test_loaded_orders_are_derived_once(spark, monkeypatch):
    read, write = {}, warehouse.write_by_keys

    def watched(df, path, keys):
        read[path.rsplit("/", 1)[-1]] = " ".join(df.inputFiles())
        return write(df, path, keys)

    monkeypatch.setattr(warehouse, "write_by_keys", watched)
    jobs.fact_key_lookups(spark, data_dir("sf0.001"))
    assert set(read) == set(LOOKUP_KEYS)
    assert [name for name, files in read.items() if "customers.parquet" in files] == ["fact_orders"]
