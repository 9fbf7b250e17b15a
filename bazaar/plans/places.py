"""One spelling per city, across customers, sellers and map points."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bazaar.operators.quality import union_all
from bazaar.plans.conform import Mart, unique_rows
from bazaar.sources.store import TableStore

# City and state column of each table that names cities.
PLACES = {
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "geolocation": ("geolocation_city", "geolocation_state"),
}


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))


def city_names(tables: dict[str, DataFrame]) -> DataFrame:
    """(city, state, standard_city, row_count) per spelling in use.

    Spellings of a state that differ only in case, accents, spaces or an appended '/ st' are one city.  It is called by
    its most frequent clean form, the smallest one if several are.  Rows are counted per
    spelling before anything else, so accents are removed once per spelling.
    """
    rows = union_all(df.select(F.col(PLACES[name][0]).alias("city"), F.col(PLACES[name][1]).alias("state"))
                     for name, df in tables.items())
    clean = F.trim(F.regexp_replace(F.lower(F.substring_index("city", "/", 1)), " +", " "))
    spellings = (rows.where("city is not null").groupBy("city", "state").agg(F.count("*").alias("row_count"))
                 .withColumn("clean", clean).withColumn("match", without_accents("clean")))
    # Both groups hold the spellings of one city, not its rows.
    total = F.sum("row_count").over(Window.partitionBy("state", "match", "clean"))
    best = F.min(F.struct(-F.col("total"), F.col("clean"))).over(Window.partitionBy("state", "match"))
    return (spellings.withColumn("total", total).withColumn("standard_city", best["clean"])
            .select("city", "state", "standard_city", "row_count"))


def standardize_cities(mart: Mart, store: TableStore) -> DataFrame:
    """Publish the city names, and customers, sellers and map points with ``standard_city`` beside the given spelling."""
    tables = {name: unique_rows(mart.raw[name], name) for name in ("customers", "sellers")}
    tables["geolocation"] = mart.raw["geolocation"].distinct()
    store.publish({"city_names": city_names(tables)})
    # Read back from storage, the names are shuffled for the joins, which lets Spark split the rows of a large city.
    names = store.read("city_names")

    def named(name: str, df: DataFrame) -> DataFrame:
        city, state = PLACES[name]
        same = (df[city] == names["city"]) & df[state].eqNullSafe(names["state"])
        return df.join(names, same, "left").select(*[df[column] for column in df.columns], "standard_city")

    store.publish({name: named(name, df) for name, df in tables.items()})
    return names


STANDARDIZE_CITIES_SQL = """
WITH r AS (
  SELECT customer_city AS city, customer_state AS state FROM (SELECT DISTINCT * FROM customers)
  UNION ALL SELECT seller_city, seller_state FROM (SELECT DISTINCT * FROM sellers)
  UNION ALL SELECT geolocation_city, geolocation_state FROM (SELECT DISTINCT * FROM geolocation)),
n AS (SELECT city, state, COUNT(*) AS row_count,
             trim(regexp_replace(lower(split_part(city, '/', 1)), ' +', ' ', 'g')) AS clean
      FROM r WHERE city IS NOT NULL GROUP BY 1, 2),
f AS (SELECT state, strip_accents(clean) AS form, clean, SUM(row_count) AS total FROM n GROUP BY ALL),
b AS (SELECT state, form, clean AS standard_city FROM f
      QUALIFY row_number() OVER (PARTITION BY state, form ORDER BY total DESC, clean) = 1)
SELECT city, n.state, standard_city, row_count
FROM n JOIN b ON n.state IS NOT DISTINCT FROM b.state AND strip_accents(n.clean) = b.form
"""
