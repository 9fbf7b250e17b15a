"""How likely an order is to arrive after its promised date, judged on the day it is bought."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.plans.conform import DELIVERED, Mart, zip_points
from bazaar.plans.dashboard import micros_between
from bazaar.plans.operations import great_circle_km
from bazaar.settings import ensure_checkpoint_dir
from bazaar.sources.store import TableStore

LEARN_BEFORE = _dt.datetime(2024, 3, 1)
DAY = 86_400_000_000.0  # microseconds
FEATURES = ("promised_days", "log_promised_days", "lines", "shops", "kilograms", "freight", "distance", "no_distance",
            "weekend", "evening")


def purchase_features(mart: Mart, orders: DataFrame) -> DataFrame:
    """What is known of each order when it is bought: promised days, its lines, and how far the goods travel.

    Orders without lines or with unknown places get zeros and are marked by ``no_distance``.
    """
    points = zip_points(mart)
    shops = mart.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("shop"))
    weights = mart.products.select("product_id", "product_weight_g")
    parcels = (mart.items.groupBy("order_id", "seller_id", "product_id")
               .agg(F.count("*").alias("n"), F.sum("freight_value").alias("freight"))
               .join(weights, "product_id").groupBy("order_id", "seller_id")
               .agg(F.sum("n").alias("n"), F.sum("freight").alias("freight"),
                    F.sum(F.col("n") * F.col("product_weight_g")).alias("grams"))
               .join(shops, "seller_id").join(points.toDF("shop", "lat_a", "lng_a"), "shop", "left"))
    homes = mart.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("home"))
    placed = (orders.select("order_id", "customer_id").join(homes, "customer_id")
              .join(points.toDF("home", "lat_b", "lng_b"), "home", "left").select("order_id", "lat_b", "lng_b"))
    distance = great_circle_km(*map(F.col, ("lat_a", "lng_a", "lat_b", "lng_b")))
    contents = placed.join(parcels, "order_id").groupBy("order_id").agg(
        F.sum("n").alias("lines"), F.count("*").alias("shops"), F.sum("grams").alias("grams"),
        F.sum("freight").alias("freight"), F.max(distance).alias("km"))
    days = F.greatest(micros_between("order_purchase_timestamp", "order_estimated_delivery_date") / DAY, F.lit(0.0))

    def number(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    bought = F.col("order_purchase_timestamp")
    return orders.join(contents, "order_id", "left").withColumns({
        "promised_days": days, "log_promised_days": F.log1p(days), "lines": number(F.col("lines")),
        "shops": number(F.col("shops")), "kilograms": number(F.col("grams") / 1000), "freight": number(F.col("freight")),
        "distance": number(F.col("km") / 1000), "no_distance": F.col("km").isNull().cast("double"),
        "weekend": (F.weekday(bought) >= 5).cast("double"), "evening": (F.hour(bought) >= 18).cast("double")})


def fit_late_model(known: DataFrame) -> PipelineModel:
    """Logistic regression of the column ``late`` (0 or 1) on the purchase features, over all rows."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="late", regParam=1e-4)]).fit(known)


def late_delivery_risk(mart: Mart, model_root: str, learn_before: _dt.datetime = LEARN_BEFORE) -> DataFrame:
    """(order_id, late_probability) of every order bought since ``learn_before``, learned from those delivered until then.

    The fitted model is stored below ``model_root`` in a new folder.  If earlier orders were all late or all punctual, or
    there are none, nothing can be told apart: every order gets their smoothed share of late ones.
    """
    arrived, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    recent = F.col("order_purchase_timestamp") >= F.lit(learn_before)
    # Only orders whose outcome was known by then can teach anything.
    taught = (F.col("order_status") == DELIVERED) & (arrived < F.lit(learn_before))
    orders = mart.orders.where(recent | taught).withColumns({
        "recent": F.coalesce(recent, F.lit(False)), "late": F.when(taught, (arrived > promised).cast("double")),
        "taught": F.coalesce(taught, F.lit(False))})
    # Stored, since counting, fitting and scoring all read them: lines and places are joined to the orders once.
    ensure_checkpoint_dir(mart.spark)
    features = purchase_features(mart, orders).select("order_id", "recent", "taught", "late", *FEATURES).checkpoint()
    known, scored = features.where("taught"), features.where("recent")
    seen = known.agg(F.count("*").alias("orders"), F.coalesce(F.sum("late"), F.lit(0.0)).alias("late")).first()
    if seen["late"] in (0, seen["orders"]):
        share = (seen["late"] + 1) / (seen["orders"] + 2)
        return scored.select("order_id", F.lit(share).alias("late_probability"))
    path = f"{model_root}/model-{TableStore.new_version()}"
    fit_late_model(known).save(path)
    return rate(scored, path)


def rate(features: DataFrame, model_path: str) -> DataFrame:
    """(order_id, late_probability) of orders with their purchase features, by a stored model."""
    rated = PipelineModel.load(model_path).transform(features)
    return rated.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def score_orders(mart: Mart, orders: DataFrame, model_path: str) -> DataFrame:
    """(order_id, late_probability) by a stored model."""
    return rate(purchase_features(mart, orders), model_path)
