"""How many users go on from viewing a product to the cart and to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_funnel(products: DataFrame, events: DataFrame) -> DataFrame:
    """Per product the distinct users who viewed it (``viewers``), then put it in the cart
    (``carters``), then bought it (``buyers``), each step at or after the one before.

    A user's events of a product are reduced to a few times in every task before they
    meet, so that a product seen in a third of all events stays cheap.
    """
    pair = ["user_id", "product_id"]
    steps = events.where("user_id is not null and product_id is not null").where(F.col("event_type").isin("page_view", "add_to_cart", "purchase"))
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("timestamp"))
    users = steps.groupBy(*pair).agg(
        F.min(at("page_view")).alias("viewed"), F.max(at("add_to_cart")).alias("last_cart"), F.max(at("purchase")).alias("last_bought")
    )
    users = users.where("viewed is not null")
    # Whether a purchase follows depends on the first cart after the first view.
    carts = steps.where("event_type = 'add_to_cart'").select(*pair, "timestamp").join(users.where("last_bought >= viewed and last_cart >= viewed"), pair)
    carts = carts.where("timestamp >= viewed").groupBy(*pair).agg((F.min("timestamp") <= F.min("last_bought")).alias("bought"))
    counted = users.join(carts, pair, "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("last_cart") >= F.col("viewed")).alias("carters"), F.count_if(F.col("bought")).alias("buyers")
    )
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return products.select(F.col("id").alias("product_id")).join(counted, "product_id", "left").select("product_id", *map(known, ("viewers", "carters", "buyers")))
