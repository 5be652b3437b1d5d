"""Generation jobs: synthetic stand-ins shaped exactly like the shop tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import model as M
from docshift.operators import generate as G
from docshift.session import scratch_dir
from docshift.sources.catalog import read_catalog, read_table

SEED = 42
USERS = 100_000
PRODUCTS = 20_000
ORDERS = 500_000
REVIEWS = 400_000
EVENTS = 2_000_000


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def generate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.generate_users(spark, USERS, SEED, _schema(spark, tables_dir, M.USERS))


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.generate_products(spark, PRODUCTS, SEED, _schema(spark, tables_dir, M.PRODUCTS))


def _orders_and_items(spark: SparkSession, tables_dir: str, orders: int, users: int, products: int, seed: int):
    product_rows = G.generate_products(spark, products, seed)
    base = G.generate_orders_base(spark, orders, users, seed)
    items = G.generate_order_items(base, product_rows, seed, _schema(spark, tables_dir, M.LINES))
    return G.generate_orders(base, items, _schema(spark, tables_dir, M.ORDERS)), items


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders_and_items(spark, tables_dir, ORDERS, USERS, PRODUCTS, SEED)[0]


def generate_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders_and_items(spark, tables_dir, ORDERS, USERS, PRODUCTS, SEED)[1]


def generate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.generate_reviews(spark, REVIEWS, USERS, PRODUCTS, SEED, _schema(spark, tables_dir, M.REVIEWS))


def generate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.generate_events(spark, EVENTS, USERS, PRODUCTS, SEED, _schema(spark, tables_dir, M.EVENTS))


def generate_shop_dataset(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A referentially valid synthetic copy of the shop as large as the given one:
    each generated table has the row count and schema of its source table.  The
    tables are written as Parquet to the shared scratch space and counted back."""
    shop = read_catalog(spark, tables_dir, M.SHOP_TABLES)
    sizes = {name: df.count() for name, df in shop.items()}
    users, products = max(sizes[M.USERS], 1), max(sizes[M.PRODUCTS], 1)
    base = G.generate_orders_base(spark, sizes[M.ORDERS], users, seed)
    product_rows = G.generate_products(spark, products, seed, shop[M.PRODUCTS].schema)
    items = G.generate_order_items(base, product_rows, seed, shop[M.LINES].schema)
    tables = {
        M.USERS: G.generate_users(spark, users, seed, shop[M.USERS].schema),
        M.PRODUCTS: product_rows,
        M.ORDERS: G.generate_orders(base, items, shop[M.ORDERS].schema),
        M.LINES: items,
        M.REVIEWS: G.generate_reviews(spark, sizes[M.REVIEWS], users, products, seed, shop[M.REVIEWS].schema),
        M.EVENTS: G.generate_events(spark, sizes[M.EVENTS], users, products, seed, shop[M.EVENTS].schema),
    }
    target = scratch_dir(spark, "generated_shop")
    rows = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
        rows.append((name, spark.read.parquet(f"{target}/{name}.parquet").count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint").withColumn(
        "folder", F.lit(target)
    ).select("table_name", "rows")
