"""Every job with reference SQL returns exactly the SQL's rows, on the regular tables
and on the copy full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from docshift.plans import advice, customers, documents, marketplace, profiling, shop, workload
from tests.conftest import assert_same_rows, duckdb_views

CASES = {
    "workload_cost": (workload.workload_cost, workload.WORKLOAD_COST_SQL),
    "merge_duplicate_accounts": (customers.merge_duplicate_accounts, customers.MERGE_DUPLICATE_ACCOUNTS_SQL),
    "load_valid_customers": (customers.load_valid_customers, customers.LOAD_VALID_CUSTOMERS_SQL),
    "snapshot_staleness": (customers.snapshot_staleness, customers.SNAPSHOT_STALENESS_SQL),
    "page_customer_documents": (customers.page_customer_documents, customers.PAGE_CUSTOMER_DOCUMENTS_SQL),
    "merge_marketplace_shop": (marketplace.merge_marketplace_shop, marketplace.MERGE_MARKETPLACE_SHOP_SQL),
    "product_funnel": (shop.product_funnel, shop.PRODUCT_FUNNEL_SQL),
    "table_access": (workload.table_access, workload.TABLE_ACCESS_SQL),
    "join_pairs": (workload.join_pairs, workload.JOIN_PAIRS_SQL),
    "join_ratio": (workload.join_ratio, workload.JOIN_RATIO_SQL),
    "read_write_mix": (workload.read_write_mix, workload.READ_WRITE_MIX_SQL),
    "hot_queries": (workload.hot_queries, workload.HOT_QUERIES_SQL),
    "recommend_store_model": (advice.recommend_store_model, advice.RECOMMEND_STORE_MODEL_SQL),
    "daily_store_recommendation": (advice.daily_store_recommendation, advice.DAILY_STORE_RECOMMENDATION_SQL),
    "estimate_io": (advice.estimate_io, advice.ESTIMATE_IO_SQL),
    "lookup_by_key": (shop.lookup_by_key, shop.LOOKUP_BY_KEY_SQL),
    "lookup_user_by_email": (shop.lookup_user_by_email, shop.LOOKUP_USER_BY_EMAIL_SQL),
    "children_of": (shop.children_of, shop.CHILDREN_OF_SQL),
    "filter_by_attributes": (shop.filter_by_attributes, shop.FILTER_BY_ATTRIBUTES_SQL),
    "products_in_price_range": (shop.products_in_price_range, shop.PRODUCTS_IN_PRICE_RANGE_SQL),
    "orders_with_items": (shop.orders_with_items, shop.ORDERS_WITH_ITEMS_SQL),
    "items_with_products": (shop.items_with_products, shop.ITEMS_WITH_PRODUCTS_SQL),
    "reviews_with_author": (shop.reviews_with_author, shop.REVIEWS_WITH_AUTHOR_SQL),
    "user_full_profile": (shop.user_full_profile, shop.USER_FULL_PROFILE_SQL),
    "avg_rating_by_product": (shop.avg_rating_by_product, shop.AVG_RATING_BY_PRODUCT_SQL),
    "order_count_by_user": (shop.order_count_by_user, shop.ORDER_COUNT_BY_USER_SQL),
    "sales_by_product": (shop.sales_by_product, shop.SALES_BY_PRODUCT_SQL),
    "recent_events": (shop.recent_events, shop.RECENT_EVENTS_SQL),
    "top_rated_products": (shop.top_rated_products, shop.TOP_RATED_PRODUCTS_SQL),
    "find_embedded_order": (shop.find_embedded_order, shop.FIND_EMBEDDED_ORDER_SQL),
    "buyers_of_product": (shop.buyers_of_product, shop.BUYERS_OF_PRODUCT_SQL),
    "customer_order_summary": (documents.customer_order_summary, documents.CUSTOMER_ORDER_SUMMARY_SQL),
    "flatten_order_items": (documents.flatten_order_items, documents.FLATTEN_ORDER_ITEMS_SQL),
    "split_overflow": (documents.split_overflow, documents.SPLIT_OVERFLOW_SQL),
    "expire_events": (documents.expire_events, documents.EXPIRE_EVENTS_SQL),
    "check_unique_keys": (documents.check_unique_keys, documents.CHECK_UNIQUE_KEYS_SQL),
    "reconcile_counts": (documents.reconcile_counts, documents.RECONCILE_COUNTS_SQL),
    "measure_fanout": (profiling.measure_fanout, profiling.MEASURE_FANOUT_SQL),
    "check_relationships": (profiling.check_relationships, profiling.CHECK_RELATIONSHIPS_SQL),
    "detect_primary_keys": (profiling.detect_primary_keys, profiling.DETECT_PRIMARY_KEYS_SQL),
    "assign_surrogate_keys": (marketplace.assign_surrogate_keys, marketplace.ASSIGN_SURROGATE_KEYS_SQL),
    "price_order_items": (marketplace.price_order_items, marketplace.PRICE_ORDER_ITEMS_SQL),
    "backfill_order_totals": (marketplace.backfill_order_totals, marketplace.BACKFILL_ORDER_TOTALS_SQL),
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duckdb_views(sf001)), "odd": (odd, duckdb_views(odd))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, cons, folder, name):
    job, sql = CASES[name]
    path, con = cons[folder]
    assert_same_rows(job(spark, path), con, sql)
