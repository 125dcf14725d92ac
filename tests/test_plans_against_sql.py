import pytest

from orderloom.plans import queries, sql
from tests.support import assert_matches_sql, rows, fetch_sql_rows

SQL_BY_QUERY = {
    queries.stg_category_translation: sql.STG_CATEGORY_TRANSLATION_SQL,
    queries.stg_products: sql.STG_PRODUCTS_SQL,
    queries.stg_geolocation: sql.STG_GEOLOCATION_SQL,
    queries.stg_order_reviews: sql.STG_ORDER_REVIEWS_SQL,
    queries.int_order_payments_summary: sql.PAYMENTS_SUMMARY_SQL,
    queries.int_order_items_enriched: sql.ITEMS_ENRICHED_SQL,
    queries.dim_customer: sql.DIM_CUSTOMER_SQL,
    queries.dim_seller: sql.DIM_SELLER_SQL,
    queries.dim_product: sql.DIM_PRODUCT_SQL,
    queries.dim_geography: sql.DIM_GEOGRAPHY_SQL,
    queries.dim_date: sql.DIM_DATE_SQL,
    queries.fact_orders: sql.FACT_ORDERS_SQL,
    queries.delivered_order_rollup: sql.DELIVERED_ORDER_ROLLUP_SQL,
    queries.worst_review: sql.WORST_REVIEW_SQL,
    queries.ml_delivery_delay_features: sql.DELAY_FEATURES_SQL,
    queries.ml_review_features: sql.REVIEW_FEATURES_SQL,
    queries.ml_weekly_demand_features: sql.WEEKLY_DEMAND_SQL,
    queries.top_categories_by_revenue: sql.TOP_CATEGORIES_SQL,
    queries.top_categories_in_year: sql.TOP_CATEGORIES_IN_YEAR_SQL,
    queries.best_selling_categories: sql.BEST_SELLING_CATEGORIES_SQL,
    queries.monthly_revenue: sql.MONTHLY_REVENUE_SQL,
    queries.monthly_revenue_in_year: sql.MONTHLY_REVENUE_IN_YEAR_SQL,
    queries.top_sellers_by_revenue: sql.TOP_SELLERS_SQL,
    queries.delivery_days_by_state: sql.DELIVERY_DAYS_BY_STATE_SQL,
    queries.delivery_days_by_category: sql.DELIVERY_DAYS_BY_CATEGORY_SQL,
    queries.orders_by_status: sql.ORDERS_BY_STATUS_SQL,
    queries.customers_by_state: sql.CUSTOMERS_BY_STATE_SQL,
    queries.order_value_by_payment_methods: sql.ORDER_VALUE_BY_PAYMENT_METHODS_SQL,
    queries.review_score_by_lateness: sql.REVIEW_SCORE_BY_LATENESS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


def test_approx_weekly_orders_are_within_tolerance_of_exact_count(spark, folder):
    approx_rows = rows(queries.approx_weekly_orders(spark, folder))
    exact_rows = fetch_sql_rows(sql.WEEKLY_DEMAND_SQL, folder)
    assert [row[:2] + row[3:] for row in approx_rows] == [
        row[:2] + row[3:] for row in exact_rows
    ]
    for (*_, approx_count, item_count, _), (*_, exact_count, _, _) in zip(
        approx_rows, exact_rows
    ):
        assert 1 <= approx_count <= item_count
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
