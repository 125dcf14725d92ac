"""The models and reports restated in DuckDB SQL over the ``raw_`` tables. The tests compare the two."""

BACKFILLED_TRANSLATION_SQL = """
SELECT *, false AS backfilled FROM raw_category_translation
UNION ALL
SELECT DISTINCT p.product_category_name, p.product_category_name, true
FROM raw_products p ANTI JOIN raw_category_translation USING (product_category_name)
WHERE p.product_category_name IS NOT NULL
"""

LATEST_REVIEWS_SQL = """
SELECT * FROM raw_order_reviews QUALIFY file_pos = max(file_pos) OVER (PARTITION BY review_id)
"""

STG_CATEGORY_TRANSLATION_SQL = f"""
SELECT product_category_name, product_category_name_english AS product_category_name_en
FROM ({BACKFILLED_TRANSLATION_SQL})
"""

STG_PRODUCTS_SQL = """
SELECT * RENAME (product_name_lenght AS product_name_length, product_description_lenght AS product_description_length)
FROM raw_products
"""

STG_GEOLOCATION_SQL = r"SELECT COLUMNS('geolocation_(.*)') AS '\1' FROM raw_geolocation"

STG_ORDER_REVIEWS_SQL = f"SELECT * EXCLUDE (file_pos) FROM ({LATEST_REVIEWS_SQL})"

DIM_CUSTOMER_SQL = r"""
SELECT customer_id, customer_unique_id, COLUMNS('customer_(zip_code_prefix|city|state)') AS '\1' FROM raw_customers
"""

DIM_SELLER_SQL = r"SELECT seller_id, COLUMNS('seller_(zip_code_prefix|city|state)') AS '\1' FROM raw_sellers"

DIM_PRODUCT_SQL = f"""
SELECT product_id, product_category_name, product_category_name_en,
       product_weight_g, COLUMNS('_cm$'), product_photos_qty
FROM raw_products LEFT JOIN ({STG_CATEGORY_TRANSLATION_SQL}) USING (product_category_name)
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng,
       first(city ORDER BY city_votes DESC, city) AS city,
       first(state ORDER BY state_votes DESC, state) AS state
FROM (SELECT *, count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
                count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
      FROM ({STG_GEOLOCATION_SQL}))
GROUP BY ALL
"""

DIM_DATE_SQL = """
SELECT d AS date_day, year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name,
       day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week, quarter(d)::INT AS quarter,
       isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS d
      FROM (SELECT order_purchase_timestamp::DATE AS bought FROM raw_orders))
"""

PAYMENTS_SUMMARY_SQL = """
SELECT order_id, sum(payment_value)::DECIMAL(20,2) AS total_payment_value,
       count(DISTINCT payment_type) AS payment_methods_count, max(payment_installments) AS max_installments
FROM raw_order_payments GROUP BY ALL
"""

ITEMS_ENRICHED_SQL = f"""
SELECT item.*, product_category_name_en, seller_state
FROM raw_order_items item LEFT JOIN ({DIM_PRODUCT_SQL}) USING (product_id) LEFT JOIN raw_sellers USING (seller_id)
"""

FACT_ORDERS_SQL = f"""
SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_purchase_timestamp::DATE AS order_date,
       order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       total_payment_value AS order_total_payment_value, payment_methods_count, max_installments,
       price, freight_value, (price + freight_value)::DECIMAL(11,2) AS item_total,
       product_category_name_en, seller_state
FROM ({ITEMS_ENRICHED_SQL}) LEFT JOIN raw_orders USING (order_id) LEFT JOIN ({PAYMENTS_SUMMARY_SQL}) USING (order_id)
"""

DELIVERED_ORDER_ROLLUP_SQL = f"""
SELECT order_id, customer_id, seller_id,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       order_price, order_freight_value, item_count,
       total_payment_value AS order_total_payment_value, payment_methods_count, max_installments,
       product_category_name_en
FROM (SELECT order_id, min(COLUMNS('^(seller_id|product_category_name_en)$')), count(*) AS item_count,
             sum(price)::DECIMAL(20,2) AS order_price, sum(freight_value)::DECIMAL(20,2) AS order_freight_value
      FROM ({ITEMS_ENRICHED_SQL}) GROUP BY order_id)
JOIN raw_orders USING (order_id) LEFT JOIN ({PAYMENTS_SUMMARY_SQL}) USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""

# The delay features followed by the three timestamps that other statements derive more from.
DATED_DELAY_FEATURES_SQL = f"""
WITH centre AS (SELECT zip_code_prefix AS zip, radians(lat) AS phi, radians(lng) AS lam FROM ({DIM_GEOGRAPHY_SQL}))
SELECT order_id, customer_id, seller_id, month(bought)::INT AS month, dayofweek(bought)::INT AS day_of_week,
       isodow(bought) > 5 AS is_weekend, customer_state, seller_state,
       12742 * asin(sqrt(sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2))
           AS seller_customer_distance_km,
       order_price, order_freight_value, item_count, order_total_payment_value, payment_methods_count,
       max_installments, product_category_name_en, coalesce(arrived > promised, false)::INT AS is_late,
       bought, arrived, promised
FROM (SELECT * RENAME (order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived,
                       order_estimated_delivery_date AS promised) FROM ({DELIVERED_ORDER_ROLLUP_SQL}))
LEFT JOIN raw_customers USING (customer_id) LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN centre a ON a.zip = seller_zip_code_prefix LEFT JOIN centre b ON b.zip = customer_zip_code_prefix
"""

DELAY_FEATURES_SQL = (
    f"SELECT * EXCLUDE (bought, arrived, promised) FROM ({DATED_DELAY_FEATURES_SQL})"
)

WORST_REVIEW_SQL = f"""
SELECT order_id, min(review_score) AS review_score,
       coalesce(bool_or(review_score < 3), false)::INT AS is_negative_review
FROM ({LATEST_REVIEWS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

DATED_REVIEW_FEATURES_SQL = f"""
SELECT delay.* EXCLUDE (is_late, bought, arrived, promised),
       (epoch_us(arrived) - epoch_us(bought)) / 86400e6 AS delivery_days,
       (epoch_us(arrived) - epoch_us(promised)) / 86400e6 AS delivery_delta_days,
       is_late AS was_late, review_score, is_negative_review, bought
FROM ({DATED_DELAY_FEATURES_SQL}) delay JOIN ({WORST_REVIEW_SQL}) USING (order_id)
"""

REVIEW_FEATURES_SQL = f"SELECT * EXCLUDE (bought) FROM ({DATED_REVIEW_FEATURES_SQL})"

_ORDER_COUNT_SQL = "count(DISTINCT order_id) AS orders"
_REVENUE_SQL = "sum(price)::DECIMAL(20,2) AS revenue"

WEEKLY_DEMAND_SQL = f"""
SELECT order_date - (isodow(order_date) - 1)::INT AS week_start, product_category_name_en,
       {_ORDER_COUNT_SQL}, count(*) AS items_sold, {_REVENUE_SQL}
FROM ({FACT_ORDERS_SQL}) WHERE order_date IS NOT NULL AND product_category_name_en IS NOT NULL GROUP BY ALL
"""

TOP_CATEGORIES_SQL = f"""
SELECT product_category_name_en, {_ORDER_COUNT_SQL}, {_REVENUE_SQL} FROM ({FACT_ORDERS_SQL})
GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

TOP_CATEGORIES_IN_YEAR_SQL = f"""
SELECT product_category_name_en, {_ORDER_COUNT_SQL}, {_REVENUE_SQL} FROM ({FACT_ORDERS_SQL}) WHERE year(order_date) = 2018
GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

BEST_SELLING_CATEGORIES_SQL = f"""
SELECT product_category_name_en, count(*) AS items_sold FROM ({FACT_ORDERS_SQL})
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""

MONTHLY_REVENUE_SQL = f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, {_REVENUE_SQL}, {_ORDER_COUNT_SQL}
FROM ({FACT_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_REVENUE_IN_YEAR_SQL = f"SELECT * FROM ({MONTHLY_REVENUE_SQL}) WHERE year = 2018"

TOP_SELLERS_SQL = f"""
SELECT seller_id, seller_state, {_ORDER_COUNT_SQL}, {_REVENUE_SQL} FROM raw_order_items JOIN raw_sellers USING (seller_id)
GROUP BY ALL ORDER BY 4 DESC NULLS LAST, 1 LIMIT 10
"""

_DELIVERY_MICROS_SQL = (
    "epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)"
)
_AVG_DELIVERY_DAYS_SQL = f"""
(sign(sum({_DELIVERY_MICROS_SQL})) * ((abs(sum({_DELIVERY_MICROS_SQL})) // nullif(count({_DELIVERY_MICROS_SQL}), 0) + 4320000000) // 8640000000) * 0.1)
    ::DECIMAL(12,1) AS avg_delivery_days
"""

DELIVERY_DAYS_BY_STATE_SQL = f"""
SELECT customer_state, {_AVG_DELIVERY_DAYS_SQL}, count(*) AS delivered_orders
FROM ({FACT_ORDERS_SQL}) JOIN raw_customers USING (customer_id)
WHERE order_delivered_customer_date IS NOT NULL GROUP BY ALL
"""

DELIVERY_DAYS_BY_CATEGORY_SQL = f"""
SELECT product_category_name_en, {_AVG_DELIVERY_DAYS_SQL}, count(*) AS delivered_items
FROM ({FACT_ORDERS_SQL}) WHERE order_delivered_customer_date IS NOT NULL GROUP BY ALL
"""

ORDERS_BY_STATUS_SQL = (
    f"SELECT order_status, {_ORDER_COUNT_SQL} FROM ({FACT_ORDERS_SQL}) GROUP BY ALL"
)

CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state AS state, count(*) AS customers FROM raw_customers
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""

ORDER_VALUE_BY_PAYMENT_METHODS_SQL = f"""
SELECT payment_methods_count,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) // nullif(count(cents), 0) + 1) // 2) * 0.01)::DECIMAL(20,2)
           AS avg_order_value,
       count(*) AS orders
FROM (SELECT DISTINCT order_id FROM raw_order_items)
LEFT JOIN (SELECT *, (total_payment_value * 100)::BIGINT AS cents FROM ({PAYMENTS_SUMMARY_SQL})) USING (order_id)
GROUP BY ALL
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
SELECT was_late, count(*) AS orders, avg(review_score) AS avg_review_score, avg(is_negative_review) AS negative_share
FROM ({REVIEW_FEATURES_SQL}) GROUP BY ALL
"""

_MODELS = {
    "stg_category_translation": STG_CATEGORY_TRANSLATION_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_sellers": DIM_SELLER_SQL,
    "stg_customers": DIM_CUSTOMER_SQL,
    "stg_geolocation": STG_GEOLOCATION_SQL,
    "stg_orders": "FROM raw_orders",
    "stg_order_items": "FROM raw_order_items",
    "stg_order_payments": "FROM raw_order_payments",
    "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
    "int_order_items_enriched": ITEMS_ENRICHED_SQL,
    "int_order_payments_summary": PAYMENTS_SUMMARY_SQL,
    "int_geolocation_aggregated": DIM_GEOGRAPHY_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "ml_delivery_delay_features": DELAY_FEATURES_SQL,
    "ml_review_features": REVIEW_FEATURES_SQL,
    "ml_weekly_demand_features": WEEKLY_DEMAND_SQL,
}
# The body of a WITH clause that gives a statement all 21 models by name.
MODELS_AS_CTES = ",\n".join(
    f"{name} AS ({statement})" for name, statement in _MODELS.items()
)
