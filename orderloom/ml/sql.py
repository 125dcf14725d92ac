"""Feature preparation and metrics restated in DuckDB SQL. The tests compare the two."""

from orderloom.ml.queries import CANDIDATE_SCORE_COLUMNS
from orderloom.ml.specs import DELAY, DEMAND, MODELS, REVIEW, ModelSpec
from orderloom.plans.sql import (
    DELAY_FEATURES_SQL,
    REVIEW_FEATURES_SQL,
    WEEKLY_DEMAND_SQL,
)

_UNION_ALL = "\nUNION ALL\n"


def is_complete(spec: ModelSpec) -> str:
    """The condition that a row has every feature of the model."""
    return " AND ".join(f"{name} IS NOT NULL" for name in spec.features)


COMPLETE_DELAY_ROWS_SQL = f"FROM ({DELAY_FEATURES_SQL}) WHERE {is_complete(DELAY)}"
COMPLETE_REVIEW_ROWS_SQL = f"FROM ({REVIEW_FEATURES_SQL}) WHERE {is_complete(REVIEW)}"

COMPLETENESS_SQL = _UNION_ALL.join(
    f"SELECT '{spec.name}' AS model_name, count(*) AS total_rows, count(*) FILTER ({is_complete(spec)}) AS kept_rows, "
    f"total_rows - kept_rows AS dropped_rows, dropped_rows / nullif(total_rows, 0) AS dropped_share FROM ({rows})"
    for spec, rows in ((DELAY, DELAY_FEATURES_SQL), (REVIEW, REVIEW_FEATURES_SQL))
)

CONTINUOUS_WEEKS_SQL = f"""
WITH kept AS (FROM ({WEEKLY_DEMAND_SQL}) QUALIFY sum(items_sold) OVER (PARTITION BY product_category_name_en) >= 200),
grid AS (
    SELECT product_category_name_en, unnest(mondays)::DATE AS week_start
    FROM (SELECT DISTINCT product_category_name_en,
                 (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM kept) AS mondays
          FROM kept))
SELECT product_category_name_en, week_start, coalesce(orders, 0) AS orders, coalesce(items_sold, 0) AS items_sold,
       if(kept.orders IS NULL, 0, revenue) AS revenue
FROM grid LEFT JOIN kept USING (product_category_name_en, week_start)
"""

LAG_FEATURES_SQL = f"""
SELECT product_category_name_en, week_start, items_sold,
       past[4] AS lag_1, past[3] AS lag_2, past[2] AS lag_3, past[1] AS lag_4, list_avg(past) AS rolling_mean_4,
       month(week_start)::INT AS month, weekofyear(week_start)::INT AS week_of_year,
       if(week_start <= max(week_start) OVER () - 56, 'train', 'test') AS split
FROM (SELECT *, list(items_sold) OVER (PARTITION BY product_category_name_en ORDER BY week_start
                                       ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS past
      FROM ({CONTINUOUS_WEEKS_SQL}))
WHERE len(past) = 4
"""


def _layout_sql(spec: ModelSpec, rows: str) -> str:
    parts = [
        (
            f"SELECT {place} AS place, '{name}' AS source_column, NULL::VARCHAR AS level"
            if name in spec.numeric
            else f"SELECT DISTINCT {place}, '{name}', {name} FROM usable WHERE {name} > (SELECT min({name}) FROM usable)"
        )
        for place, name in enumerate(spec.features)
    ]
    return f"""(
    WITH usable AS ({rows})
    SELECT '{spec.name}' AS model_name, (row_number() OVER (ORDER BY place, level) - 1)::INT AS position,
           concat_ws('_', source_column, level) AS feature_name, source_column, level
    FROM ({_UNION_ALL.join(parts)}))
    """


DELAY_LAYOUT_SQL = _layout_sql(DELAY, COMPLETE_DELAY_ROWS_SQL)
FEATURE_LAYOUTS_SQL = _UNION_ALL.join(
    [
        DELAY_LAYOUT_SQL,
        _layout_sql(REVIEW, COMPLETE_REVIEW_ROWS_SQL),
        _layout_sql(DEMAND, LAG_FEATURES_SQL),
    ]
)

_LEVELS_SQL = "SELECT " + ", ".join(
    f"coalesce(list(level ORDER BY position) FILTER (source_column = '{name}'), []) AS {name}_levels"
    for name in DELAY.categorical
)
_ENCODED_FEATURES_SQL = " || ".join(
    [
        f"[{', '.join(f'{name}::DOUBLE' for name in DELAY.numeric)}]",
        *(
            f"list_transform({name}_levels, lambda level: (level = {name})::DOUBLE)"
            for name in DELAY.categorical
        ),
    ]
)

DESIGN_MATRIX_SQL = f"""
SELECT order_id, is_late, {_ENCODED_FEATURES_SQL} AS features FROM ({COMPLETE_DELAY_ROWS_SQL}), ({_LEVELS_SQL} FROM {DELAY_LAYOUT_SQL})
"""

_REQUIRED_FIELDS = ", ".join(
    str((spec.endpoint, name, kind))
    for spec in MODELS
    for name, kind in spec.request_fields.items()
)

REQUEST_STATUS_SQL = rf"""
WITH bodies AS (
    SELECT request_id, endpoint, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM scoring_requests)),
fields AS (
    SELECT request_id, endpoint, body, name, kind, json_type(body, name) AS found, body ->> name AS spelling,
           found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR found = 'VARCHAR' AND regexp_full_match(spelling, '-?\d+(\.\d+)?') AS is_number
    FROM bodies LEFT JOIN (VALUES {_REQUIRED_FIELDS}) required(endpoint, name, kind) USING (endpoint)),
judged AS (
    SELECT request_id, endpoint, count(name) > 0 AS known, any_value(json_type(body)) = 'OBJECT' AS is_object,
           string_agg(name, ',' ORDER BY name) FILTER (CASE kind
               WHEN 'text' THEN found = 'VARCHAR'
               WHEN 'number' THEN is_number
               WHEN 'integer' THEN is_number AND TRY_CAST(spelling AS DOUBLE) % 1 = 0
               ELSE spelling IN ('true', 'false', '0', '1') END IS NOT TRUE) AS bad
    FROM fields GROUP BY ALL)
SELECT request_id, endpoint,
       CASE WHEN NOT known THEN 'unknown_endpoint' WHEN is_object IS NOT TRUE THEN 'malformed'
            WHEN bad IS NOT NULL THEN 'invalid' ELSE 'ok' END AS status,
       if(status = 'invalid', bad, '') AS bad_fields
FROM judged
"""

VALID_DELAY_REQUESTS_SQL = f"""
SELECT request_id, received_at, (payload ->> 'is_weekend') IN ('true', '1') AS is_weekend,
       {", ".join(f"payload ->> '{name}' AS {name}" for name in DELAY.features if name != "is_weekend")}
FROM (SELECT DISTINCT * FROM scoring_requests)
SEMI JOIN (FROM ({REQUEST_STATUS_SQL}) WHERE endpoint = '{DELAY.endpoint}' AND status = 'ok') USING (request_id)
"""

ALIGNED_REQUESTS_SQL = f"""
SELECT request_id, {_ENCODED_FEATURES_SQL} AS features FROM ({VALID_DELAY_REQUESTS_SQL}), ({_LEVELS_SQL} FROM {DELAY_LAYOUT_SQL})
"""

CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (
    SELECT is_late, count(*) AS size, sum(count(*)) OVER () AS total, (total + 4) // 5 AS held_out
    FROM ({COMPLETE_DELAY_ROWS_SQL}) GROUP BY is_late),
trained AS (
    SELECT is_late, size - held_out * size // total
           - (row_number() OVER (ORDER BY held_out * size % total DESC, is_late)
              <= held_out - sum(held_out * size // total) OVER ())::INT AS train_rows
    FROM sizes)
SELECT is_late, train_rows::BIGINT AS train_rows, avg(train_rows) OVER () / train_rows AS weight
FROM trained WHERE train_rows > 0
"""

LATENESS_RULE_METRICS_SQL = f"""
SELECT customer_state,
       count(*) FILTER (is_negative_review = 1 AND was_late = 1) AS tp,
       count(*) FILTER (is_negative_review < was_late) AS fp,
       count(*) FILTER (is_negative_review > was_late) AS fn,
       count(*) - tp - fp - fn AS tn, (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM ({REVIEW_FEATURES_SQL}) GROUP BY customer_state
"""

LATENESS_RULE_CONFUSION_SQL = f"""
SELECT actual, predicted, count(order_id) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN ({REVIEW_FEATURES_SQL}) ON actual = is_negative_review AND predicted = was_late GROUP BY ALL
"""

ROC_AUC_SQL = f"WITH reviewed AS ({REVIEW_FEATURES_SQL})\n" + _UNION_ALL.join(f"""
    SELECT '{name}' AS score_column, count(*) FILTER (bad) AS positives, count(*) FILTER (NOT bad) AS negatives,
           (sum(mid_rank) FILTER (bad) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT is_negative_review = 1 AS bad,
                 rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS mid_rank
          FROM reviewed WHERE {name} IS NOT NULL)
    """ for name in CANDIDATE_SCORE_COLUMNS)

NAIVE_FORECAST_ERRORS_SQL = (
    f"WITH tested AS (FROM ({LAG_FEATURES_SQL}) WHERE split = 'test')\n"
    + _UNION_ALL.join(
        f"""
    SELECT '{name}' AS forecast, count(*) AS test_rows, avg(miss) AS mae, sqrt(avg(miss ** 2)) AS rmse,
           sum(miss) / nullif(sum(items_sold), 0) AS wape
    FROM (SELECT items_sold, abs(items_sold - greatest({forecast}, 0)) AS miss FROM tested)
    """
        for name, forecast in (
            ("last_week", "lag_1"),
            ("rolling_mean", "rolling_mean_4"),
            ("trend", "2 * lag_1 - lag_2"),
        )
    )
)
