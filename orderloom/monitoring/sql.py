"""The drift tests restated in DuckDB SQL from their textbook definitions. The tests compare the two."""

from collections.abc import Sequence

from orderloom.ml.specs import DELAY
from orderloom.ml.sql import is_complete
from orderloom.monitoring.queries import (
    AMOUNT_COLUMNS,
    PURCHASE_BEHAVIOR_COLUMNS,
    CURRENT_FROM,
    LOW_CARDINALITY_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
)
from orderloom.plans.sql import DATED_DELAY_FEATURES_SQL, DATED_REVIEW_FEATURES_SQL

_WITH_CURRENT_FLAG_SQL = f"SELECT *, bought >= '{CURRENT_FROM}' AS is_cur FROM ({DATED_DELAY_FEATURES_SQL}) WHERE bought IS NOT NULL"
_UNGROUPED_SQL = f"SELECT *, 0 AS part FROM ({_WITH_CURRENT_FLAG_SQL})"
_BY_CATEGORY_SQL = f"SELECT *, product_category_name_en AS part FROM ({_WITH_CURRENT_FLAG_SQL}) WHERE part IS NOT NULL"
_COMPLETE_ROWS_SQL = f"""
SELECT * REPLACE (round(seller_customer_distance_km, 3) AS seller_customer_distance_km)
FROM ({_WITH_CURRENT_FLAG_SQL}) WHERE {is_complete(DELAY)}
"""


def _normal_tail_sql(z: str) -> str:
    """Twice the area under the normal density beyond z, by the midpoint rule."""
    heights = f"list_transform(range(40000), lambda i: exp(-((abs({z}) + (i + 0.5) / 5000) ** 2) / 2))"
    return f"list_sum({heights}) / 5000 * sqrt(2 / pi())"


_KS_P_VALUE_SQL = """
round(if(ks = 0, 1, 2 * list_sum(list_transform(
    range(1, 5000), lambda k: (-1) ** (k - 1) * exp(-2 * (k * ks) ** 2 * n_ref * n_cur / (n_ref + n_cur))))), 6)
"""
_CHI_SQUARE_P_VALUE_SQL = f"""
round(CASE WHEN chi_square IS NULL THEN 0 WHEN chi_square < 1e-20 THEN 1
      ELSE if(kinds % 2 = 0, {_normal_tail_sql("sqrt(chi_square)")}, 0) + coalesce(list_sum(list_transform(
          range(kinds - 3, -1, -2), lambda j: exp(j / 2 * ln(chi_square / 2) - chi_square / 2 - lgamma(j / 2 + 1)))), 0)
      END, 6)
"""
_Z_P_VALUE_SQL = f"round({_normal_tail_sql('z')}, 6)"


def drift_statistics_sql(rows: str, columns: Sequence[str]) -> str:
    """All five statistics for each ``part`` and column of rows that carry ``is_cur``, where both sides have values."""
    values = "\nUNION ALL\n".join(
        f"SELECT part, is_cur, '{name}' AS column_name, "
        + (
            f"NULL::DOUBLE AS x, {name} AS word"
            if name in DELAY.categorical
            else f"{name}::DOUBLE AS x, '' AS word"
        )
        + f" FROM sided WHERE {name} IS NOT NULL"
        for name in columns
    )
    return f"""
    WITH sided AS ({rows}),
    observed AS (SELECT *, stddev_pop(x) FILTER (NOT is_cur) OVER (PARTITION BY part, column_name) AS spread
                 FROM ({values})),
    counted AS (SELECT part, column_name, x, word, any_value(spread) AS spread,
                       count(*) FILTER (NOT is_cur) AS r, count(*) FILTER (is_cur) AS c
                FROM observed GROUP BY ALL),
    shares AS (
        SELECT *, sum(r) OVER whole AS rs, sum(c) OVER whole AS cs, r / rs AS p, c / cs AS q,
               abs(sum(r) OVER rising / rs - sum(c) OVER rising / cs) AS gap, lead(x) OVER rising - x AS width,
               lead(r) OVER rising IS NULL AS is_top
        FROM counted
        WINDOW whole AS (PARTITION BY part, column_name), rising AS (PARTITION BY part, column_name ORDER BY x, word)
        QUALIFY rs > 0 AND cs > 0)
    SELECT part, column_name, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur,
           count(*) AS kinds, count(x) > 5 AS is_continuous, max(gap) AS ks,
           coalesce(sum(gap * width), 0) AS distance, distance / greatest(any_value(spread), 0.001) AS wasserstein,
           sqrt(greatest(sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2, 0))
               AS jensen_shannon,
           if(min(r) > 0, sum((c - p * cs) ** 2 / (p * cs)), NULL) AS chi_square,
           if(count(*) = 1, 0, max((q - p) / sqrt((r + c) * (rs + cs - r - c) / ((rs + cs) * rs * cs))) FILTER (is_top))
               AS z
    FROM shares GROUP BY part, column_name
    """


def _distance_drift_sql(columns: Sequence[str], measures: str) -> str:
    sizes = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, count({name}) FILTER (NOT is_cur) AS n_ref, "
        f"count({name}) FILTER (is_cur) AS n_cur FROM whole"
        for name in columns
    )
    return f"""
    WITH whole AS ({_UNGROUPED_SQL})
    SELECT sizes.*, {measures}, score >= 0.1 AS drifted
    FROM ({sizes}) sizes LEFT JOIN ({drift_statistics_sql("FROM whole", columns)}) USING (column_name)
    """


def _tests_by_category_sql(columns: Sequence[str], statistic: str, p_value: str) -> str:
    return f"""
    SELECT part AS product_category_name_en, column_name, n_ref, n_cur,
           {statistic} AS statistic, {p_value} AS p_value, p_value < 0.05 AS drifted
    FROM ({drift_statistics_sql(_BY_CATEGORY_SQL, columns)})
    """


def drift_report_sql(rows: str, columns: Sequence[str]) -> str:
    """The drift report of each ``part``."""
    return f"""
    SELECT *, avg(drifted::INT) OVER (PARTITION BY part) >= 0.5 AS dataset_drifted
    FROM (SELECT part, column_name, n_ref, n_cur,
                 if(n_ref > 1000, if(is_continuous, 'wasserstein', 'jensen_shannon'),
                    if(is_continuous, 'ks', if(kinds > 2, 'chi_square', 'z_test'))) AS test,
                 CASE test WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
                           WHEN 'ks' THEN {_KS_P_VALUE_SQL} WHEN 'chi_square' THEN {_CHI_SQUARE_P_VALUE_SQL} ELSE {_Z_P_VALUE_SQL} END AS score,
                 if(n_ref > 1000, score >= 0.1, score < 0.05) AS drifted
          FROM ({drift_statistics_sql(rows, columns)}))
    """


WASSERSTEIN_DRIFT_SQL = _distance_drift_sql(
    NUMERIC_COLUMNS, "distance, wasserstein AS score"
)
JENSEN_SHANNON_DRIFT_SQL = _distance_drift_sql(
    LOW_CARDINALITY_COLUMNS, "jensen_shannon AS score"
)
KS_DRIFT_SQL = _tests_by_category_sql(AMOUNT_COLUMNS, "ks", _KS_P_VALUE_SQL)
CHI_SQUARE_DRIFT_SQL = _tests_by_category_sql(
    PURCHASE_BEHAVIOR_COLUMNS, "chi_square", _CHI_SQUARE_P_VALUE_SQL
)
Z_TEST_DRIFT_SQL = _tests_by_category_sql(FLAG_COLUMNS, "z", _Z_P_VALUE_SQL)

DRIFT_REPORT_SQL = f"""
SELECT * EXCLUDE (part) FROM ({drift_report_sql(f"SELECT *, 0 AS part FROM ({_COMPLETE_ROWS_SQL})", REPORT_COLUMNS)})
"""

_BY_MONTH_SQL = f"""
WITH complete AS ({_COMPLETE_ROWS_SQL})
SELECT * FROM complete JOIN (SELECT DISTINCT date_trunc('month', bought)::DATE AS part FROM complete WHERE is_cur)
ON NOT is_cur OR part = date_trunc('month', bought)
"""

MONTHLY_DRIFT_SQL = f"""
SELECT part AS month_start, * EXCLUDE (part, n_ref)
FROM ({drift_report_sql(_BY_MONTH_SQL, [name for name in REPORT_COLUMNS if name != "month"])})
"""

CLASSIFICATION_REPORT_SQL = f"""
SELECT side, label, count(*) FILTER (is_negative_review = label) AS support,
       count(*) FILTER (was_late = label) AS predicted,
       count(*) FILTER (was_late = label AND is_negative_review = label) AS correct,
       if(correct = 0, 0, correct / predicted) AS "precision", if(correct = 0, 0, correct / support) AS recall,
       if(correct = 0, 0, 2 * correct / (support + predicted)) AS f1,
       coalesce(avg((was_late = is_negative_review)::INT), 0) AS accuracy
FROM (VALUES ('ref', 0), ('ref', 1), ('cur', 0), ('cur', 1)) wanted(side, label)
LEFT JOIN ({DATED_REVIEW_FEATURES_SQL}) ON (bought >= '{CURRENT_FROM}') = (side = 'cur')
GROUP BY side, label
"""
