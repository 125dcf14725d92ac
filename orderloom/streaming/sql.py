"""DuckDB reference SQL for the final output of the request-drift stream. Tests compare the two results."""

from orderloom.ml.specs import DELAY
from orderloom.ml.sql import COMPLETE_DELAY_ROWS_SQL, VALID_DELAY_REQUESTS_SQL
from orderloom.monitoring.sql import drift_statistics_sql

_MONITORED_COLUMNS_SQL = ", ".join(DELAY.categorical)
_CURRENT_AND_REFERENCE_SQL = f"""
SELECT week_start AS part, true AS is_cur, {_MONITORED_COLUMNS_SQL} FROM asked
UNION ALL
SELECT week_start, false, {_MONITORED_COLUMNS_SQL} FROM ({COMPLETE_DELAY_ROWS_SQL}), (SELECT DISTINCT week_start FROM asked)
"""

WEEKLY_REQUEST_DRIFT_SQL = f"""
WITH asked AS (SELECT *, date_trunc('week', received_at)::DATE AS week_start FROM ({VALID_DELAY_REQUESTS_SQL})),
weeks AS (SELECT week_start, unnest({list(DELAY.categorical)}) AS column_name, count(*) AS requests
          FROM asked GROUP BY week_start)
SELECT weeks.*, jensen_shannon AS score, score >= 0.1 AS drifted
FROM weeks LEFT JOIN ({drift_statistics_sql(_CURRENT_AND_REFERENCE_SQL, DELAY.categorical)}) measured
ON part = week_start AND measured.column_name = weeks.column_name
"""
