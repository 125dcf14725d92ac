"""The quality checks restated in DuckDB SQL, one plain statement per rule. The tests compare the two."""

from orderloom.plans import sql as models
from orderloom.quality.queries import ACCEPTED_VALUES, ASSUMED_UNIQUE, CANDIDATE_KEYS
from orderloom.quality.suite import MART_TESTS, STAGING_TESTS, DataTest
from orderloom.sources.schemas import FOREIGN_KEYS, SOURCE_TABLES

_UNION = "\nUNION ALL\n"
_FIELDS = [
    (name, field, f"concat_ws('|', {', '.join(spec.row_key)})")
    for name, spec in SOURCE_TABLES.items()
    for field in spec.fields
]

NULL_VALUES_SQL = _UNION.join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {row_key} AS row_key "
    f"FROM raw_{table} WHERE {field.name} IS NULL"
    for table, field, row_key in _FIELDS
    if field.required
)

VALUES_OVER_LIMIT_SQL = _UNION.join(
    [
        *(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {row_key} AS row_key, 'length' AS rule, "
            f"length({field.name})::INT AS found FROM raw_{table} WHERE length({field.name}) > {field.max_length}"
            for table, field, row_key in _FIELDS
            if field.max_length
        ),
        "SELECT 'order_reviews', 'review_score', file_pos::VARCHAR, 'range', review_score "
        "FROM raw_order_reviews WHERE review_score < 1 OR review_score > 5",
    ]
)

REPEATED_VALUES_SQL = _UNION.join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS repeated_value, count(*) AS occurrences "
    f"FROM raw_{table} GROUP BY {column} HAVING count({column}) > 1"
    for table, column in ASSUMED_UNIQUE
)

ORPHAN_KEYS_SQL = _UNION.join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_key, count(*) AS child_rows "
    f"FROM raw_{table} ANTI JOIN raw_{parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, column, parent in FOREIGN_KEYS
)

UNACCEPTED_VALUES_SQL = _UNION.join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value, "
    f"count(*) AS occurrences FROM raw_{table} WHERE {column} NOT IN {values} GROUP BY {column}"
    for table, column, values in ACCEPTED_VALUES
)


def _build_key_profile_sql(table: str, key: tuple[str, ...]) -> str:
    columns = ",".join(key)
    complete = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return f"""
    SELECT '{table}' AS table_name, '{columns}' AS key_columns,
           count(*) FILTER (NOT complete) AS null_rows, count(*) FILTER (complete AND nth = 2) AS repeated_keys,
           count(*) FILTER (complete AND nth > 1) AS surplus_rows, null_rows + surplus_rows = 0 AS is_key
    FROM (SELECT {complete} AS complete, row_number() OVER (PARTITION BY {columns}) AS nth FROM raw_{table})
    """


KEY_PROFILES_SQL = _UNION.join(
    _build_key_profile_sql(table, key) for table, key in CANDIDATE_KEYS
)


def _build_test_result_sql(test: DataTest) -> str:
    model, column = test.target
    parent, parent_column = test.parent or (None, None)
    failing = {
        "not_null": f"FROM {model} WHERE {column} IS NULL",
        "unique": f"SELECT {column} FROM {model} GROUP BY ALL HAVING count({column}) > 1",
        "accepted_values": f"SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN {test.accepted}",
        "relationships": (
            f"FROM {model} c ANTI JOIN {parent} p ON c.{column} = p.{parent_column} WHERE c.{column} IS NOT NULL"
        ),
    }[test.kind]
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{test.kind}' AS test, count(*) AS failures, "
        f"if(count(*) = 0, 'pass', 'fail') AS status, (SELECT count(*) FROM {model}) AS model_rows FROM ({failing})"
    )


def build_report_sql(tests: tuple[DataTest, ...], columns: str) -> str:
    """The chosen columns of the tests' outcomes."""
    return f"WITH {models.MODELS_AS_CTES} SELECT {columns} FROM ({_UNION.join(map(_build_test_result_sql, tests))})"


STAGING_TEST_REPORT_SQL = build_report_sql(STAGING_TESTS, "* EXCLUDE (model_rows)")
MART_TEST_REPORT_SQL = build_report_sql(MART_TESTS, "* EXCLUDE (model_rows)")
