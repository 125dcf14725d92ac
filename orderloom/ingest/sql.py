"""The steps of the load restated in DuckDB SQL. The tests compare the two."""

from orderloom.functions.text import NULL_MARKERS
from orderloom.sources.schemas import SOURCE_TABLES, TableSpec

_UNION = "\nUNION ALL\n"


def _normalize_nulls_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END AS {column}"
        for column in columns
    )


SOURCE_ROW_COUNTS_SQL = _UNION.join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM raw_{name}"
    for name in SOURCE_TABLES
)

NORMALIZED_REVIEW_TEXT_SQL = f"""
SELECT file_pos, {_normalize_nulls_sql("review_comment_title", "review_comment_message")},
       len(list_filter([r.review_comment_title, r.review_comment_message], lambda t: t IN {NULL_MARKERS}))::INT
           AS nulled
FROM raw_order_reviews r
"""

DEDUPLICATED_REVIEWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY review_id) - 1 AS dropped_rows FROM raw_order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_pos DESC) = 1
"""

NUMBERED_GEOLOCATION_SQL = "SELECT row_number() OVER (ORDER BY file_pos) AS geolocation_id, * FROM raw_geolocation"

_REPAIR_SQL_BY_TABLE = {
    "category_translation": """
        FROM clean_category_translation
        UNION ALL
        SELECT DISTINCT product_category_name, product_category_name
        FROM clean_products ANTI JOIN clean_category_translation USING (product_category_name)
        WHERE product_category_name IS NOT NULL
    """,
    "order_reviews": "FROM clean_order_reviews QUALIFY file_pos = max(file_pos) OVER (PARTITION BY review_id)",
}

# The body of a WITH clause that gives a statement every table as ``prepared_<name>``.
PREPARED_AS_CTES = ",\n".join(
    [
        *(
            f"clean_{name} AS (SELECT * REPLACE "
            f"({_normalize_nulls_sql(*(field.name for field in spec.fields if field.type == 'string'))}) FROM raw_{name})"
            for name, spec in SOURCE_TABLES.items()
        ),
        *(
            f"prepared_{name} AS ({_REPAIR_SQL_BY_TABLE.get(name, f'FROM clean_{name}')})"
            for name in SOURCE_TABLES
        ),
    ]
)


def flag_violations_sql(spec: TableSpec, parent_prefix: str) -> str:
    """A prepared table with one ``breaks_<rule>`` column per kind of rule."""
    key = ("review_id",) if spec.name == "order_reviews" else spec.row_key
    complete = " AND ".join(f"{column} IS NOT NULL" for column in key)
    conditions = {
        "not_null": [
            f"{field.name} IS NULL" for field in spec.fields if field.required
        ],
        "length": [
            f"length({field.name}) > {field.max_length}"
            for field in spec.fields
            if field.max_length
        ],
        "primary_key": [
            f"{complete} AND count(*) OVER (PARTITION BY {', '.join(key)}) > 1"
        ],
        "foreign_key": [
            f"{field.name} IS NOT NULL AND "
            f"NOT EXISTS (FROM {parent_prefix}{field.parent} p WHERE p.{field.name} = t.{field.name})"
            for field in spec.foreign_keys
        ],
        "range": [
            f"{field.name} NOT BETWEEN 1 AND 5"
            for field in spec.fields
            if field.between
        ],
    }
    flags = (
        f"coalesce({' OR '.join(tests) or 'false'}, false) AS breaks_{rule}"
        for rule, tests in conditions.items()
    )
    return f"SELECT *, {', '.join(flags)} FROM prepared_{spec.name} t"


_RULE_COUNTS = _UNION.join(
    f"SELECT '{name}' AS table_name, coalesce(count_if(COLUMNS('^breaks_(.*)')), 0)::BIGINT AS '\\1' "
    f"FROM ({flag_violations_sql(spec, 'prepared_')})"
    for name, spec in SOURCE_TABLES.items()
)

LOAD_RULE_VIOLATIONS_SQL = f"""
WITH {PREPARED_AS_CTES}
SELECT table_name, rule, violations, max(violations) OVER (PARTITION BY table_name) = 0 AS table_ok
FROM ({_RULE_COUNTS}) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE table_name)))
"""
