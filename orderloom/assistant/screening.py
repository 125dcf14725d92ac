"""Extraction and initial text-based validation of SQL from model replies.

Screening is cheap enough to run on every row but is not a security boundary; ``sandbox`` validates what a
statement actually accesses before it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import WHITE_SPACE, strip_white_space
from orderloom.operators.relational import with_columns_evaluated_once

DEFAULT_ROW_LIMIT = 200
# Keywords that are rejected anywhere in a statement. If several match, the first one listed is reported.
FORBIDDEN_KEYWORDS = (
    "insert",
    "update",
    "delete",
    "drop",
    "alter",
    "truncate",
    "grant",
    "revoke",
    "create",
    "exec",
    "copy",
    "call",
)

# Matches an opening code fence plus trailing whitespace, or a closing fence. Only LF is a line terminator.
_CODE_FENCE_PATTERN = rf"(?md)^```sql{WHITE_SPACE}*+|```$"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"


def get_first_text_block(reply: Column) -> Column:
    """Return the first text block of a reply with surrounding whitespace stripped, or null if there is none."""
    return strip_white_space(
        F.get(F.filter(reply, lambda block: block["type"] == "text"), 0)["text"]
    )


def extract(replies_df: DataFrame) -> DataFrame:
    """Add ``sql_text``: the first text block of ``reply`` with code fences removed. Surrounding prose is kept."""
    sql_text = F.regexp_replace(
        get_first_text_block(F.col("reply")), _CODE_FENCE_PATTERN, ""
    )
    return with_columns_evaluated_once(
        replies_df, {"sql_text": strip_white_space(sql_text)}
    )


def screen(df: DataFrame, column: str, row_limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Add ``safe_sql`` for valid statements, or ``reject_reason`` and any forbidden ``keyword`` for rejected ones.

    A statement must start with SELECT or WITH, have semicolons only at the end, and contain no forbidden
    keyword, even in a literal. A row limit is appended unless it contains the substring "limit".
    """
    statement, lower_sql, keyword = map(F.col, ("_statement", "_lowered", "_word"))
    matched_keywords = F.array_intersect(
        F.lit(list(FORBIDDEN_KEYWORDS)), F.split(lower_sql, _WORD_SEPARATOR_PATTERN)
    )
    normalized_df = (
        df.withColumn("_statement", F.rtrim(F.col(column), F.lit(";")))
        .withColumn("_lowered", F.lower(statement))
        .withColumn("_word", F.get(matched_keywords, 0))
    )
    reject_reason = (
        F.when(
            ~lower_sql.startswith("select") & ~lower_sql.startswith("with"),
            "not_select",
        )
        .when(lower_sql.contains(";"), "multiple_statements")
        .when(keyword.isNotNull(), "forbidden_keyword")
    )
    sql_with_limit = F.concat(
        statement,
        F.when(lower_sql.contains("limit"), "").otherwise(f" LIMIT {row_limit}"),
    )
    result_columns = {
        "safe_sql": F.when(reject_reason.isNull(), sql_with_limit),
        "reject_reason": reject_reason,
        "keyword": F.when(reject_reason == "forbidden_keyword", keyword),
    }
    return with_columns_evaluated_once(normalized_df, result_columns).select(
        *df.columns, *result_columns
    )
