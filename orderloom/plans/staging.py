"""Staging models: source tables with column names standardized for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.relational import deduplicate_keep_last, missing_keys
from orderloom.sources.schemas import CATEGORY, FILE_POSITION, HEADER_FIXES

SOURCE_CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"

_LOCATION_PREFIXES = ("customer", "seller", "geolocation")
_LOCATION_COLUMNS = ("zip_code_prefix", "city", "state", "lat", "lng")
_STAGING_RENAMES = {
    **{
        f"{prefix}_{column}": column
        for prefix in _LOCATION_PREFIXES
        for column in _LOCATION_COLUMNS
    },
    **HEADER_FIXES,
    ENGLISH_CATEGORY: CATEGORY,
}


def stage_source(source: DataFrame) -> DataFrame:
    """Rename a source table's columns and drop the file position column. Values are unchanged."""
    return source.drop(FILE_POSITION).withColumnsRenamed(
        {
            name: _STAGING_RENAMES[name]
            for name in source.columns
            if name in _STAGING_RENAMES
        }
    )


def find_untranslated_categories(
    translation: DataFrame, products: DataFrame
) -> DataFrame:
    """Return fallback rows for untranslated product categories, using the source name as the English name."""
    return missing_keys(products, translation, SOURCE_CATEGORY).withColumn(
        ENGLISH_CATEGORY, F.col(SOURCE_CATEGORY)
    )


def backfill_translations(translation: DataFrame, products: DataFrame) -> DataFrame:
    """Append fallback rows so that the translation table covers every product category."""
    return translation.unionByName(
        find_untranslated_categories(translation, products), allowMissingColumns=True
    )


def get_latest_reviews(reviews: DataFrame, dropped: str | None = None) -> DataFrame:
    """Deduplicate reviews by ``review_id``, keeping the last record in file order."""
    return deduplicate_keep_last(reviews, ["review_id"], FILE_POSITION, dropped)
