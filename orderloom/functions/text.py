"""Text cleaning and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in exported files. Matching is sensitive to case and whitespace.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex character class for Unicode whitespace plus the four ASCII separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def missing_to_null(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only plain spaces."""
    # The lookbehind tries each whitespace run only once, so long interior runs are scanned in linear time.
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_words(text: Column) -> Column:
    """Return whether the text contains an ASCII letter or digit; false for null."""
    return F.coalesce(text.rlike("[A-Za-z0-9]"), F.lit(False))


def words(text: Column) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, in order. Any other character is a delimiter."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0)
