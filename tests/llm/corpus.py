"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from orderloom.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    "row found count score size words word place cell label labels identity fingerprint leader tile host path rule "
    "layout blocks kept page n_words spans number digest target taken offset document line a.b a`b N_HIT"
).split()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(seed, n_words, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, "ONE", "en", "b"),
        (
            5,
            "ÉCOLE\u00a0İstanbul \x00 ΣΊΣΥΦΟΣ 日本語 😀 e\u0301 it's \u0301x",
            "fr",
            "b",
        ),
        (6, "12 34 -- !!", None, "é"),
        (7, generate_text(7, 60), "en", "a"),
        (7, generate_text(7, 60), "en", "a"),
        (7, generate_text(8, 40), "en", "b"),
        (None, generate_text(9, 30), "en", None),
        (None, None, None, None),
        (-8, generate_text(10, 250_000), "en", "c"),
    ]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_df(spark, rows, schema).repartition(3)


def create_documents_df(spark, texts, source="a"):
    return table(
        spark, [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
