"""Generate copies of the sample tables with nulls, skew and edge-case values injected, preserving the row keys."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.schemas import INPUT_SCHEMAS, SOURCE_TABLES

# Synthetic, deliberately malformed strings for the tests.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "N/A",
    "null",
    " NA",
    'say "hi", twice',
    '"',
    '""',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    '\\"',
    "#note",
    "\ttab ",
    "é",
    "e\u0301",
    "\U0001f600\U0001f600",
    "\uff5e",
    "x" * 300,
)
# This local time does not exist in the test session's time zone because of a daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2017, 10, 15, 0, 30)
NULL_SHARE = ODD_SHARE = 0.015
SKEWED_COLUMNS = {
    "raw_order_items": ("product_id", "seller_id"),
    "raw_orders": ("customer_id",),
    "raw_customers": ("customer_zip_code_prefix",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
    "raw_order_reviews": ("review_id",),
}


def _make_edge_case_value(value, rng):
    if isinstance(value, str):
        return rng.choice(EDGE_CASE_TEXTS)
    if isinstance(value, datetime):
        return rng.choice(
            [DST_GAP_TIMESTAMP, value + timedelta(microseconds=rng.randrange(10**6))]
        )
    return -value if isinstance(value, int | Decimal) else value


def _corrupt_source(name, rows, rng):
    spec = SOURCE_TABLES[name.removeprefix("raw_")]
    hot_key_values = dict(rows[0])
    for row in rows[1:]:
        for column in spec.columns:
            random_value = rng.random()
            if column in spec.row_key:
                continue
            if column in SKEWED_COLUMNS.get(name, ()) and random_value > 2 / 3:
                row[column] = hot_key_values[column]
            elif random_value < NULL_SHARE and column != "review_id":
                row[column] = None
            elif random_value < NULL_SHARE + ODD_SHARE:
                row[column] = _make_edge_case_value(row[column], rng)
    return rows


def _corrupt_vectors(rows):
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] + [0.0] * 63,
        [None] + [0.0] * 63,
    ]
    for row, vector in zip(rows[1:], invalid_vectors):
        row["embedding"] = vector
    for row in rows[9::3]:
        row["embedding"] = rows[0]["embedding"]
    rows[10]["embedding"] = [1000 * value for value in rows[10]["embedding"]]
    rows[11]["embedding"] = [0.0] * 64
    return rows


def _corrupt_catalog(rows, rng):
    for row in rows:
        physical_columns = row["physical_columns"]
        documented_columns = row["documented_columns"]
        if physical_columns and rng.random() < 0.3:
            name = physical_columns[0]["name"]
            physical_columns += [
                None,
                {"name": None, "type": "int"},
                {"name": name, "type": None},
            ]
            duplicate_docs = [
                {"name": name, "description": text}
                for text in rng.sample((None, *EDGE_CASE_TEXTS), 2)
            ]
            row["documented_columns"] = [
                None,
                {"name": None, "description": "lost"},
                *duplicate_docs,
                *(documented_columns or []),
            ]
            row["description"] = rng.choice(
                ("{schema_context} costs $1 \\n", *EDGE_CASE_TEXTS)
            )
    return rows


def _corrupt_table(name, rows, rng):
    if name.startswith("raw_"):
        return _corrupt_source(name, rows, rng)
    if name == "embeddings":
        return _corrupt_vectors(rows)
    if name == "catalog_nodes":
        return _corrupt_catalog(rows, rng)
    return rows + [rows[0]] * (len(rows) // 2)


def write_edge_case_copy(source: str, target: Path) -> str:
    rng = random.Random(7)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = _corrupt_table(name, table.to_pylist(), rng)
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                folder / f"part-{part}.parquet",
            )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)
