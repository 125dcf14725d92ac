"""The warehouse's 49 data quality tests, and a runner that evaluates any number of them with one large shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.relational import union_all
from orderloom.plans.warehouse import Warehouse
from orderloom.session import create_local_df
from orderloom.sources.schemas import FOREIGN_KEYS, ORDER_STATUSES, REVIEW_SCORES

ModelColumn = tuple[str, str]


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a single model column. Create instances with the four factory functions below."""

    kind: Literal["not_null", "unique", "relationships", "accepted_values"]
    target: ModelColumn
    parent: ModelColumn | None = None
    accepted: tuple[str, ...] = ()


def not_null(model: str, *columns: str) -> list[DataTest]:
    """Build a not-null test for each column. Each row with a null counts as one failure."""
    return [DataTest("not_null", (model, column)) for column in columns]


def unique(model: str, column: str) -> DataTest:
    """Build a uniqueness test. Each distinct non-null value with duplicates counts as one failure."""
    return DataTest("unique", (model, column))


def relationship(
    model: str, column: str, parent_model: str, parent_column: str | None = None
) -> DataTest:
    """Build a referential integrity test between two columns of the same type.

    Each row whose non-null value is missing from the parent column counts as one failure.
    """
    return DataTest(
        "relationships", (model, column), parent=(parent_model, parent_column or column)
    )


def accepted_values(model: str, column: str, values: Sequence[str | int]) -> DataTest:
    """Build an accepted-values test. Each distinct non-null value not in ``values`` counts as one failure."""
    return DataTest(
        "accepted_values", (model, column), accepted=tuple(map(str, values))
    )


def _primary_key_tests(model: str, column: str) -> list[DataTest]:
    return [unique(model, column), *not_null(model, column)]


STAGING_TESTS = (
    *_primary_key_tests("stg_category_translation", "product_category_name"),
    *_primary_key_tests("stg_products", "product_id"),
    *_primary_key_tests("stg_sellers", "seller_id"),
    *_primary_key_tests("stg_customers", "customer_id"),
    *_primary_key_tests("stg_orders", "order_id"),
    *not_null("stg_customers", "customer_unique_id"),
    *not_null("stg_geolocation", "zip_code_prefix", "lat", "lng"),
    *not_null("stg_orders", "customer_id"),
    *not_null("stg_order_items", "order_id", "product_id", "seller_id"),
    *not_null("stg_order_payments", "order_id"),
    *not_null("stg_order_reviews", "review_id", "order_id"),
    *(
        relationship(f"stg_{table}", column, f"stg_{parent}")
        for table, column, parent in FOREIGN_KEYS
    ),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    accepted_values("stg_order_reviews", "review_score", REVIEW_SCORES),
)

MART_TESTS = (
    *_primary_key_tests("dim_customer", "customer_id"),
    *_primary_key_tests("dim_seller", "seller_id"),
    *_primary_key_tests("dim_product", "product_id"),
    *_primary_key_tests("dim_geography", "zip_code_prefix"),
    *_primary_key_tests("dim_date", "date_day"),
    *not_null(
        "fact_orders",
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_date",
    ),
    relationship("fact_orders", "customer_id", "dim_customer"),
    relationship("fact_orders", "product_id", "dim_product"),
    relationship("fact_orders", "seller_id", "dim_seller"),
    relationship("fact_orders", "order_date", "dim_date", "date_day"),
)

ALL_TESTS = STAGING_TESTS + MART_TESTS


def run_tests(
    models: Warehouse | Mapping[str, DataFrame], tests: Sequence[DataTest] = ALL_TESTS
) -> DataFrame:
    """Run the tests and return one row per test: model, column_name, test, failures, status and model_rows.

    A parent key and the foreign keys that reference it share a *domain*, in which each column has an
    index, its *slot*. Every model is scanned once, and a single aggregation counts the occurrences of each
    value per domain and slot. All four test types are derived from those counts, so no two models are
    joined, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    domains = _group_columns_by_domain(tests)
    rows_per_slot = F.array(
        *(F.count_if(F.col("slot") == slot) for slot in range(max(map(len, domains))))
    )
    value_counts = (
        _unpivot_tested_values(models, domains, tests)
        .groupBy("domain", "value")
        .agg(rows_per_slot.alias("rows"))
    )
    # Only accepted_values tests still need the actual values. Blank out the rest so they collapse into a few groups.
    accepted_value_domains = [
        _get_domain_and_slot(test, domains)[0]
        for test in tests
        if test.kind == "accepted_values"
    ]
    value = (
        F.when(
            F.col("domain").isin(accepted_value_domains) | F.isnull("value"),
            F.col("value"),
        )
        .otherwise("")
        .alias("value")
    )
    grouped_counts = value_counts.groupBy("domain", value, "rows").agg(
        F.count("*").alias("values")
    )

    tests_df = create_local_df(
        grouped_counts.sparkSession,
        [
            (
                i,
                *test.target,
                test.kind,
                test.accepted,
                *_get_domain_and_slot(test, domains),
            )
            for i, test in enumerate(tests)
        ],
        "number int, model string, column_name string, test string, accepted array<string>, domain int, slot int",
    )
    # Union the test definitions back in so that tests on empty models are still reported.
    test_counts = grouped_counts.join(F.broadcast(tests_df), "domain").unionByName(
        tests_df, allowMissingColumns=True
    )
    return (
        test_counts.groupBy("number", "model", "column_name", "test")
        .agg(*_build_result_columns())
        .drop("number")
    )


def _group_columns_by_domain(tests: Sequence[DataTest]) -> list[list[ModelColumn]]:
    """Group each parent key with its foreign keys, parent first. Every other tested column gets its own domain."""
    domains_by_parent: dict[ModelColumn, list[ModelColumn]] = {}
    for test in tests:
        if test.parent:
            domains_by_parent.setdefault(test.parent, [test.parent]).append(test.target)
    related_columns = {
        column
        for domain_columns in domains_by_parent.values()
        for column in domain_columns
    }
    standalone_columns = dict.fromkeys(
        test.target for test in tests if test.target not in related_columns
    )
    return [*domains_by_parent.values(), *([column] for column in standalone_columns)]


def _unpivot_tested_values(
    models: Warehouse | Mapping[str, DataFrame],
    domains: list[list[ModelColumn]],
    tests: Sequence[DataTest],
) -> DataFrame:
    """Unpivot the tested columns to (domain, slot, value). Columns tested only for nulls become null indicators."""
    compared_columns = {
        column
        for test in tests
        if test.kind != "not_null"
        for column in (test.target, test.parent)
    }
    stack_rows_by_model: dict[str, list[tuple[Column, Column, Column]]] = {}
    for domain, domain_columns in enumerate(domains):
        for slot, (model, column) in enumerate(domain_columns):
            value = (
                F.col(column).cast("string")
                if (model, column) in compared_columns
                else F.when(F.isnotnull(column), "")
            )
            stack_rows_by_model.setdefault(model, []).append(
                (F.lit(domain), F.lit(slot), value)
            )
    return union_all(
        models[model].select(
            F.stack(F.lit(len(rows)), *(expr for row in rows for expr in row)).alias(
                "domain", "slot", "value"
            )
        )
        for model, rows in stack_rows_by_model.items()
    )


def _get_domain_and_slot(
    test: DataTest, domains: list[list[ModelColumn]]
) -> tuple[int, int]:
    """Return the domain and slot indices of the counts used to evaluate the test."""
    return next(
        (domain, domain_columns.index(test.target))
        for domain, domain_columns in enumerate(domains)
        if test.target in domain_columns and test.parent in (None, domain_columns[0])
    )


def _build_result_columns() -> list[Column]:
    kind = F.col("test")
    value = F.col("value")
    distinct_count = F.col("values")
    rows_per_value = F.get("rows", "slot")
    row_count = distinct_count * rows_per_value
    group_failures = (
        F.when(value.isNull(), F.when(kind == "not_null", row_count))
        .when((kind == "unique") & (rows_per_value > 1), distinct_count)
        .when((kind == "relationships") & (F.get("rows", 0) == 0), row_count)
        .when(
            (kind == "accepted_values")
            & (rows_per_value > 0)
            & ~F.array_contains("accepted", value),
            distinct_count,
        )
    )
    failures = F.zeroifnull(F.sum(group_failures))
    status = F.when(failures == 0, "pass").otherwise("fail")
    return [
        failures.alias("failures"),
        status.alias("status"),
        F.zeroifnull(F.sum(row_count)).alias("model_rows"),
    ]
