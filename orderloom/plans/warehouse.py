"""Dependency resolution for the 21 warehouse models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.operators.relational import prepare_skew_join_lookup, broadcast_if_small
from orderloom.plans import features, staging, star
from orderloom.session import checkpoint_to_shared_folder, parallel_map
from orderloom.sources import files
from orderloom.sources.merge import LAYOUT, list_unfinished_merges
from orderloom.sources.schemas import CATEGORY, SOURCE_TABLES
from orderloom.sources.tables import SourceFolder, read_table, table_path

STAGING_MODELS = tuple(f"stg_{name}" for name in SOURCE_TABLES)
INTERMEDIATE_MODELS = (
    "int_order_items_enriched",
    "int_order_payments_summary",
    "int_geolocation_aggregated",
)
STAR_TABLES = (
    "fact_orders",
    "dim_geography",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_date",
)
FEATURE_TABLES = (
    "ml_delivery_delay_features",
    "ml_review_features",
    "ml_weekly_demand_features",
)
MARTS = STAR_TABLES + FEATURE_TABLES
LAYERS = {"staging": STAGING_MODELS, "intermediate": INTERMEDIATE_MODELS, "mart": MARTS}

# The build log holds one empty marker file per event, named so that the latest sorts last.
_BUILD_LOG = "_builds"
_BEGUN, _FINISHED = "begun", "finished"


@contextmanager
def rebuilding(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a build as in progress until the block succeeds, rejecting reads that could mix marts from two builds."""
    marker_prefix = f"{folder}/{_BUILD_LOG}/{len(files.children(spark, f'{folder}/{_BUILD_LOG}')):08d}"
    files.create_text(spark, f"{marker_prefix}.{_BEGUN}", "")
    yield
    files.create_text(spark, f"{marker_prefix}.{_FINISHED}", "")


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a mart without its storage layout columns. Raise ``FileNotFoundError`` if a build or merge is incomplete."""
    if any(
        marker.endswith(_BEGUN)
        for marker in files.children(spark, f"{folder}/{_BUILD_LOG}")[-1:]
    ):
        raise FileNotFoundError(
            f"the last build of {folder} has not finished, so its marts may not belong together"
        )
    if list_unfinished_merges(spark, table_path(folder, name)):
        raise FileNotFoundError(
            f"{name} may lack rows until the merge into it has been run to its end"
        )
    return read_table(spark, folder, name).drop(*LAYOUT)


class Warehouse:
    """Warehouse models over a set of source tables; ``warehouse["dim_date"]`` returns a lazy DataFrame.

    Models in ``stored`` are reused, including by downstream models. All others are derived
    from the sources, so the same reports run on both materialized marts and raw exports.
    """

    def __init__(
        self,
        sources: SourceFolder | Mapping[str, DataFrame],
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.sources = sources
        self.stored = dict(stored or {})

    @classmethod
    def from_exports(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse that derives all models from the ``raw_`` tables in ``folder``."""
        return cls(SourceFolder(spark, folder))

    @classmethod
    def from_marts(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Load a warehouse from materialized marts, which are sufficient for reports, scoring and monitoring."""
        return cls(
            {},
            dict(
                zip(
                    MARTS, parallel_map(spark, partial(read_mart, spark, folder), MARTS)
                )
            ),
        )

    def using(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the named models overridden by the given DataFrames."""
        return Warehouse(self.sources, self.stored | overrides)

    def __getitem__(self, model: str) -> DataFrame:
        return self.stored[model] if model in self.stored else self._derive(model)

    def facts(self, *columns: str) -> DataFrame:
        """Return the requested columns of ``fact_orders``."""
        return (
            self.stored["fact_orders"].select(*columns)
            if "fact_orders" in self.stored
            else self._items(*columns)
        )

    def orders(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the requested order-level features for orders matching ``where`` (delivered orders by default)."""
        return self._placed(
            self._rollup(columns, features.is_delivered() if where is None else where),
            columns,
        )

    def open_orders(self, *columns: str) -> DataFrame:
        """Return the requested features for open orders.

        Open orders are a small fraction of all orders. If the fact table is not stored, they are checkpointed
        eagerly and used to filter items, payments and customers before the main joins.
        """
        if "fact_orders" in self.stored:
            return self.orders(*columns, where=features.is_open())
        orders = broadcast_if_small(
            checkpoint_to_shared_folder(self["stg_orders"].filter(features.is_open()))
        )
        join_keys = {
            "stg_order_items": "order_id",
            "stg_order_payments": "order_id",
            "dim_customer": "customer_id",
        }
        filtered = {
            model: self[model].join(orders.select(key).distinct(), key, "left_semi")
            for model, key in join_keys.items()
        }
        return self.using(stg_orders=orders, **filtered).orders(
            *columns, where=features.is_open()
        )

    def reviewed_orders(self, *columns: str) -> DataFrame:
        """Return the requested features for delivered orders that have a review."""
        mart = self.stored.get("ml_review_features")
        if mart is not None and set(columns) <= set(mart.columns):
            return mart.select(*columns)
        worst_reviews = features.worst_review(self["stg_order_reviews"])
        delay_features = self.stored.get("ml_delivery_delay_features")
        if delay_features is not None:
            # The delay features already include all purchase features; only the delivery timestamps are missing.
            features_with_dates = star.with_order(
                delay_features.drop("customer_id"), self["stg_orders"]
            )
            return (
                features.with_time_features(features_with_dates)
                .join(worst_reviews, "order_id")
                .select(*columns)
            )
        return self._placed(
            self._rollup(columns, features.is_delivered()).join(
                worst_reviews, "order_id"
            ),
            columns,
        )

    def _derive(self, model: str) -> DataFrame:
        sources = self.sources
        match model:
            case "stg_category_translation":
                translation = staging.backfill_translations(
                    sources["category_translation"], sources["products"]
                )
                return staging.stage_source(translation)
            case "stg_order_reviews":
                return staging.stage_source(
                    staging.get_latest_reviews(sources["order_reviews"])
                )
            case _ if model in STAGING_MODELS:
                return staging.stage_source(sources[model.removeprefix("stg_")])
            case "int_order_items_enriched":
                return self._items(*star.ENRICHED_ITEM_COLUMNS)
            case "int_order_payments_summary":
                return star.payments_summary(self["stg_order_payments"])
            case "int_geolocation_aggregated" | "dim_geography":
                return star.dim_geography(self["stg_geolocation"])
            case "dim_customer":
                return self["stg_customers"]
            case "dim_seller":
                return self["stg_sellers"]
            case "dim_product":
                return star.dim_product(self["stg_products"], self._translation())
            case "dim_date":
                return star.dim_date(self["stg_orders"])
            case "fact_orders":
                return self._items(*star.FACT_COLUMNS)
            case "ml_delivery_delay_features":
                return self.orders(*features.DELAY_FEATURE_COLUMNS)
            case "ml_review_features":
                return self.reviewed_orders(*features.REVIEW_FEATURE_COLUMNS)
            case "ml_weekly_demand_features":
                return features.weekly_demand(
                    self.facts(*features.WEEKLY_DEMAND_INPUTS)
                )
        raise KeyError(f"unknown model {model!r}")

    def _translation(self) -> DataFrame:
        """Return translations without backfilling. Joins fall back to the source name, which saves a scan."""
        return staging.stage_source(self.sources["category_translation"])

    def _items(self, *columns: str) -> DataFrame:
        """Return order items joined only to the tables needed for ``columns``.

        Each lookup is a left join on a primary key, so skipping one does not affect the rows. Spark is unaware
        of these keys and cannot eliminate unused joins. The joins on ``order_id`` come last and share one
        shuffle with any downstream aggregation by order.
        """
        requested_columns = set(columns)
        items = star.with_item_total(self["stg_order_items"])
        if CATEGORY in requested_columns:
            items = star.with_category(items, self["stg_products"], self._translation())
        if "seller_state" in requested_columns:
            items = star.with_seller_state(items, self["dim_seller"])
        if requested_columns.intersection(star.ORDER_COLUMNS):
            items = star.with_order(items, self["stg_orders"])
        if requested_columns.intersection(star.PAYMENT_COLUMNS):
            items = star.with_payments(items, self["int_order_payments_summary"])
        return items.select(*columns)

    def _rollup(self, columns: tuple[str, ...], where: Column) -> DataFrame:
        """Aggregate to one row per matching order, including payment and category columns only if requested."""
        optional_columns = [
            name for name in (*star.PAYMENT_COLUMNS, CATEGORY) if name in columns
        ]
        facts = self.facts(
            "order_id",
            "seller_id",
            "price",
            "freight_value",
            *star.ORDER_COLUMNS,
            *optional_columns,
        )
        return features.with_time_features(features.order_rollup(facts.filter(where)))

    def _placed(self, orders: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """Add any required seller and customer location features to ``orders``, then select ``columns``."""
        centroids = self._centres() if features.DISTANCE in columns else None
        for role in ("seller", "customer"):
            if centroids is not None or f"{role}_state" in columns:
                orders = features.with_location(
                    orders, role, self[f"dim_{role}"], centroids
                )
        return (orders if centroids is None else features.with_distance(orders)).select(
            *columns
        )

    def _centres(self) -> DataFrame:
        if "dim_geography" in self.stored:
            return self.stored["dim_geography"]
        return prepare_skew_join_lookup(
            star.compute_zip_centroids(self["stg_geolocation"])
        )
