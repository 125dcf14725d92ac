"""Train models on raw exports in isolation from the production warehouse and registry."""

from pyspark.sql import SparkSession

from orderloom.ml.registry import Registry
from orderloom.ml.specs import MODELS, ModelSpec
from orderloom.ml.train import TrainingRun, train_from_warehouse
from orderloom.plans import features
from orderloom.plans.warehouse import Warehouse
from orderloom.session import parallel_map, new_scratch_path
from orderloom.sources.tables import replace_table, table_path


class Experiment:
    """A scratch warehouse and model registry, initially empty, for training on the source tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.warehouse = Warehouse.from_exports(spark, folder)
        self.root = new_scratch_path(spark, "experiment")
        self.marts = f"{self.root}/warehouse"
        self.registry = Registry(spark, f"{self.root}/registry")

    def train(self, spec: ModelSpec) -> TrainingRun:
        """Materialize the model's feature mart, then run the training job on it."""
        replace_table(self.warehouse[spec.mart], table_path(self.marts, spec.mart))
        return train_from_warehouse(self.spark, spec, self.marts, self.registry.folder)

    def train_all(self) -> list[TrainingRun]:
        """Train all models in parallel."""
        self.share_delivered_orders()
        return parallel_map(self.spark, self.train, MODELS)

    def share_delivered_orders(self) -> None:
        """Materialize delivered-order features once to avoid repeating the joins for both classifier marts."""
        joined_df = self.warehouse.orders(
            *features.DELAY_FEATURE_COLUMNS, *features.DELIVERY_OUTCOME_COLUMNS
        )
        orders_df = replace_table(joined_df, table_path(self.root, "delivered_orders"))
        reviewed_df = orders_df.join(
            features.worst_review(self.warehouse["stg_order_reviews"]), "order_id"
        )
        self.warehouse = self.warehouse.using(
            ml_delivery_delay_features=orders_df.select(
                *features.DELAY_FEATURE_COLUMNS
            ),
            ml_review_features=reviewed_df.select(*features.REVIEW_FEATURE_COLUMNS),
        )
