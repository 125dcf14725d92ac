"""Model specifications: labels, features, and training, evaluation and serving settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from orderloom.plans.features import DISTANCE
from orderloom.sources.schemas import CATEGORY

SEED = 42

# Field types supported in scoring requests.
TEXT = "text"
NUMBER = "number"
INTEGER = "integer"
FLAG = "flag"


@dataclass(frozen=True)
class RandomForestParams:
    """Hyperparameters for a random forest classifier with balanced class weights."""

    trees: int = 200
    max_depth: int = 12
    min_leaf_rows: int = 5
    max_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class GradientBoostingParams:
    """Hyperparameters for gradient-boosted regression trees with squared error loss.

    ``max_bins`` is high because lag values range from single items to the volume of the largest category.
    """

    trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    max_bins: int = 512
    seed: int = SEED


@dataclass(frozen=True)
class ModelSpec:
    """A model's configuration. ``numeric`` maps each numeric feature, in layout order, to its request field type."""

    name: str
    endpoint: str
    mart: str
    key: tuple[str, ...]
    label: str
    numeric: Mapping[str, str]
    categorical: tuple[str, ...]
    learner: RandomForestParams | GradientBoostingParams
    score_column: str
    decision_column: str | None = None

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def request_fields(self) -> dict[str, str]:
        return {**self.numeric, **dict.fromkeys(self.categorical, TEXT)}

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.learner, RandomForestParams)

    @property
    def promotion_metric(self) -> str:
        return "roc_auc" if self.is_classifier else "wape"

    @property
    def higher_is_better(self) -> bool:
        return self.is_classifier


DELAY = ModelSpec(
    name="delivery_delay_classifier",
    endpoint="delivery-delay",
    mart="ml_delivery_delay_features",
    key=("order_id",),
    label="is_late",
    numeric={
        "month": INTEGER,
        "day_of_week": INTEGER,
        "is_weekend": FLAG,
        DISTANCE: NUMBER,
        "order_price": NUMBER,
        "order_freight_value": NUMBER,
        "item_count": INTEGER,
        "order_total_payment_value": NUMBER,
        "payment_methods_count": INTEGER,
        "max_installments": INTEGER,
    },
    categorical=("customer_state", "seller_state", CATEGORY),
    learner=RandomForestParams(),
    score_column="is_late_probability",
    decision_column="is_late_prediction",
)

REVIEW = ModelSpec(
    name="review_negative_classifier",
    endpoint="review-negative",
    mart="ml_review_features",
    key=("order_id",),
    label="is_negative_review",
    numeric={
        **DELAY.numeric,
        "delivery_days": NUMBER,
        "delivery_delta_days": NUMBER,
        "was_late": INTEGER,
    },
    categorical=DELAY.categorical,
    learner=RandomForestParams(),
    score_column="negative_review_probability",
    decision_column="negative_review_prediction",
)

DEMAND = ModelSpec(
    name="weekly_demand_forecaster",
    endpoint="demand-forecast",
    mart="ml_weekly_demand_features",
    key=(CATEGORY, "week_start"),
    label="items_sold",
    numeric={
        "lag_1": NUMBER,
        "lag_2": NUMBER,
        "lag_3": NUMBER,
        "lag_4": NUMBER,
        "rolling_mean_4": NUMBER,
        "month": INTEGER,
        "week_of_year": INTEGER,
    },
    categorical=(CATEGORY,),
    learner=GradientBoostingParams(),
    score_column="predicted_items_sold",
)

MODELS = (DELAY, REVIEW, DEMAND)
