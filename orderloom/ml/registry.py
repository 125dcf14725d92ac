"""Model registry that tracks versions, run history and each model's champion in a shared folder.

    artifacts/<model>/<run>/     the saved model, its feature layout and its evaluation tables
    runs/<model>/<version>.json  one immutable record per version

Each record identifies the champion as of that version. A run commits by writing its record last, so a
run that fails earlier leaves the history and the champion unchanged.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from orderloom.ml.specs import ModelSpec
from orderloom.session import create_local_df
from orderloom.sources import files

_HISTORY_SCHEMA = (
    "model_name string, version int, registered_at timestamp, params map<string,string>, counts map<string,bigint>, "
    "metrics map<string,double>, feature_names array<string>, artifacts string, promoted boolean, champion_version int"
)


class NoChampionError(LookupError):
    """Raised when the model has no registered versions."""


@dataclass(frozen=True)
class RunRecord:
    """A run history entry. ``artifacts`` is relative to the registry root, so the registry can be relocated."""

    model_name: str
    version: int
    registered_at: str
    params: dict[str, str]
    counts: dict[str, int]
    metrics: dict[str, float | None]
    feature_names: list[str]
    artifacts: str
    promoted: bool
    champion_version: int
