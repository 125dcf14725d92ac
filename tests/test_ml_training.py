"""Tests for training, the model registry and scoring. The shared ``runs`` use the full-size ensembles."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderloom.ml import queries, train
from orderloom.ml.specs import DELAY, DEMAND, GradientBoostingParams, RandomForestParams
from orderloom.monitoring import drift
from orderloom.plans.features import is_open
from orderloom.sources.tables import read_table
from tests.support import rows

SMALL_DELAY = replace(DELAY, learner=RandomForestParams(trees=8, max_depth=6))
SMALL_DEMAND = replace(DEMAND, learner=GradientBoostingParams(trees=4))


def test_training_succeeds_after_observed_query_in_same_session(
    spark, sample_marts, tmp_path
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert train.train_from_warehouse(
        spark, SMALL_DELAY, sample_marts, str(tmp_path)
    ).record.promoted
