"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from orderloom.jobs.build import build_warehouse
from orderloom.jobs.refresh import load_and_refresh_warehouse
from orderloom.ml.train import train_from_warehouse
from orderloom.session import build_session
from orderloom.sources.tables import SourceFolder
from tests import awkward_data, small_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            # This time zone has DST gaps at midnight, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tiny_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tiny_folder, tmp_path_factory):
    """Copy the tiny dataset, injecting nulls, skewed keys and edge-case strings."""
    return awkward_data.write_edge_case_copy(
        tiny_folder, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_folder(tiny_folder, tmp_path_factory):
    """Write an empty copy of every table, preserving its schema."""
    return awkward_data.write_empty_copy(tiny_folder, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Load the hand-written exports into ``sources``, build ``warehouse`` and return their parent folder."""
    root = tmp_path_factory.mktemp("shop")
    load_and_refresh_warehouse(
        spark, small_shop.write_exports(root / "exports"), str(root)
    )
    return root


@pytest.fixture(scope="session")
def sample_marts(spark, sample_folder, tmp_path_factory):
    """Build the warehouse from the sample tables and return its folder."""
    marts_folder = str(tmp_path_factory.mktemp("marts"))
    build_warehouse(spark, SourceFolder(spark, sample_folder), marts_folder)
    return marts_folder
