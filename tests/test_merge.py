from datetime import date

import pytest

from orderloom.jobs.build import merge_facts, write_marts
from orderloom.operators import relational
from orderloom.plans.warehouse import Warehouse, read_mart
from orderloom.session import create_local_df
from orderloom.sources import merge
from tests.support import assert_rows, rows

JANUARY = date(2018, 1, 5)
FEBRUARY = date(2018, 2, 5)
MARCH = date(2018, 3, 5)
STORED_ROWS = [
    (1, JANUARY, "a", 1),
    (2, JANUARY, None, 1),
    (3, FEBRUARY, "c", 1),
    (4, MARCH, "d", 1),
    (5, None, "e", 1),
]
SCHEMA = "id int, day date, text string, version int"


@pytest.fixture
def path(spark, tmp_path):
    merge.write_by_month(
        create_local_df(spark, STORED_ROWS, SCHEMA), str(tmp_path / "t.parquet"), "day"
    )
    return tmp_path / "t.parquet"


def upsert(spark, path, updates, version=None):
    return rows(
        merge.merge_into(
            create_local_df(spark, updates, SCHEMA), str(path), ["id"], "day", version
        )
    )


def stored(spark, path):
    return read_mart(spark, str(path.parent), path.stem)


@pytest.mark.parametrize(
    "broadcast_rows", [0, relational.BROADCAST_ROWS], ids=["shuffled", "broadcast"]
)
def test_upsert_writes_only_new_and_changed_rows(
    spark, path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", broadcast_rows)
    march_files = sorted(path.glob(f"{merge.MONTH}=201803/*/*"))
    updates = [(1, JANUARY, None, 1), STORED_ROWS[1], STORED_ROWS[3], (6, None, "f", 1)]
    assert upsert(spark, path, updates) == [(1, "updated"), (6, "inserted")]
    assert_rows(stored(spark, path), [updates[0], *STORED_ROWS[1:], updates[3]])
    assert sorted(path.glob(f"{merge.MONTH}=201803/*/*")) == march_files
    assert upsert(spark, path, updates) == []


def test_single_row_update_rewrites_one_bounded_subpartition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "PART_ROWS", 10)
    path = tmp_path / "t.parquet"
    january_rows = [(row_id, JANUARY, "old", 1) for row_id in range(100)]
    merge.write_by_month(create_local_df(spark, january_rows, SCHEMA), str(path), "day")
    files_before = set(path.glob("*/*/*.parquet"))
    upsert(spark, path, [(0, JANUARY, "new", 2)], "version")
    assert (
        spark.read.parquet(
            *map(str, set(path.glob("*/*/*.parquet")) - files_before)
        ).count()
        == 10
    )
    assert_rows(stored(spark, path), [(0, JANUARY, "new", 2), *january_rows[1:]])


def test_month_change_removes_row_from_old_partition(spark, path):
    upsert(spark, path, [(3, MARCH, "c", 1), (1, None, "a", 1)])
    assert_rows(
        stored(spark, path),
        [(1, None, "a", 1), STORED_ROWS[1], (3, MARCH, "c", 1), *STORED_ROWS[3:]],
    )


def test_versioned_upsert_applies_only_newer_rows(spark, path):
    updates = [(1, JANUARY, "older", 0), (3, FEBRUARY, "equal", 1), (4, MARCH, None, 2)]
    assert upsert(spark, path, updates, version="version") == [(4, "updated")]
    assert_rows(stored(spark, path), [*STORED_ROWS[:3], updates[2], STORED_ROWS[4]])


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, path, monkeypatch
):
    def truncate_january_and_fail(*_):
        (subpartition_path,) = path.glob(f"{merge.MONTH}=201801/*")
        create_local_df(spark, [], SCHEMA).write.parquet(
            str(subpartition_path), "overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(merge, "_publish", truncate_january_and_fail)
        upsert(spark, path, [(1, JANUARY, "new", 2)])
    with pytest.raises(FileNotFoundError, match="may lack rows"):
        stored(spark, path)
    upsert(spark, path, [(1, JANUARY, "newer", 3)])
    upsert(spark, path, [])
    assert_rows(stored(spark, path), [(1, JANUARY, "newer", 3), *STORED_ROWS[1:]])


def test_merge_rejects_unpartitioned_table(spark, tmp_path):
    create_local_df(spark, STORED_ROWS, SCHEMA).write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not partitioned"):
        upsert(spark, tmp_path / "flat", STORED_ROWS)


def test_merged_facts_match_full_rebuild(spark, tiny_folder, awkward_folder, tmp_path):
    write_marts(
        spark,
        Warehouse.from_exports(spark, tiny_folder),
        str(tmp_path),
        ["fact_orders"],
        facts_by_month=True,
    )
    rebuilt_df = Warehouse.from_exports(spark, awkward_folder)["fact_orders"]
    assert rows(merge_facts(rebuilt_df, str(tmp_path)).select("action").distinct()) == [
        ("unchanged",),
        ("updated",),
    ]
    assert_rows(read_mart(spark, str(tmp_path), "fact_orders"), rebuilt_df)
