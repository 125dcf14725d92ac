"""Test query plan properties that only matter at scale: skew handling and no unnecessary text shuffles."""

import re

import pytest

from orderloom.llm import queries
from orderloom.llm.line_quality import judge_quality
from orderloom.llm.mixing import mix_sources, plan_mix
from orderloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from orderloom.llm.style_tree import extract_main_text
from orderloom.operators import relational
from tests.support import assert_rows, get_physical_plan, settings
from tests.test_plan_shapes import TINY_SKEW_THRESHOLDS

# Duplicates compress so well that their partition is only detected as skewed with many partitions, as on a cluster.
MANY_PARTITIONS = TINY_SKEW_THRESHOLDS | {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def hot_corpus(spark):
    """Build a skewed synthetic corpus where a third of the rows share the same text, source and host."""
    group_expr = "if(id % 3 = 0, 0, id)"
    return spark.range(0, 9000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "id AS page_id",
        f"concat('s', {group_expr} % 50) AS source",
        f"concat('http://h', {group_expr} % 500, '.test/') AS url",
        f"regexp_replace(sha2(string({group_expr}), 512), '(....)', '$1 ') AS text",
        "concat('<p>', text) AS html",
    )


@pytest.mark.parametrize(
    ("operator", "key"),
    [
        (near_duplicate_groups, "fingerprint"),
        (judge_quality, "document"),
        (extract_main_text, "layout"),
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, hot_corpus, operator, key):
    with settings(spark, MANY_PARTITIONS):
        result_df = operator(
            hot_corpus.selectExpr(
                "* EXCEPT (text)", "concat(text, '\\nA shared line') AS text"
            )
        )
        assert len(result_df.collect()) == 9000
    assert re.search(
        rf"Join\(skew=true\) \[(cast\()?{key}#", get_physical_plan(result_df)
    )


def test_skewed_source_is_distributed_across_partitions(spark, hot_corpus):
    with settings(spark, MANY_PARTITIONS):
        partition_sizes = (
            plan_mix(hot_corpus, queries.MIX_CONFIG).rdd.glom().map(len).collect()
        )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 600


def test_mix_replicates_rows_with_known_copy_counts_without_shuffle(spark, hot_corpus):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(mix_sources(hot_corpus, queries.MIX_CONFIG))
    # The first branch of the union runs from the top of the plan down to the first scan of the corpus.
    first_branch = plan[: plan.index("Range (0, 9000")]
    assert (
        "array_repeat" in first_branch
        and "BroadcastHashJoin" in first_branch
        and "Exchange" not in first_branch
    )


@pytest.mark.parametrize(
    "query",
    [queries.line_quality, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_text_shuffles_and_cross_joins(spark, tiny_folder, query, capsys):
    query(spark, tiny_folder).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search(r"Exchange\nInput [^\n]*\btext#|Cartesian|NestedLoop", plan)


def test_deduplication_returns_same_rows_above_broadcast_threshold(
    hot_corpus, monkeypatch
):
    broadcast_result = drop_near_duplicates(hot_corpus).collect()
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    with settings(
        hot_corpus.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows(drop_near_duplicates(hot_corpus), broadcast_result)
    assert len(broadcast_result) == 6001
