"""Test source mixing against sequential Sainte-Lague apportionment and iterative target redistribution."""

import heapq
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from orderloom.llm import mixing, queries
from orderloom.llm.mixing import (
    MixConfig,
    apportion,
    mix_sources,
    plan_mix,
    compute_shard_quotas,
    compute_source_quotas,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, settings


def apportion_sequentially(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: (
                    Fraction(votes[party], 2 * allocated[party] + 1),
                    -party,
                ),
            )
        ] += 1
    return allocated


def expected_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sources if source not in capped
        )
        over_cap = {
            source
            for source in sources
            if source not in capped and scale * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    2.0 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sources
            }
        capped |= over_cap


def assert_standard_mix(plan_rows, documents):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(spaced_words(text))
    targets = expected_redistributed_targets(sizes)
    expected = [
        (doc_id, len(spaced_words(text)), sizes[source], targets[source])
        for doc_id, text, source in documents
    ]
    assert_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan_rows],
        expected,
    )
    for row in plan_rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 3 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "votes, seats",
    [
        ([53, 24, 23], 7),
        ([1, 1, 1, 1], 6),
        ([10**6, 0, *[7] * 20], 3),
        ([900, *[16] * 30], 45),
        ([5, 3], 0),
        ([3, 9, 15], 5000),
    ],
)
@pytest.mark.parametrize("parties_per_task", [1, 100])
def test_apportionment_matches_highest_averages_method(
    spark, monkeypatch, votes, seats, parties_per_task
):
    monkeypatch.setattr(mixing, "_PARTIES_PER_TASK", parties_per_task)
    rows = [(party, float(count), seats) for party, count in enumerate(votes)]
    parties_df = table(spark, rows, "party int, votes double, seats bigint")
    result_df = apportion(parties_df, "votes", "seats", "party", "won").select(
        "party", "won"
    )
    assert_rows(result_df, enumerate(apportion_sequentially(votes, seats)))


def test_quotas_are_exact_without_shuffling_all_sources_to_one_partition(
    spark, monkeypatch
):
    rng = random.Random(2)
    plans = []
    original_stored = mixing.stored
    sizes = {f"host-{i}.test": rng.randint(0, 12) for i in range(9000)} | {None: 27_000}

    def stored_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_stored(df, label)

    sources_df = table(spark, sizes.items(), "source string, source_size bigint")
    single_range_rows = (
        compute_source_quotas(sources_df, queries.MIX_CONFIG)
        .select("source", "target", "blocks")
        .collect()
    )
    monkeypatch.setattr(mixing, "stored", stored_spy)
    monkeypatch.setattr(mixing, "_PARTIES_PER_TASK", 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        quotas_df = compute_source_quotas(sources_df, queries.MIX_CONFIG)
        actual = quotas_df.select("source", "target", "blocks").collect()
    assert set(actual) == set(single_range_rows)
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)",
        "\n".join([*plans, get_physical_plan(quotas_df)]),
    )
    assert single_partition_inputs and all(
        "HashAggregate(keys=[_range#" in node for node in single_partition_inputs
    )

    targets = expected_redistributed_targets(sizes)
    allocated = Counter()
    heap = sorted(
        (-target, rank, source) for rank, (source, target) in enumerate(targets.items())
    )
    for _ in range(int(1.5 * sum(sizes.values()) + 0.5)):
        _, rank, source = heap[0]
        allocated[source] += 1
        heapq.heapreplace(
            heap, (-targets[source] / (2 * allocated[source] + 1), rank, source)
        )
    assert_rows(
        actual,
        [(source, target, allocated[source]) for source, target in targets.items()],
    )


def test_query_meets_targets_on_sample_data(spark, sample_folder):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_folder, "documents")
    ]
    assert_standard_mix(queries.source_mix(spark, sample_folder).collect(), documents)


def test_each_shard_meets_per_source_quotas(spark):
    rows = [
        (i, generate_text(i, 10), None, "big" if i < 300 else "small")
        for i in range(400)
    ]
    config = MixConfig(
        {"big": 3, "small": 2, "absent": 9}, budget=1.0, shards=8, blocks_per_shard=50
    )
    sizes_df = table(
        spark, [("big", 3000), ("small", 1000)], "source string, source_size bigint"
    )
    quotas = (
        compute_shard_quotas(compute_source_quotas(sizes_df, config), 8)
        .select("source", "shard", "blocks")
        .collect()
    )
    assert {(row.source, row.blocks) for row in quotas} == {("big", 30), ("small", 20)}
    assert_rows(
        mix_sources(table(spark, rows), config, with_shards=True)
        .groupBy("source", "shard")
        .count(),
        quotas,
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(i, rng.randint(1, 40)), None, rng.choice("aab"))
        for i in range(200)
    ]
    baseline = plan_mix(table(spark, rows), MixConfig({"a": 1, "b": 1}, 0.5)).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows(
            plan_mix(
                table(spark, rows[::-1]).repartition(5),
                MixConfig({"a": 1, "b": 1}, 0.5),
            ),
            baseline,
        )
    reseeded = plan_mix(
        table(spark, rows), MixConfig({"a": 1, "b": 1}, 0.5, seed=1)
    ).collect()
    assert {row.doc_id for row in reseeded if row.taken} != {
        row.doc_id for row in baseline if row.taken
    }


@pytest.mark.parametrize(
    "budget, broadcast_rows", [(0.4, 100), (1.5, 100), (1.5, 0), (9.0, 100)]
)
def test_mix_returns_same_rows_with_and_without_sharding(
    spark, monkeypatch, budget, broadcast_rows
):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    rows = [
        (
            i,
            generate_text(i, rng.randint(0, 30)),
            None,
            rng.choice(["a", "a", "b", "c", None]),
        )
        for i in range(600)
    ]
    # The quota cutoff for the "copies" source falls within a group of duplicate rows.
    docs = table(spark, rows + [(600, "one text again", None, "copies")] * 900)
    config = MixConfig({"a": 3, "b": 2, None: 1, "copies": 1}, budget)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sharded_rows = (
            mix_sources(docs, config, with_shards=True).select(docs.columns).collect()
        )
        assert_rows(mix_sources(docs, config), sharded_rows)


def test_budget_above_capacity_is_allocated_only_to_weighted_sources(spark):
    rows = [
        (1, "a b c", None, "wanted"),
        (2, "a b", None, None),
        (3, "a b", None, "unlisted"),
    ]
    plan_df = plan_mix(
        table(spark, rows), MixConfig({"wanted": 1, None: 4}, budget=9.0)
    )
    assert_rows(
        plan_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 4.0, 4), (3, 0.0, 0)],
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    plan_rows = plan_mix(
        docs, queries.MIX_CONFIG, keep=("doc_id", "text", "size", "cell")
    ).collect()
    assert_standard_mix(
        plan_rows,
        [(doc_id, text, source) for doc_id, text, _, source in make_edge_case_rows()],
    )
    mixed_df = mix_sources(docs, queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, row.text)
        for row in plan_rows
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert_rows(mixed_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a")]])
def test_empty_input_and_null_text(spark, rows):
    assert_rows(
        plan_mix(table(spark, rows), queries.MIX_CONFIG),
        [(1, 0, 0, 0.0, 0, "a", [])] * len(rows),
    )
    assert mix_sources(table(spark, rows), queries.MIX_CONFIG).count() == 0
