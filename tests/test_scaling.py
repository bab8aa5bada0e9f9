"""Test that skew-resistant operators match their plain Spark equivalents and that query plans do not regress."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, md5

from articleflow.queries import dashboards, search, topic
from articleflow.scaling.bounded import (
    broadcast_if_small,
    collect_bounded,
    prefilter,
    bloom_prefilter,
    try_broadcast,
    would_broadcast,
)
from articleflow.scaling.components import connected_components
from articleflow.scaling.running import (
    count_matches_within,
    with_row_index,
    with_running_aggregates,
)
from articleflow.scaling.scratch import materialize, new_scratch_location, scratch_scope
from articleflow.scaling.skew import (
    deduplicate_within_batches,
    join_salted,
    with_group_size,
)
from articleflow.sources.store import publish_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return 300 rows where about half share one hot key and some have a null key."""
    rng = random.Random(0)
    rows = [
        (n, rng.choice([0, 0, 0, None, 1, n]), rng.randrange(50)) for n in range(300)
    ]
    return make_df(spark, "id BIGINT, key BIGINT, value BIGINT", rows)


def test_running_aggregates_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {"total": F.sum("value").over(window), "peak": F.max("value").over(window)}
    )
    actual = with_running_aggregates(
        skewed, ["key"], ["id"], total=("sum", col("value")), peak=("max", col("value"))
    )
    assert_same_rows(actual, expected)


def test_row_index_has_no_gaps_or_duplicates_after_task_retries(skewed, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    indexed_df = with_row_index(inject_task_failures(skewed), [], ["id"], "place")
    published_df = publish_table(
        str(tmp_path), "rows", inject_task_failures(indexed_df)
    )
    assert collect_sorted_tuples(published_df, "id", "place") == [
        (n, n) for n in range(300)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key BIGINT, name STRING",
        [(0, "hot"), (0, "twice"), (None, "null"), (-1, "unused")],
    )
    assert_same_rows(
        join_salted(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_keys", [1000, 4])
def test_group_sizes_are_correct_for_hot_and_rare_keys(skewed, hot_keys):
    non_null_df = skewed.dropna()
    sizes = Counter(key for (key,) in collect_sorted_tuples(non_null_df, "key"))
    expected = [
        (row_id, sizes[key])
        for row_id, key in collect_sorted_tuples(non_null_df, "id", "key")
    ]
    assert (
        collect_sorted_tuples(
            with_group_size(non_null_df, ["key"], "size", hot_keys), "id", "size"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(1_000, 200), (100, 2_000), (10, 19_000)]
)
def test_bloom_prefilter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_strangers
):
    df = spark.range(20_000).select(col("id").cast("int"), lit("extra").alias("other"))
    keys_df = spark.range(0, 20_000, 20).union(
        make_df(spark, "id BIGINT", [(None,), (2**40,), (0,)])
    )
    candidate_ids = [
        row_id
        for row_id, _ in collect_sorted_tuples(bloom_prefilter(df, keys_df, max_words))
    ]
    assert [row_id for row_id in candidate_ids if row_id % 20 == 0] == list(
        range(0, 20_000, 20)
    )
    assert len(candidate_ids) <= 1_000 + most_strangers
    assert bloom_prefilter(df, keys_df.limit(0), max_words).isEmpty()


def test_bundled_deduplication_groups_by_value_and_keeps_first_row_per_key(spark):
    rows = [(1, "a"), (2, "b"), (2, "a"), (3, "a"), (None, None), (None, "b"), (4, "")]
    df = make_df(spark, "key INT, text STRING", rows).coalesce(1)
    bundles = deduplicate_within_batches(df, ["key"], bundle_by="text")
    assert collect_sorted_tuples(bundles, "text", "bundle.key") == [
        (None, [None]),
        ("", [4]),
        ("a", [1, 3]),
        ("b", [2]),
    ]
    assert collect_sorted_tuples(
        bundles.select(inline("bundle"), "text")
    ) == collect_sorted_tuples(deduplicate_within_batches(df, ["key"]))
    assert (
        collect_sorted_tuples(
            deduplicate_within_batches(df.filter("key > 9"), ["key"], bundle_by="text")
        )
        == []
    )


def test_prefilter_drops_most_rows_when_key_count_exceeds_max_values(spark):
    existing_df, batch_df = (
        spark.range(count).select(md5(col("id").cast("string")).alias("key"))
        for count in (9_000, 300)
    )
    candidates = collect_sorted_tuples(prefilter(existing_df, batch_df, max_values=100))
    assert (
        set(collect_sorted_tuples(batch_df)) <= set(candidates)
        and len(candidates) < 450
    )


def test_time_range_matches_equal_brute_force(spark):
    rng = random.Random(1)
    tolerance = timedelta(seconds=3)
    left, right = (
        [(n, rng.randrange(2), at(seconds=rng.randrange(-60, 60))) for n in range(80)]
        for _ in range(2)
    )
    expected = []
    for left_id, left_key, left_time in left:
        matched_ids = [
            right_id
            for right_id, right_key, right_time in right
            if right_key == left_key and abs(right_time - left_time) <= tolerance
        ]
        expected.append((left_id, len(matched_ids), min(matched_ids, default=None)))
    input_dfs = (
        make_df(spark, "id BIGINT, key INT, time TIMESTAMP", rows)
        for rows in (left, right)
    )
    assert (
        collect_sorted_tuples(count_matches_within(*input_dfs, ["key"], tolerance))
        == expected
    )


def test_connected_components_resolve_long_chains_across_batches(spark):
    nodes = random.Random(2).sample(range(90), 90)
    chains = nodes[:60], nodes[60:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    try:
        components = connected_components(make_df(spark, "node INT, parent INT", edges))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert collect_sorted_tuples(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_try_broadcast_respects_max_bytes(spark):
    large_rows_df = spark.range(3).withColumn("text", lit("x" * 1_000))
    assert try_broadcast(large_rows_df, 100, max_bytes=3_000) is None
    assert collect_sorted_tuples(
        try_broadcast(large_rows_df, 100, max_bytes=4_000)
    ) == collect_sorted_tuples(large_rows_df)
    assert try_broadcast(large_rows_df.limit(0)).isEmpty()


def test_dataframe_over_row_limit_is_not_collected_or_broadcast(skewed):
    assert broadcast_if_small(skewed, 299) is skewed
    with pytest.raises(ValueError, match="At most 299 rows"):
        collect_bounded(skewed, 299, "rows")


def test_would_broadcast_requires_small_size_estimate(spark):
    no_stats_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id BIGINT"
    )
    assert would_broadcast(spark.range(10))
    assert not would_broadcast(spark.range(10**12)) and not would_broadcast(no_stats_df)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(sparkContext=context, conf={}), "rows")


@pytest.mark.parametrize(
    "query",
    [
        search.filtered_nearest_documents,
        search.filter_index,
        search.match_phrase,
        search.search_term_demand,
        dashboards.category_timeline,
        topic.reconcile_topic_with_index,
    ],
)
def test_plans_avoid_nested_loop_joins_and_row_at_a_time_udfs(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_top_keywords_prunes_columns_and_limits_groups_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(dashboards.top_keywords(spark, tiny_dir))
    assert "vector" not in plan and "text#" not in plan
    assert "row_number(), 10, Partial" in plan
