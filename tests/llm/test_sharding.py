"""Tests for stratified sharding: shard sizes, source proportions and row order."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from articleflow.llm.queries import stratified_shards
from articleflow.llm.sharding import assign_shards, write_shards
from tests.llm.support import collect_by_id
from tests.support import make_df, collect_rows


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    sizes = [len(slots) for slots in slots_by_shard]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def skewed_df(spark):
    sources = (
        ["hot"] * 1_000
        + ["warm"] * 203
        + [None] * 90
        + [f"rare {n % 7}" for n in range(60)]
    )
    return make_df(spark, "doc_id BIGINT, source STRING", enumerate(sources))


def test_sample_shards_are_balanced_with_correct_document_metadata(
    spark, data_dir, sample_texts
):
    rows = collect_rows(stratified_shards(spark, data_dir))
    assert_balanced_and_contiguous(rows, 8)
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    } == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_texts.items()
    }


def test_shards_follow_fractional_rank_order_and_preserve_source_proportions(spark):
    phase_expr = (
        "(shiftrightunsigned(xxhash64(42, source), 12) + 1) / pow(2, 52) AS phase"
    )
    docs_df = skewed_df(spark).selectExpr(
        "*", "xxhash64(42, doc_id) AS draw", phase_expr
    )
    rows = sorted(collect_rows(assign_shards(docs_df, 5)), key=lambda row: row["draw"])
    assert_balanced_and_contiguous(rows, 5)
    source_counts = Counter(row["source"] for row in rows)
    source_ranks = Counter()
    for row in rows:
        row["fraction"] = (source_ranks[row["source"]] + row["phase"]) / source_counts[
            row["source"]
        ]
        source_ranks[row["source"]] += 1
    assert sorted(rows, key=lambda row: row["fraction"]) == sorted(
        rows, key=lambda row: (row["shard"], row["slot"])
    )
    shard_counts = Counter((row["source"], row["shard"]) for row in rows)
    assert all(
        abs(shard_counts[source, shard] - count / 5) <= 3
        for source, count in source_counts.items()
        for shard in range(5)
    )


def test_single_row_sources_do_not_skew_large_source_distribution(spark):
    docs_df = make_df(
        spark,
        "doc_id BIGINT, source STRING",
        [(n, "large" if n % 2 else str(n)) for n in range(4_000)],
    )
    shard_counts = Counter(
        row["shard"]
        for row in collect_rows(assign_shards(docs_df, 8))
        if row["source"] == "large"
    )
    assert all(220 <= shard_counts[shard] <= 280 for shard in range(8))


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def get_assignments(docs_df, seed):
        return collect_by_id(assign_shards(docs_df, 3, seed=seed), "shard", "slot")

    assert (
        get_assignments(skewed_df(spark), 1)
        == get_assignments(skewed_df(spark).repartition(7), 1)
        != get_assignments(skewed_df(spark), 2)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(skewed_df(spark), 2), f"{tmp_path}/out")
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(676))


def test_handles_edge_case_rows_and_empty_input(odd_corpus):
    docs_df = odd_corpus.docs.selectExpr("*", "'stale' AS shard")
    rows = collect_rows(assign_shards(docs_df, 20))
    assert_balanced_and_contiguous(rows, 20)
    assert list(rows[0]) == [*odd_corpus.docs.columns, "shard", "slot"]
    assert {
        row["doc_id"]: row["text"] or "" for row in rows
    } == odd_corpus.texts and len(rows) == len(odd_corpus.texts)
    assert assign_shards(docs_df.limit(0), 8).isEmpty()
