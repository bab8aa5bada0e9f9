"""Tests for Store and the index maintenance jobs, including idempotency and failure recovery."""

import json

import pytest
from pyspark.sql.functions import lit, raise_error

from articleflow.operators.documents import filter_unindexed_articles
from articleflow.operators.embedding import HashingEncoder
from articleflow.operators.messages import deliveries
from articleflow.plans import indexing
from articleflow.plans.answering import Retriever
from articleflow.schemas import EXPORT_KEYS
from articleflow.sources.index import (
    DOCUMENTS_TABLE,
    QUARANTINE_TABLE,
    ensure_index,
    read_documents,
)
from articleflow.sources.mapping import export_mapping
from articleflow.sources.store import Store
from tests.support import (
    at,
    document,
    make_df,
    get_executed_plan,
    read_rows,
    make_record,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture(params=[True, False])
def broadcasts(spark, request):
    """Run with and without automatic broadcast joins. Disabling them makes Spark plan small inputs like large ones."""
    if not request.param:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_commit_publishes_staged_tables_atomically(spark, location):
    store = Store(spark, location)
    store.append("a", spark.range(2))
    store.append("b", spark.range(1))
    assert Store(spark, location).tables == []
    store.commit(cursor=2)
    reopened = Store(spark, location)
    assert (reopened.tables, reopened.properties, reopened.read("a").count()) == (
        ["a", "b"],
        {"cursor": 2},
        2,
    )


def test_conflicting_concurrent_commit_is_rejected(spark, location):
    first_writer = Store(spark, location)
    second_writer = Store(spark, location)
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert Store(spark, location).properties == {"writer": "first"}


@pytest.mark.parametrize("tidier_first", [True, False])
def test_concurrent_compaction_and_append_commit_in_either_order(
    spark, location, tidier_first
):
    appender = Store(spark, location)
    appender.append("table", make_df(spark, "id BIGINT", [(1,), (1,)]))
    appender.commit(cursor=1)
    compactor = Store(spark, location)
    conflicting_compactor = Store(spark, location)
    for store in (compactor, conflicting_compactor):
        store.replace("table", store.read("table").distinct())
    appender.append("table", make_df(spark, "id BIGINT", [(2,)]))
    appender.append("other", spark.range(1))
    commits = [lambda: compactor.commit(tidy=True), lambda: appender.commit(cursor=2)]
    for commit in commits if tidier_first else commits[::-1]:
        commit()
    with pytest.raises(FileExistsError):
        conflicting_compactor.commit(tidy=True)
    latest = Store(spark, location)
    assert (collect_sorted_tuples(latest.read("table")), latest.properties) == (
        [(1,), (2,)],
        {"cursor": 2},
    )
    assert latest.tables == ["table", "other"]


def test_store_resolves_latest_version_from_any_last_seen_version(spark, location):
    for _ in range(3):
        Store(spark, location).commit()
    assert [Store(spark, location, last_seen).version for last_seen in range(4)] == [
        3
    ] * 4


def test_compaction_merges_only_small_folders_and_lists_originals_as_unused(
    spark, location
):
    store = Store(spark, location)
    for start in (0, 2):
        store.append("table", spark.range(start, start + 2))
    store.merge_small_folders(at_once=2, small_bytes=1)
    original_folders = store.folders("table")
    store.merge_small_folders(at_once=2)
    store.commit()
    assert len(original_folders) == 2 and store.unused() == sorted(
        f"file:{folder}" for folder in original_folders
    )
    assert collect_sorted_tuples(store.read("table")) == [(0,), (1,), (2,), (3,)]


def test_compaction_preserves_upserts_and_deletes(spark, location):
    store = Store(spark, location)
    for step in range(5):
        updates = make_df(spark, "key INT, step INT", [(step, step), (99, step)])
        store.upsert(
            "table", updates, ["key"], remove=make_df(spark, "key INT", [(step - 2,)])
        )
        store.merge_small_folders(at_once=2)
    assert collect_sorted_tuples(store.read("table")) == [(3, 3), (4, 4), (99, 4)]
    assert len(store.folders("table")) == 2


def test_failed_compaction_leaves_index_readable(spark, location):
    assert ensure_index(spark, location)
    rows = [document(1, "a", at(hours=1)), document(2, "a"), document(3, "")]
    indexing.load_documents(table(spark, "article_index", rows), location)
    assert not ensure_index(spark, location)

    failing_df = read_documents(spark, location).withColumn(
        "title", raise_error(lit("stopped")).cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        indexing.compact_index(failing_df, Store(spark, location))
    assert read_documents(spark, location).count() == 3

    for expected_removed in (1, 0):
        compacted = indexing.compact_index(
            read_documents(spark, location), Store(spark, location)
        )
        assert collect_sorted_tuples(compacted, "doc_id", "removed") == [
            (2, expected_removed),
            (3, 0),
        ]


def test_backfill_overwrites_index_and_quarantines_invalid_records(
    spark, location, enricher, tiny_dir
):
    word = read_rows(tiny_dir, "token_vectors")[0]["token"]
    rows = [
        make_record(1, word),
        make_record(2, word),
        make_record(3, f"{word}!", publishedAt="soon"),
        make_record(4, ""),
        make_record(5, None),
    ]
    for _ in range(2):
        indexing.backfill_index(table(spark, "topic_records", rows), enricher, location)
    index = Store(spark, location)
    assert collect_sorted_tuples(
        index.read(DOCUMENTS_TABLE), "record_id", "page_content", "metadata"
    ) == [(1, word, [("text", word)])]
    assert collect_sorted_tuples(
        index.read(QUARANTINE_TABLE), "record_id", "reject_reason"
    ) == [(3, "bad_date"), (4, "zero_vector")]
    with pytest.raises(ValueError, match="was built with encoder"):
        Retriever.of_index(spark, location, HashingEncoder())


def test_repeated_merge_inserts_each_new_text_once(spark, location, enricher):
    indexing.load_documents(
        table(spark, "article_index", [document(1, "old"), document(2, "old")]),
        location,
    )
    records = table(
        spark,
        "topic_records",
        [
            make_record(7, "old"),
            make_record(8, "new", at(hours=1)),
            make_record(9, "new"),
        ],
    )
    for _ in range(2):
        merged = indexing.merge_new_articles(records, enricher, location)
    assert collect_sorted_tuples(merged, "text", "doc_id", "record_id") == [
        ("new", None, 9),
        ("old", 1, None),
        ("old", 2, None),
    ]


def test_articles_are_scanned_twice_only_for_broadcast_join(
    spark, tmp_path, broadcasts
):
    make_df(
        spark, "doc_key STRING", [("new",), ("new",), ("old",), (None,)]
    ).write.parquet(f"{tmp_path}/articles")
    documents = make_df(
        spark, "doc_key STRING", [("old",), ("old",), ("other",), (None,)]
    )
    unindexed = filter_unindexed_articles(
        spark.read.parquet(f"{tmp_path}/articles"), documents
    )
    assert get_executed_plan(unindexed).count("FileScan") == (2 if broadcasts else 1)
    assert collect_sorted_tuples(unindexed) == [(None,), ("new",), ("new",)]


def test_merge_handles_null_and_empty_text_duplicate_ids_and_empty_input(
    spark, location, enricher, broadcasts
):
    assert (
        collect_sorted_tuples(
            indexing.merge_new_articles(
                table(spark, "topic_records", []), enricher, location
            )
        )
        == []
    )
    indexing.load_documents(
        table(spark, "article_index", [document(1, "old")] * 2 + [document(2, None)]),
        location,
    )
    rows = [
        make_record(6, "old"),
        make_record(7, ""),
        make_record(7, ""),
        make_record(8, None),
        make_record(9, "new") | {"value": None},
    ]
    merged = indexing.merge_new_articles(
        table(spark, "topic_records", rows), enricher, location
    )
    assert collect_sorted_tuples(merged, "text", "doc_id", "record_id") == [
        (None, 2, None),
        ("", None, 7),
        *[("old", 1, None)] * 2,
    ]


def test_late_arriving_record_does_not_overwrite_newer_revision(spark, location):
    revised_rows = [
        make_record(1, "second", at(hours=2), url="u"),
        make_record(2, "no address", url="No URL available"),
    ]
    for rows in (
        revised_rows,
        [make_record(3, "first", url="u"), make_record(4, "other", url="v")],
        revised_rows,
    ):
        latest = indexing.upsert_by_url(
            deliveries(table(spark, "topic_records", rows)), location
        )
    assert collect_sorted_tuples(latest, "url", "text") == [
        ("u", "second"),
        ("v", "other"),
    ]


def test_repeated_export_deduplicates_ids_and_includes_all_fields(spark, location):
    documents = table(
        spark,
        "article_index",
        [document(1, "é", vector=None), document(2, "é"), document(3, "é")],
    )
    for _ in range(2):
        indexing.export_index(documents, location)
    (exported,) = (
        json.loads(line)
        for (line,) in collect_sorted_tuples(
            Store(spark, location).read(DOCUMENTS_TABLE)
        )
    )
    assert list(exported) == list(EXPORT_KEYS.values())
    assert (exported["metadata"], exported["timestamp"]) == ({"text": "é"}, None)


def test_export_mapping_writes_single_file_and_counts_invalid_values_per_field(
    spark, tmp_path
):
    rows = [
        document(1, "t"),
        document(2, "t", published_at="", vector=None),
        document(3, "t", vector=[1.0]),
    ]
    for _ in range(2):
        fields = collect_sorted_tuples(
            export_mapping(
                table(spark, "article_index", rows), f"{tmp_path}/mapping.json"
            )
        )
    assert len(fields) == 12 and ("source", "nested", None, None, None, 0) in fields
    assert [field for field in fields if field[-1]] == [
        ("publishedAt", "date", None, None, None, 1),
        ("vector", "dense_vector", 384, True, "cosine", 2),
    ]
    properties = json.loads((tmp_path / "mapping.json").read_text())["mappings"][
        "properties"
    ]
    assert properties["source"]["properties"] == {
        "name": {"type": "keyword"},
        "id": {"type": "keyword"},
    }
    assert properties["vector"] == {
        "type": "dense_vector",
        "dims": 384,
        "index": True,
        "similarity": "cosine",
    }
    with pytest.raises(FileExistsError):
        export_mapping(
            table(spark, "article_index", rows), f"{tmp_path}/mapping.json", dims=3
        )
