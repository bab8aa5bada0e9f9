"""Per-stage and end-to-end tests for the corpus pipeline. All texts and toxic terms are synthetic."""

import pytest

import corpus_pipeline
from articleflow.llm.queries import TABLE_SCHEMAS
from tests.llm.support import collect_by_id, generate_text
from tests.support import make_df, collect_rows

CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100)} | {
    100: generate_text(100, 3_000)
}
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} snorfle {generate_text(-n, 30)}"
    for n in range(200, 240)
}
QUOTING = 300
QUOTE_ONLY = 301
EXACT_COPY = 302
NEAR_COPY = 303
INJECTED_DOCS = {
    QUOTING: f"Écoutez:{CLEAN_DOCS[7]}:fin",
    QUOTE_ONLY: CLEAN_DOCS[100][500:900],
    EXACT_COPY: CLEAN_DOCS[5].replace(" ", "\n"),
    NEAR_COPY: CLEAN_DOCS[100].upper() + " more",
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    ]
    make_df(spark, TABLE_SCHEMAS["documents"], rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [
        (doc_id, None, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, planted_dir, tmp_path):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    expected_ids = set(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS)
    schema = docs.schema
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, [EXACT_COPY], [NEAR_COPY], [QUOTE_ONLY]]
    ):
        stage(spark, docs, planted_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected_ids = expected_ids.difference(dropped_ids)
        assert docs.schema == schema and collect_by_id(docs, "source") == dict.fromkeys(
            expected_ids, "web"
        )
    expected = CLEAN_DOCS | {QUOTING: "Écoutez::fin"}
    assert collect_by_id(docs, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }


def test_cli_writes_sequences_for_remaining_documents(spark, planted_dir, tmp_path):
    corpus_pipeline.main([planted_dir, f"{tmp_path}/out"])
    sequences = collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert {piece["doc_id"] for row in sequences for piece in row["pieces"]} == {
        *CLEAN_DOCS,
        QUOTING,
    }
    assert all(
        len(row["ids"])
        == 4 * sum(piece["length"] for piece in row["pieces"])
        <= 4 * 2048
        for row in sequences
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted_dir, tiny_dir, tmp_path, monkeypatch
):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once_then_filter_low_ids(spark, docs, sf_dir):
        calls.append("low")
        return docs.filter(
            "doc_id < 5"
            if calls.count("low") > 1
            else "assert_true(doc_id < 5) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("low", fail_once_then_filter_low_ids)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(
            [planted_dir, f"{tmp_path}/out", f"--work-dir={tmp_path}/work"]
        )
    for _ in range(2):
        assert collect_by_id(
            corpus_pipeline.resume(spark, planted_dir, f"{tmp_path}/work"), "source"
        ).keys() == {0, 2, 4}
    assert calls == ["even", "low", "low"]
    with pytest.raises(ValueError, match="other input tables"):
        corpus_pipeline.resume(spark, tiny_dir, f"{tmp_path}/work")


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.drop_toxic, set()),
        (corpus_pipeline.drop_exact_copies, {1, 3, 4}),
        (corpus_pipeline.drop_near_copies, {1, 2, 3, 4}),
        (corpus_pipeline.cut_repeated_passages, {3}),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_schema(
    spark, planted_dir, odd_corpus, stage, gone
):
    result = stage(spark, odd_corpus.docs, planted_dir)
    assert result.dtypes == odd_corpus.docs.dtypes
    actual = collect_by_id(result, "text", "row", "remainder")
    assert actual.keys() == odd_corpus.texts.keys() - gone and actual[0] == (
        None,
        "extra",
        "extra",
    )


def test_dedup_by_id_is_independent_of_column_order(spark, planted_dir):
    docs = make_df(
        spark,
        "source STRING, doc_id INT, text STRING",
        [("a", 1, "second"), ("b", 1, "first")],
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, planted_dir)
    assert collect_by_id(result, "source", "text") == {1: ("b", "first")}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    for table in ("documents", "labels"):
        make_df(spark, TABLE_SCHEMAS[table], []).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
