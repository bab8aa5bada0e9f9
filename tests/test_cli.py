"""End-to-end tests for the CLI, from feed ingestion to question answering."""

from functools import partial

import pytest

from articleflow.cli.main import main
from articleflow.cli.report import INDEX_REPORTS
from articleflow.operators.messages import decode_messages
from articleflow.queries.catalog import QUERIES
from articleflow.schemas import ARTICLE_COLUMNS
from articleflow.sources.store import Store
from articleflow.sources.tables import table_location
from articleflow.sources.topic import FolderTopic
from tests.support import read_rows, collect_rows, collect_sorted_tuples


@pytest.fixture
def run(command_line):
    return partial(command_line, main)


@pytest.fixture
def given(tiny_dir):
    return partial(table_location, tiny_dir)


def test_pipeline_commands_run_end_to_end(spark, run, given, tiny_dir, tmp_path):
    topic, model, index, answers = (
        f"{tmp_path}/{name}" for name in ("topic", "model", "index", "answers")
    )
    fetches = given("feed_fetches")
    encoder = given("token_vectors")
    run(
        "ingest",
        fetches=fetches,
        uploads=given("manual_uploads"),
        topic=topic,
        checkpoint=tmp_path / "a",
    )
    run("train", corpus=given("labeled_texts"), encoder=encoder, output=model)
    run(
        "enrich",
        topic=topic,
        encoder=encoder,
        classifier=model,
        index=index,
        checkpoint=tmp_path / "b",
    )
    run(
        "answer",
        questions=given("search_requests"),
        index=index,
        encoder=encoder,
        output=answers,
    )

    answer_rows = collect_rows(Store(spark, answers).read("answers"))
    assert len(answer_rows) == len(read_rows(tiny_dir, "search_requests"))
    assert all(row["answer"] for row in answer_rows) and any(
        len(row["doc_ids"]) == 3 for row in answer_rows
    )
    assert "score" in run(
        "search",
        questions=given("search_requests"),
        index=index,
        encoder=encoder,
        output=answers,
    )
    assert "published" in run(
        "search-filters",
        questions=given("search_requests"),
        index=index,
        output=answers,
    )
    assert "dense_vector" in run(
        "export-mapping", index=index, output=tmp_path / "mapping.json"
    )
    run(
        "follow-index", index=index, output=tmp_path / "live", checkpoint=tmp_path / "c"
    )
    run(
        "hot-keywords",
        documents=index,
        output=tmp_path / "live",
        checkpoint=tmp_path / "d",
    )
    assert all(
        Store(spark, f"{tmp_path}/live").read(table).count()
        for table in ("dashboard", "ranking")
    )
    assert "already there" in run("create-index", index=index)
    assert "keyword" in run("report-index", report="keywords", index=index)
    assert "wasted_share" in run("report-topic", report="duplicates", topic=topic)
    assert "max_late_seconds" in run(
        "report-topic", report="lateness", topic=given("topic_records")
    )
    reconcile_output = run("reconcile", topic=topic, index=index)
    assert (
        "ok" in reconcile_output
        and "not_indexed" not in reconcile_output
        and "duplicated" not in reconcile_output
    )


def test_index_maintenance_search_and_report_commands(spark, run, given, tmp_path):
    def count_rows(store_path: str, table: str) -> int:
        return Store(spark, store_path).read(table).count()

    index, cells, postings, output = (
        f"{tmp_path}/{name}" for name in ("index", "cells", "postings", "output")
    )
    encoder = given("token_vectors")
    questions = given("search_requests")
    model_options = {"encoder": encoder, "classifier": given("classifier_units")}
    run("load-index", documents=given("article_index"), index=index)
    run("reembed", index=index, encoder=encoder)
    run("compact", index=index)
    run("build-cells", index=index, output=cells)
    initial_count = count_rows(cells, "members")
    run("merge", topic=given("topic_records"), index=index, **model_options)
    run("relabel", index=index, **model_options)
    run("build-cells", index=index, output=cells, update=True)
    export_path = run("export", index=index, output=output).strip()
    assert (
        initial_count
        < count_rows(cells, "members")
        == spark.read.text(export_path).count()
    )

    run("build-postings", index=index, output=postings)
    run("search-words", questions=questions, postings=postings, output=output)
    run(
        "complete",
        questions=questions,
        index=index,
        encoder=encoder,
        cells=cells,
        output=output,
    )
    for report in INDEX_REPORTS:
        run("report-index", report=report, index=index, output=output)
    assert all(
        count_rows(output, table) for table in ["hits", "completions", *INDEX_REPORTS]
    )
    assert export_path in run("show", store=output)
    assert f"{index}/data/" in run("list-unused", store=index)


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("dedup-within-horizon", {"topic": "topic_records"}, "runs"),
        (
            "join-enrichments",
            {"topic": "topic_records", "documents": "article_index"},
            "enriched",
        ),
        ("pair-deliveries", {"lines": "envelope_lines"}, "pairs"),
        ("hot-keywords", {"documents": "article_index"}, "ranking"),
        ("track-sessions", {"turns": "chat_turns"}, "sessions"),
        (
            "count-categories",
            {
                "topic": "topic_records",
                "encoder": "token_vectors",
                "classifier": "classifier_units",
            },
            "counts",
        ),
        (
            "follow-questions",
            {
                "topic": "topic_records",
                "encoder": "token_vectors",
                "questions": "search_requests",
            },
            "hits",
        ),
    ],
)
def test_streaming_command_populates_output_table(
    spark, run, given, tmp_path, command, inputs, table
):
    options = {option: given(name) for option, name in inputs.items()}
    run(
        command,
        output=tmp_path / "output",
        checkpoint=tmp_path / "checkpoint",
        **options,
    )
    assert Store(spark, f"{tmp_path}/output").read(table).count() > 0


def test_backlog_articles_are_published_exactly_once(spark, run, data_dir, tmp_path):
    backlog, outbox, topic = (
        f"{tmp_path}/{name}" for name in ("backlog", "outbox", "topic")
    )
    run("collect-news", fetches=f"{data_dir}/feed_fetches.parquet", backlog=backlog)
    for max_pages in (1, 1_000):
        run("serve-backlog", backlog=backlog, output=outbox, max_pages=max_pages)
        run(
            "relay-outbox",
            outbox=outbox,
            topic=topic,
            checkpoint=tmp_path / "checkpoint",
        )
    backlog_articles = collect_sorted_tuples(
        Store(spark, backlog).read("articles"), *ARTICLE_COLUMNS
    )
    assert len(backlog_articles) > 10
    messages = decode_messages(FolderTopic(topic).read(spark), with_header=True)
    end_marker = ("no more articles", *[None] * len(ARTICLE_COLUMNS))
    assert collect_sorted_tuples(messages, "status", *ARTICLE_COLUMNS) == [
        end_marker,
        *(("ok", *article) for article in backlog_articles),
    ]


def test_queries_can_be_listed_and_run_by_name(spark, run, tiny_dir, tmp_path):
    assert len(run("list-queries").splitlines()) == len(QUERIES)
    run("query", name="chat_transcripts", data=tiny_dir, output=tmp_path / "result")
    conversation_ids = {row["conv_id"] for row in read_rows(tiny_dir, "chat_turns")}
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(conversation_ids)
    with pytest.raises(SystemExit, match="There is no query"):
        run("query", name="missing", data=tiny_dir)
