"""End-to-end tests that chain the CLI commands. All texts, pages and toxic terms are synthetic."""

import pytest

from articleflow.llm.__main__ import main
from articleflow.llm.queries import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    TABLE_SCHEMAS,
)
from articleflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import collect_by_id, generate_text
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def run(command_line, tmp_path):
    """Provide a helper that runs a command and returns its output folder."""

    def run_command(command: str, **options) -> str:
        command_line(main, command, output=tmp_path / command, **options)
        return str(tmp_path / command)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(table: str, rows: list[tuple]) -> str:
        make_df(spark, TABLE_SCHEMAS[table], rows).write.parquet(f"{tmp_path}/{table}")
        return f"{tmp_path}/{table}"

    return write_table


def test_archive_round_trip_filters_by_url_pattern(spark, run, stored):
    archives = run(
        "write-archives",
        pages=stored("pages", [(n, f"http://{n}.example/", str(n)) for n in range(9)]),
    )
    records = run("read-archives", archives=archives, url_pattern="//[27]")
    assert collect_sorted_tuples(spark.read.parquet(records), "page_id", "payload") == [
        (2, b"2"),
        (7, b"7"),
    ]


def test_restores_revisit_payload_from_filtered_out_page(spark, run, stored):
    pages = stored("pages", [(n, f"http://{n}.example/", str(n % 3)) for n in range(9)])
    records = run(
        "read-archives",
        archives=run("write-archives", pages=pages),
        url_pattern="//[27]",
        restore=True,
    )
    actual = collect_sorted_tuples(
        spark.read.parquet(records), "page_id", "record_type", "payload"
    )
    assert actual == [(2, "revisit", b"2"), (7, "response", b"1")]


def test_deduplicates_shards_packs_and_encodes_documents(spark, run, stored):
    footer = "a line that stands under every text"
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    bodies = [
        first,
        first.replace(" ", "  "),
        first.upper(),
        second,
        f"<{second[:200]}>",
    ]
    documents = stored(
        "documents",
        [(n, f"{body}\n{footer}", "xx", "web", 0) for n, body in enumerate(bodies)],
    )
    for command in ("dedup-exact", "dedup-near", "dedup-lines", "dedup-passages"):
        documents = run(command, documents=documents)
    expected = {0: first, 3: second, 4: f"<>\n{footer}"}
    assert collect_sorted_tuples(spark.read.parquet(documents)) == [
        (n, text, "xx", "web", len(text)) for n, text in expected.items()
    ]

    assert collect_sorted_tuples(
        spark.read.parquet(run("shard", documents=documents, shards=3)), "shard"
    ) == [(0,), (1,), (2,)]
    sequences = run(
        "pack",
        documents=documents,
        tokenizer=resolve_vocabulary_path(PACKING_TOKENIZER),
    )
    assert spark.read.parquet(sequences).count() == 1
    encoded = run(
        "encode",
        documents=documents,
        model=resolve_vocabulary_path(SENTENCEPIECE_MODEL),
    )
    decoded = run(
        "decode", encoded=encoded, model=resolve_vocabulary_path(SENTENCEPIECE_MODEL)
    )
    assert collect_by_id(spark.read.parquet(decoded), "text") == expected


def test_saved_model_scores_and_filters_unlabelled_documents(spark, run, stored):
    documents = stored(
        "documents",
        [(n, generate_text(n, 20) + " snorfle" * (n % 2)) for n in range(82)],
    )
    scorer = run(
        "train-toxicity",
        documents=documents,
        labels=stored("labels", [(n, None, n % 2) for n in range(80)]),
    )
    accepted = spark.read.parquet(
        run("score-toxicity", documents=documents, scorer=scorer, reject=True)
    )
    assert collect_sorted_tuples(accepted, "doc_id") == [(n,) for n in range(0, 82, 2)]


def test_indexes_and_searches_vectors(spark, run, stored):
    vectors = stored("embeddings", [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])])
    hits = spark.read.parquet(
        run(
            "search",
            slices=run("index-vectors", embeddings=vectors),
            queries=vectors,
            k=1,
        )
    )
    assert collect_sorted_tuples(hits) == [
        (1, 1, 2, 2_048),
        (2, 1, 3, 4_096),
        (3, 1, 2, 4_096),
    ]
