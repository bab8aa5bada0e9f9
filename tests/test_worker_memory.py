"""What Python workers do with a full Arrow batch takes little memory beside the batch itself."""

import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from articleflow.functions.payloads import parse_atom_entries
from articleflow.functions.vectors import cosine, from_matrix, pack
from articleflow.operators.answers import generate_answers
from articleflow.operators.cell_routing import Probing, route
from articleflow.operators.classifier import Classifier
from articleflow.operators.embedding import HashingEncoder, TokenVectorEncoder
from articleflow.operators.keyword_tagger import KeywordTagger
from articleflow.operators.vector_cells import VectorCells
from articleflow.operators.vector_search import (
    _TopKAccumulator,
    rank_hits,
    search_cells,
)
from articleflow.scaling.portions import MAX_CHUNK_BYTES, MAX_CHUNK_ROWS, iter_chunks
from articleflow.schemas import DIMS
from tests.support import make_atom_feed, make_df, collect_sorted_tuples, vector

ROWS = 10_000
# The text is made up for these tests.
TEXT = (
    "Solar Panels power the small harbour town. Engineers measure the tide, and the town stores spare power. "
    * 4
)


@pytest.fixture
def udf_bodies(spark, monkeypatch):
    """The Python functions behind the Arrow UDFs that a test builds, by name."""
    bodies, arrow_udf = {}, F.arrow_udf

    def note(kind: str, body: Callable):
        bodies[body.__name__] = body
        return arrow_udf(kind)(body)

    monkeypatch.setattr(F, "arrow_udf", lambda kind: partial(note, kind))
    return bodies


@pytest.fixture(scope="module")
def matrix():
    return np.random.default_rng(0).normal(size=(ROWS, DIMS)).astype(np.float32)


@contextmanager
def at_most(megabytes: int) -> Iterator[None]:
    """Fail if Python objects and NumPy arrays made meanwhile ever take more than that."""
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] >> 20 <= megabytes
    finally:
        tracemalloc.stop()


def test_portions_are_bounded_and_keep_every_row_in_order():
    texts = pa.array(
        [None, ""] * 1_500 + ["x" * 2 * MAX_CHUNK_BYTES] + ["y" * 5_000] * 600
    )
    cut = list(iter_chunks(texts, pa.array(range(len(texts)))))
    assert pa.concat_arrays([part for part, _ in cut]) == texts
    assert [number for _, numbers in cut for number in numbers.to_pylist()] == list(
        range(len(texts))
    )
    assert all(
        len(part) == 1
        or (len(part) <= MAX_CHUNK_ROWS and part.nbytes <= MAX_CHUNK_BYTES)
        for part, _ in cut
    )
    assert list(iter_chunks(texts[:0])) == [(texts[:0],)]


def test_tagging_a_full_batch_takes_little_memory(spark, udf_bodies):
    KeywordTagger(make_df(spark, "term STRING", [("the",), ("and",)]))
    tokenized = [sentence.split() for sentence in TEXT.split(". ")]
    documents = pa.array([None, []] * 1_000 + [tokenized] * (ROWS - 2_000))
    (alone,) = udf_bodies["best_phrases"](pa.array([tokenized])).to_pylist()
    with at_most(40):
        phrases = udf_bodies["best_phrases"](documents)
    assert alone and phrases.to_pylist() == [[]] * 2_000 + [alone] * (ROWS - 2_000)


@pytest.mark.parametrize("body", ["mean_word_vector", "hashed_words"])
def test_embedding_a_full_batch_takes_little_memory(spark, udf_bodies, body):
    tokens = make_df(
        spark, "token STRING, vector ARRAY<FLOAT>", [("tide", vector(1, 2))]
    )
    for encoder in (TokenVectorEncoder(tokens), HashingEncoder()):
        encoder.embed(tokens, "token")
    lines = pa.array([f"{'tide ' * (number % 7)}{number}" for number in range(ROWS)])
    with at_most(20):
        embedded = udf_bodies[body](lines)
    assert embedded[4_990:5_010] == udf_bodies[body](lines[4_990:5_010])


def test_classifying_a_full_batch_takes_little_memory(spark, udf_bodies, matrix):
    Classifier(((np.eye(2, DIMS), np.zeros(2)),), ("a", "b")).classify(
        make_df(spark, "vector ARRAY<FLOAT>", [])
    )
    with at_most(20):
        predicted = udf_bodies["predict"](from_matrix(matrix))
    assert (
        predicted.field("prediction").to_pylist()
        == matrix[:, :2].argmax(axis=1).tolist()
    )


def test_packing_placing_and_routing_a_full_batch_take_little_memory(
    spark, udf_bodies, matrix
):
    rows = make_df(spark, "vector ARRAY<FLOAT>", []).withColumn(
        "vector", pack(col("vector"))
    )
    cells = VectorCells(np.eye(9, DIMS), rows)
    route(cells.place(rows), cells, Probing(2, 2))
    with at_most(20):
        vectors = udf_bodies["vector_bytes"](from_matrix(matrix))
        placed = udf_bodies["locate"](vectors)
        visited = udf_bodies["visited_cells"]
        routes = visited(pa.StructArray.from_arrays([vectors], ["vector"]))
    closest = np.argsort(-matrix[:, :9], axis=1)
    assert placed.field("cell").to_pylist() == closest[:, 0].tolist()
    assert routes.to_pylist() == closest[:, :2].tolist()


def test_answering_a_batch_of_long_prompts_takes_little_memory_and_one_call_each(
    spark, udf_bodies
):
    asked = []

    def echo(prompt: str, temperature: float) -> str:
        asked.append(prompt[:3])
        return prompt[:3]

    generate_answers(make_df(spark, "prompt STRING", []), echo)
    names = [f"{number % 500:03}" for number in range(1_000)]
    prompts = pa.array([name + TEXT * 80 for name in names])
    with at_most(10):
        replies = pa.concat_arrays(list(udf_bodies["complete_all"](iter([prompts]))))
    assert replies.field("answer").to_pylist() == names
    assert sorted(asked) == names[:500]


def test_reading_a_full_batch_of_atom_feeds_takes_little_memory(udf_bodies):
    parse_atom_entries(col("body"))
    bodies = pa.array(
        [make_atom_feed(f"<summary>{TEXT * 10}</summary>"), None] * (ROWS // 2)
    )
    with at_most(10):
        feeds = udf_bodies["read_atom"](bodies)
    assert [entries and entries[0]["summary"] for entries in feeds.to_pylist()] == [
        TEXT * 10,
        None,
    ] * (ROWS // 2)


def test_searching_a_full_tile_takes_little_memory_and_breaks_ties_across_portions(
    matrix,
):
    documents = pa.table(
        {
            "doc_id": np.arange(2 * ROWS)[::-1],
            "vector": from_matrix(np.vstack([matrix, matrix])),
        }
    )
    search = _TopKAccumulator(
        pa.table({"query_id": np.arange(100), "vector": from_matrix(matrix[:100])}),
        1,
        (),
    )
    with at_most(20):
        search.offer(documents)
    assert search.best.sort_by("query_id")["doc_id"].to_pylist() == [
        ROWS - 1 - place for place in range(100)
    ]


def test_a_tile_of_several_portions_answers_every_query(spark, matrix):
    numbers = np.arange(2_100)
    columns = {
        "doc_id": numbers,
        "vector": from_matrix(matrix[numbers, :16]),
        "cell": np.minimum(numbers, 2),
    }
    rows = spark.createDataFrame(pa.table(columns))
    hits = search_cells(
        rows.filter("cell != 0").withColumnRenamed("doc_id", "query_id"),
        rows.filter("cell != 1"),
        1,
    )
    assert collect_sorted_tuples(rank_hits(hits, 1), "query_id", "doc_id") == [
        (number, number) for number in range(2, 2_100)
    ]


def test_comparing_a_full_batch_of_vectors_takes_little_memory(udf_bodies, matrix):
    cosine(col("old"), col("new"))
    old = pa.concat_arrays(
        [from_matrix(matrix[:-1]), pa.nulls(1, pa.list_(pa.float32()))]
    )
    new = from_matrix(-matrix)
    with at_most(20):
        scores = udf_bodies["row_cosine"](old, new)
    assert scores.to_pylist() == [pytest.approx(-1)] * (ROWS - 1) + [None]
