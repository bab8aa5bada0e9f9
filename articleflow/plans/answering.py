"""Batch question answering over the index with retrieval-augmented generation (RAG)."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articleflow.functions.expressions import deterministic_uniform
from articleflow.functions.text import doc_key
from articleflow.operators.answers import (
    ANSWER_PROMPT,
    Generator,
    generate_answers,
    render_prompt,
    with_context,
)
from articleflow.operators.approximate_search import (
    nearest_in_cells,
    build_search_index,
)
from articleflow.operators.embedding import Encoder
from articleflow.operators.vector_cells import VectorCells
from articleflow.operators.vector_search import (
    HIT_COLUMNS,
    DEFAULT_TOP_K,
    nearest,
    filter_valid_vectors,
)
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted, repartition_by_keys
from articleflow.sources.index import (
    read_documents_with_search_ids,
    require_matching_encoder,
)
from articleflow.sources.store import Store, publish_table

ANSWERS = "answers"
COMPLETIONS = "completions"
PROMPTS_PER_COMMIT = 100_000


@dataclass(frozen=True)
class Retriever:
    """Retrieves the ``k`` nearest ``(doc_id, text, vector)`` documents for each ``(query_id, question)`` row.

    Search is exact regardless of the number of questions, unless the retriever was created by ``approximate``.
    """

    documents: DataFrame
    encoder: Encoder
    k: int = DEFAULT_TOP_K
    cells: VectorCells | None = None

    @classmethod
    def of_index(
        cls, spark: SparkSession, location: str, encoder: Encoder
    ) -> "Retriever":
        """Create a retriever over a stored index, with ids from ``sources.index.read_documents_with_search_ids``."""
        index = Store(spark, location)
        require_matching_encoder(index, encoder.describe())
        return cls(
            read_documents_with_search_ids(index).select(
                "doc_id", "text", "vector", "category"
            ),
            encoder,
        )

    def approximate(self, cells: VectorCells | None = None) -> "Retriever":
        """Return an approximate retriever. Uses the given ``cells`` of these documents, or eagerly builds them once."""
        return replace(
            self, cells=cells or build_search_index(self._searchable(), self.k)
        )

    def _searchable(self) -> DataFrame:
        return filter_valid_vectors(
            self.documents.select("doc_id", "vector"), self.encoder.dims
        )

    def hits(self, questions: DataFrame) -> DataFrame:
        """Return materialized ``(query_id, rank, doc_id, score)`` hits. Fully out-of-vocabulary questions get none."""
        embedded = filter_valid_vectors(
            self.encoder.embed(questions.select("query_id", "question"), "question"),
            self.encoder.dims,
        )
        if self.cells:
            return nearest_in_cells(embedded, self.cells, self.k)
        return materialize(
            nearest(embedded, self._searchable(), self.k).select(*HIT_COLUMNS)
        )

    def prompts(self, questions: DataFrame, template: str = ANSWER_PROMPT) -> DataFrame:
        """Add ``doc_ids``, ``context`` and ``prompt`` to every question. The questions are scanned twice."""
        questions_with_context = with_context(
            questions, self.hits(questions), self.documents
        )
        return questions_with_context.withColumn("prompt", render_prompt(template))


def answer(
    questions: DataFrame, retriever: Retriever, llm_client: Generator
) -> DataFrame:
    """Return each question with its retrieved documents, its prompt, and an ``answer`` or ``error``."""
    return generate_answers(
        repartition_by_keys(retriever.prompts(questions), "query_id"), llm_client
    )


def answer_questions(
    questions: DataFrame, retriever: Retriever, llm_client: Generator, location: str
) -> DataFrame:
    """Write each question's answer with its supporting documents, overwriting previous answers."""
    return publish_table(location, ANSWERS, answer(questions, retriever, llm_client))


def complete_prompts(
    prompts: DataFrame,
    llm_client: Generator,
    location: str,
    prompts_per_commit: int = PROMPTS_PER_COMMIT,
) -> DataFrame:
    """Generate and store completions, adding an ``answer`` or ``error`` to each ``(query_id, prompt)`` row.

    Prompts are deduplicated before sending. Completions are committed in batches of about ``prompts_per_commit``,
    so an interrupted run loses at most one batch, and a rerun sends only new or previously failed prompts.
    """
    store = Store(prompts.sparkSession, location)
    keyed_prompts = materialize(prompts.withColumn("prompt_key", doc_key("prompt")))
    completed = store.read(COMPLETIONS, "prompt_key STRING, answer STRING").filter(
        col("answer").isNotNull()
    )
    distinct = keyed_prompts.select("prompt_key", "prompt").dropDuplicates(
        ["prompt_key"]
    )
    unanswered = distinct.join(completed, "prompt_key", "left_anti").withColumn(
        "draw", deterministic_uniform("prompt_key")
    )
    pending = materialize(unanswered.sortWithinPartitions("draw"))
    n_batches = max(1, math.ceil(pending.count() / prompts_per_commit))
    for batch_id in range(n_batches):
        batch = pending.filter(
            (col("draw") > batch_id / n_batches)
            & (col("draw") <= (batch_id + 1) / n_batches)
        )
        completions = generate_answers(
            repartition_by_keys(batch, "prompt_key"), llm_client
        ).drop("prompt", "draw")
        store.upsert(COMPLETIONS, completions, ["prompt_key"])
        store.merge_small_folders()
        store.commit()
    return join_salted(
        keyed_prompts, store.read(COMPLETIONS), ["prompt_key"], ["query_id"]
    ).drop("prompt_key")
