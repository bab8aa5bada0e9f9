"""Build prompts from retrieved documents and generate answers with an LLM."""

import hashlib
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from string import Formatter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    sort_array,
    struct,
)

from articleflow.scaling.portions import iter_chunks
from articleflow.scaling.skew import join_salted

TEMPERATURE = 0.0
DOCUMENT_SEPARATOR = "\n\n"
OFF_CONTEXT_FLAG = "[not from the context]"
ANSWER_PROMPT = (
    "Answer the question from the context. "
    f"If your answer does not use the context, begin it with {OFF_CONTEXT_FLAG}.\n\n"
    "Context:\n{context}\n\nQuestion:\n{question}\n\nAnswer:"
)
HISTORY_PROMPT = "Question: {question}\nContext: {context}\nChat History: {history}"


class Generator(Protocol):
    """A language model client. Must be serializable and thread-safe, as executors call it from multiple threads."""

    def __call__(self, prompt: str, temperature: float) -> str: ...


def quote_context(prompt: str, temperature: float) -> str:
    """Answer an ``ANSWER_PROMPT`` with the most relevant sentence in its context. Serves as an offline LLM stub."""
    context, _, question = (
        prompt.partition("Context:\n")[2]
        .removesuffix("\n\nAnswer:")
        .rpartition("\n\nQuestion:\n")
    )
    question_words = set(re.findall(r"\w+", question.lower()))
    sentences = [
        sentence.strip()
        for sentence in re.split(r"\n|(?<=[.!?]) ", context)
        if sentence.strip()
    ]
    if not sentences:
        return f"{OFF_CONTEXT_FLAG} Nothing in the index bears on this question."
    return max(
        sentences,
        key=lambda sentence: len(
            question_words.intersection(re.findall(r"\w+", sentence.lower()))
        ),
    )


def with_context(
    queries: DataFrame, hits: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add ``doc_ids`` in rank order and their concatenated texts as ``context`` to each query.

    Both columns are empty for queries without hits. ``hits`` is scanned twice.
    """
    hit_texts = join_salted(
        hits.drop("score"), documents.select("doc_id", "text"), ["doc_id"], ["query_id"]
    )
    ranked_docs = sort_array(collect_set(struct("rank", "doc_id", "text")))
    joined = queries.join(
        hit_texts.groupBy("query_id").agg(ranked_docs.alias("found")),
        "query_id",
        "left",
    )
    return joined.withColumns(
        {
            "doc_ids": coalesce("found.doc_id", array()),
            "context": concat_ws(DOCUMENT_SEPARATOR, "found.text"),
        }
    ).drop("found")


def render_prompt(template: str = ANSWER_PROMPT) -> Column:
    """Replace each ``{name}`` placeholder in the template with that column's value, or an empty string if null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [lit(literal), col(name)] if name else [lit(literal)]
    return concat_ws("", *parts)


def _complete(client: Generator, prompt: str) -> dict:
    try:
        answer = client(prompt, temperature=TEMPERATURE)
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}
    return (
        {"answer": answer}
        if isinstance(answer, str)
        else {"error": "The generator returned no text"}
    )


def generate_answers(
    prompts: DataFrame, client: Generator, max_concurrency: int = 4
) -> DataFrame:
    """Add an ``answer`` or ``error`` for each row's ``prompt``, with up to ``max_concurrency`` parallel calls per task.

    Recomputing the result calls the LLM again, so materialize it before use.
    """

    @arrow_udf("answer STRING, error STRING")
    def complete_prompts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        response_type = pa.struct([("answer", pa.string()), ("error", pa.string())])
        with ThreadPoolExecutor(max_concurrency) as pool:
            for batch in batches:
                # At temperature 0, duplicate prompts can share a response. Key by digest to avoid retaining prompts.
                response_cache = {}
                for (chunk,) in iter_chunks(batch):
                    texts = chunk.to_pylist()
                    keys = [
                        text and hashlib.sha256(text.encode()).digest()
                        for text in texts
                    ]
                    cache_misses = {
                        key: text
                        for key, text in zip(keys, texts)
                        if key not in response_cache
                    }
                    response_cache.update(
                        zip(
                            cache_misses,
                            pool.map(
                                lambda prompt: _complete(client, prompt),
                                cache_misses.values(),
                            ),
                        )
                    )
                    yield pa.array([response_cache[key] for key in keys], response_type)

    responses = prompts.select(
        "*", complete_prompts.asNondeterministic()("prompt").alias("reply")
    )
    return responses.select(*prompts.columns, "reply.*")
