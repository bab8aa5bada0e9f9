"""Command registration and option help text for the articleflow CLI."""

from collections.abc import Sequence

from articleflow.cli import answer, collect, index, monitor, report, train
from articleflow.cli.runner import build_parser, run_command

OPTIONS = {
    "backlog": "store of the articles that wait to be served",
    "cells": "search approximately through the cells in this store, which are built or updated first; else exactly",
    "checkpoint": "the stream's checkpoint folder; reuse it to resume",
    "classifier": "store written by train, or a Parquet table of classifier units",
    "close_after_hours": "bound the state by ignoring rows whose period ended longer ago than this; else all count",
    "connector": "es://host:port/index; without it the documents are stored as JSON lines",
    "corpus": "labelled texts, as Parquet or with --csv as CSV files",
    "csv": "read the corpus as CSV",
    "data": "folder that holds the input tables as <table>.parquet",
    "documents": "Parquet table or folder in the shape of article_index; streams also follow the store of an index",
    "encoder": "Parquet table of token vectors, 'hashing', or onnx:<folder>",
    "every": "keep running with this trigger interval, such as '1 minute'; else stop when the input is used up",
    "feeds": "Parquet table of subscriptions: feed_id, feed_kind, url",
    "fetches": "Parquet table or folder in the shape of feed_fetches",
    "headers": "JSON file with the headers to send, such as an access key, under the name of each host",
    "horizon_hours": "the longest gap within a run of repeats",
    "index": "store of the search index",
    "indexer": "folder of a StringIndexerModel saved by MLlib",
    "json_lines": "read the lines from text files, one envelope per line",
    "kind": "which feeds to poll: atom or news",
    "lateness_hours": "how long past the horizon a text is remembered for late records",
    "lines": "folder of envelopes, as Parquet in the shape of envelope_lines",
    "max_pages": "serve at most this many envelopes in this run",
    "model": "name of the language model at --model-url",
    "model_url": "base address of a chat completions API, with its key in MODEL_API_KEY; else the context is quoted",
    "name": "a name from list-queries",
    "network": "folder of a MultilayerPerceptronClassificationModel saved by MLlib",
    "once": "poll once instead of on the schedule of the feed kind",
    "outbox": "store written by serve-backlog or pack-atom-polls",
    "output": "where the result is stored",
    "phrase": "find the question's words as one unbroken phrase",
    "postings": "store written by build-postings",
    "questions": "Parquet table in the shape of search_requests",
    "report": f"of the index: {', '.join(report.INDEX_REPORTS)}; of the topic: {', '.join(report.TOPIC_REPORTS)}",
    "stopwords": "Parquet table of token vectors that marks the stopwords, if the encoder does not",
    "store": "any store that a command wrote",
    "table": "show rows of this table",
    "terms": "Parquet table in the shape of search_terms",
    "topic": "kafka://host:port/name, or a folder",
    "turns": "Parquet folder in the shape of chat_turns",
    "update": "keep the stored centres, and add only the documents that were indexed since",
    "uploads": "Parquet table or folder in the shape of manual_uploads",
}


def main(arguments: Sequence[str] | None = None) -> None:
    modules = collect, index, train, answer, report, monitor
    description = "Collect, enrich, index and search articles on Spark."
    run_command(build_parser("articleflow", description, modules, OPTIONS), arguments)
