"""CLI entry point: ``python -m articleflow.llm --help``. This file can also be run with ``spark-submit``."""

from collections.abc import Sequence

from articleflow.cli.runner import build_parser, run_command
from articleflow.llm import commands

OPTIONS = {
    "archives": "folder of .wacz or .zip files",
    "capacity": "the most tokens in a sequence",
    "documents": "Parquet table with doc_id and text",
    "embeddings": "Parquet table with vec_id and embedding",
    "encoded": "Parquet table with doc_id and ids",
    "index": "keep the hash index in this new folder",
    "k": "results per query",
    "labels": "Parquet table with doc_id and toxic, 0 or 1",
    "max_distance": "the most bits in which linked fingerprints differ",
    "min_documents": "a line goes once this many documents hold it",
    "model": "SentencePiece model file on this machine",
    "output": "a new location for the result",
    "pages": "Parquet table with page_id, url and html",
    "queries": "Parquet table with vec_id and embedding; a query never finds the row with its own id",
    "reject": "write the documents that the model accepts instead of the scores",
    "restore": "give each revisit its original's payload; this reads all records, since that may be any of them",
    "scorer": "model file written by train-toxicity",
    "shards": "the number of shards",
    "slices": "index written by index-vectors",
    "stratum": "the column whose mixture every shard keeps",
    "tokenizer": "tokenizer file, as JSON, on this machine",
    "url_pattern": "read only the records whose URL holds a match of this regular expression",
    "window": "the fewest bytes that count as a repeated passage",
}


def main(arguments: Sequence[str] | None = None) -> None:
    description = "Prepare training data for language models on Spark."
    run_command(
        build_parser("articleflow.llm", description, [commands], OPTIONS), arguments
    )


if __name__ == "__main__":
    main()
