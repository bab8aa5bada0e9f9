"""From raw documents to packed training sequences: drop toxic texts, copies and repeated passages, then pack.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT``, or use ``spark-submit`` with the same arguments. ``DATA_DIR`` contains
the ``documents`` and ``labels`` tables, and the ``TOKENIZER_DIR`` environment variable points to the tokenizer folder.
With ``--work-dir``, each stage's output is checkpointed, and an interrupted run resumes after the last completed stage.

Every stage treats null text as empty, drops rows with a null ``doc_id``, deduplicates by ``doc_id``, and
returns no rows for empty input. All stages except the last preserve their input columns.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from articleflow import files
from articleflow.llm import (
    exact_dedup,
    packing,
    simhash,
    suffix_dedup,
    token_pieces,
    toxicity,
)
from articleflow.llm.queries import PACKING_TOKENIZER, read_table
from articleflow.llm.vocabulary import resolve_vocabulary_path
from articleflow.scaling.scratch import materialize, scratch_scope
from articleflow.session import build_session
from articleflow.sources.tables import table_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and drop the documents it flags (none without training labels)."""
    return toxicity.reject_toxic(
        docs, toxicity.train_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance at most 2), keeping the smallest ID in each connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that also occurs earlier, along with any character that the removal splits.

    Modified documents get an updated ``n_chars`` and are dropped if they become empty. Others are unchanged.
    """
    return suffix_dedup.remove_repeats(docs, window=100)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum and its position in a 2048-token sequence."""
    pieces = token_pieces.tokenize_into_pieces(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _read_or_create_file(spark: SparkSession, location: str, text: str) -> str:
    """Return the contents of a small file, first creating it with ``text`` if it does not exist."""
    if not files.exists(spark, location):
        files.write_text_atomically(
            spark, location, f"{location}.{uuid.uuid4().hex}.draft", text
        )
    return files.read_text(spark, location)


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, checkpointing each stage in ``work_dir`` and skipping completed stages.

    Each stage attempt writes to its own folder, and the stage's ``finished`` marker file records the committed attempt.
    Raises ``ValueError`` if ``work_dir`` was built from input tables with a different location or size.
    """
    table_paths = [table_location(sf_dir, table) for table in ("documents", "labels")]
    manifest = "".join(
        f"{files.get_size_bytes(spark, path)} {path}\n" for path in table_paths
    )
    if _read_or_create_file(spark, f"{work_dir}/inputs", manifest) != manifest:
        raise ValueError(f"{work_dir} holds the results for other input tables")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        attempt_id = uuid.uuid4().hex
        if not files.exists(spark, f"{stage_dir}/finished"):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{attempt_id}")
        docs = spark.read.parquet(
            f"{stage_dir}/{_read_or_create_file(spark, f'{stage_dir}/finished', attempt_id)}"
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result, to resume from",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        pieces = (
            resume(spark, args.data_dir, args.work_dir)
            if args.work_dir
            else run(spark, args.data_dir)
        )
        packing.assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
