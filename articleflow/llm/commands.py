"""Command entry points for the LLM operators. Each reads Parquet and writes its output to a new location."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from articleflow import files
from articleflow.llm import (
    bit_slices,
    exact_dedup,
    line_dedup,
    packing,
    sentence_pieces,
    sharding,
    simhash,
    suffix_dedup,
    token_pieces,
    toxicity,
    web_archives,
)
from articleflow.llm.corpus import replace_texts
from articleflow.scaling.scratch import materialize


def _write(df: DataFrame, output: str) -> str:
    df.write.parquet(output)
    return f"Wrote {df.sparkSession.read.parquet(output).count()} rows to {output}"


def write_archives(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives, deduplicating payloads."""
    manifest_df = web_archives.write_archives(spark.read.parquet(pages), output)
    return manifest_df.agg(
        count("*").alias("archives"), F.sum("records").alias("records")
    )


def read_archives(
    spark: SparkSession,
    archives: str,
    output: str,
    url_pattern: str | None = None,
    restore: bool = False,
) -> str:
    """Read records from ZIP-packaged web archives, optionally fetching only the byte ranges of matching URLs."""
    manifest_path = f"{archives}/manifest"
    has_manifest = files.exists(spark, manifest_path)
    archives_df = (
        spark.read.parquet(manifest_path)
        if has_manifest
        else web_archives.list_archives(spark, archives)
    )
    url_filter = col("url").rlike(url_pattern) if url_pattern else lit(True)
    ranges = web_archives.locate_records(archives_df)
    if restore:
        records = web_archives.restore_payloads(
            materialize(web_archives.read_records(ranges))
        )
    else:
        # Ranges of unindexed ZIP members have a null URL. Read them too, since they may contain matches.
        records = web_archives.read_records(
            ranges.filter(col("url").isNull() | url_filter)
        )
    return _write(records.filter(url_filter), output)


def train_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Train a toxicity model, save it as JSON, and return its confusion matrix on the held-out third of the labels."""
    docs = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels).select("doc_id", "toxic")
    model = toxicity.train_with_holdout(docs, labels_df)
    files.write_text_atomically(
        spark, output, f"{output}.{uuid.uuid4().hex}.draft", model.to_json()
    )
    predictions = toxicity.score(
        docs.filter(toxicity.is_held_out()).join(labels_df, "doc_id", "left_semi"),
        model,
    )
    return predictions.join(labels_df, "doc_id").groupBy("toxic", "predicted").count()


def score_toxicity(
    spark: SparkSession, documents: str, scorer: str, output: str, reject: bool = False
) -> str:
    """Score documents with a saved toxicity model, or filter out those predicted to be toxic."""
    transform = toxicity.reject_toxic if reject else toxicity.score
    model_json = files.read_text(spark, scorer)
    return _write(
        transform(
            spark.read.parquet(documents), toxicity.ToxicityModel.from_json(model_json)
        ),
        output,
    )


def dedup_exact(
    spark: SparkSession, documents: str, output: str, index: str | None = None
) -> str:
    """Deduplicate documents by whitespace-normalized text."""
    return _write(
        exact_dedup.drop_exact_duplicates(spark.read.parquet(documents), index), output
    )


def dedup_near(
    spark: SparkSession, documents: str, output: str, max_distance: int = 2
) -> str:
    """Remove near-duplicates, keeping one document per connected component of similar SimHash fingerprints."""
    return _write(
        simhash.drop_near_duplicates(
            spark.read.parquet(documents), max_distance=max_distance
        ),
        output,
    )


def dedup_lines(
    spark: SparkSession, documents: str, output: str, min_documents: int = 3
) -> str:
    """Remove boilerplate lines shared by many documents."""
    docs = spark.read.parquet(documents)
    cleaned = line_dedup.drop_shared_lines(docs, min_documents)
    return _write(replace_texts(docs, cleaned, col("n_dropped") > 0), output)


def dedup_passages(
    spark: SparkSession, documents: str, output: str, window: int = 100
) -> str:
    """Remove every passage that also occurs earlier in the corpus."""
    return _write(
        suffix_dedup.remove_repeats(spark.read.parquet(documents), window), output
    )


def encode(spark: SparkSession, documents: str, model: str, output: str) -> str:
    """Encode documents as SentencePiece token IDs."""
    return _write(sentence_pieces.encode(spark.read.parquet(documents), model), output)


def decode(spark: SparkSession, encoded: str, model: str, output: str) -> str:
    """Decode SentencePiece token IDs to text."""
    return _write(sentence_pieces.decode(spark.read.parquet(encoded), model), output)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    capacity: int = 2048,
) -> str:
    """Tokenize documents and pack them into training sequences."""
    pieces = token_pieces.tokenize_into_pieces(
        spark.read.parquet(documents), tokenizer, capacity
    )
    return _write(packing.assemble_sequences(packing.pack(pieces, capacity)), output)


def shard(
    spark: SparkSession,
    documents: str,
    shards: int,
    output: str,
    stratum: str = "source",
) -> None:
    """Write documents to evenly sized, stratified shards."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(documents), shards, stratum), output
    )


def index_vectors(spark: SparkSession, embeddings: str, output: str) -> str:
    """Build and save a reusable bit-sliced index for a table of vectors."""
    return _write(
        bit_slices.build_index(
            materialize(bit_slices.quantize(spark.read.parquet(embeddings)))
        ),
        output,
    )


def search(
    spark: SparkSession, slices: str, queries: str, output: str, k: int = 20
) -> str:
    """Find the exact top-k indexed vectors by quantized inner product for each query vector."""
    query_vectors = materialize(bit_slices.quantize(spark.read.parquet(queries)))
    return _write(
        bit_slices.top_k(
            spark.read.schema(bit_slices.INDEX_SCHEMA).parquet(slices), query_vectors, k
        ),
        output,
    )
