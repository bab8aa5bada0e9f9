"""Queries that run each operator on a full input table with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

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
from articleflow.llm.vocabulary import resolve_vocabulary_path
from articleflow.scaling.scratch import materialize, new_scratch_location
from articleflow.sources.tables import table_location

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 8
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        table_location(data_dir, table)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives, read them back by byte range, and return payload sizes and digests."""
    archives = web_archives.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_location(spark, "archives")
    )
    records = web_archives.read_records(web_archives.locate_records(archives))
    payload = col("payload")
    metrics = {
        "payload_bytes": length(payload).cast("long"),
        "payload_digest": web_archives.payload_digest(payload),
    }
    summaries = records.withColumns(metrics).select(
        "record_id", "record_type", "refers_to", "page_id", *metrics
    )
    is_revisit = col("record_type") == "revisit"
    return web_archives.resolve_revisits(materialize(summaries)).select(
        "page_id",
        *(
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in metrics
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with balanced row counts, stratified by source."""
    text = coalesce("text", lit("")).cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    sharded_docs = sharding.assign_shards(doc_stats, NUM_SHARDS)
    return sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces.tokenize_into_pieces(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and return the digest of each remaining text."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and identify the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained with one third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_with_holdout(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs earlier and return the digest of each remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.mark_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(suffix_dedup.remove_spans(whole_characters=False), 256).alias(
            "kept_sha256"
        ),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and report whether decoding restores the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL),
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHashes (three-word shingles) are within Hamming distance 2."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the 20 other vectors with the highest quantized inner product."""
    vectors = materialize(
        bit_slices.quantize(read_table(spark, data_dir, "embeddings"))
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return bit_slices.top_k(
        bit_slices.build_index(vectors), query_vectors, NUM_NEIGHBOURS
    )
