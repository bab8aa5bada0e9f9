"""Exact deduplication using an extendible hash index (Fagin et al. 1979) on shared storage.

The index consists of two Parquet tables. The *directory* maps the leading bits of a text's hash key to a
bucket, which covers a range of keys. The *buckets* hold one entry per distinct text; hash collisions are
resolved by chaining and byte comparison. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    explode,
    inline,
    lit,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
)

from articleflow.llm.corpus import ceil_div, hash_bucket, drop_documents, select_texts
from articleflow.scaling.bounded import bloom_prefilter
from articleflow.scaling.scratch import materialize, new_scratch_location
from articleflow.scaling.skew import join_salted, get_shuffle_partitions

KEY_BITS = 60
MAX_KEYS_PER_BUCKET = 4_096
# Maximum directory depth to broadcast (2^18 slots of three numbers each). Deeper directories use a salted join.
BROADCAST_DEPTH = 18
# Doublings allowed beyond those needed for uniformly distributed keys. Past this limit, buckets may overflow.
MAX_EXTRA_DOUBLINGS = 4


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces, the common case, are not rewritten."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@dataclass(frozen=True)
class HashDirectory:
    """Maps each of ``2 ** depth`` slots to a ``bucket`` (identified by its lowest key) and its ``local_depth``."""

    slots: DataFrame
    depth: int
    key_bits: int

    def locate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Look up each row's ``key`` and add its ``bucket``."""
        with_slot = df.withColumn("slot", shiftright("key", self.key_bits - self.depth))
        buckets = self.slots.select("slot", "bucket")
        if self.depth <= BROADCAST_DEPTH:
            return with_slot.join(broadcast(buckets), "slot").drop("slot")
        return join_salted(with_slot, buckets, ["slot"], [salt_col]).drop("slot")


def _find_overflowing_buckets(
    keys: DataFrame, key_bits: int, bucket_keys: int
) -> DataFrame:
    """Return the buckets at each depth that would hold more than ``bucket_keys`` distinct keys."""
    max_depth = min(
        key_bits - 1,
        ceil_div(keys.count(), bucket_keys).bit_length() + MAX_EXTRA_DOUBLINGS,
    )

    def bucket_at(depth: int) -> Column:
        return shiftleft(shiftright("key", key_bits - depth), key_bits - depth)

    leaf_counts = keys.groupBy(bucket_at(max_depth).alias("key")).count()
    ancestors = [
        struct(lit(d).alias("local_depth"), bucket_at(d).alias("bucket"))
        for d in range(max_depth + 1)
    ]
    by_bucket = leaf_counts.select("count", inline(array(*ancestors))).groupBy(
        "local_depth", "bucket"
    )
    return materialize(
        by_bucket.agg((F.sum("count") > bucket_keys).alias("splits")).filter("splits")
    )


def grow_directory(
    keys: DataFrame, location: str, key_bits: int, bucket_keys: int
) -> HashDirectory:
    """Build the directory, starting from one bucket and doubling while any bucket overflows.

    Each doubling turns every slot into two that point to the same bucket. An overflowing bucket
    is instead split on the next key bit, and each slot points to one half.
    """
    overflowing = _find_overflowing_buckets(keys, key_bits, bucket_keys)
    depth = overflowing.agg(coalesce(F.max("local_depth") + 1, lit(0))).first()[0]
    first_slot = (
        col("id").alias("slot"),
        lit(0).alias("local_depth"),
        col("id").alias("bucket"),
    )
    slots = keys.sparkSession.range(1, numPartitions=1).select(*first_slot)
    for doubling in range(1, depth + 1):
        doubled = slots.join(overflowing, ["local_depth", "bucket"], "left").withColumn(
            "bit", explode(lit([0, 1]))
        )
        is_split = col("splits").isNotNull().cast("int")
        slots = doubled.select(
            (2 * col("slot") + col("bit")).alias("slot"),
            (col("local_depth") + is_split).alias("local_depth"),
            (
                col("bucket")
                + shiftleft((is_split * col("bit")).cast("long"), key_bits - doubling)
            ).alias("bucket"),
        )
    return HashDirectory(_write_and_reload(slots, location), depth, key_bits)


def _with_collision_bytes(
    doc_hashes: DataFrame, key_counts: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add normalized ``bytes`` for documents that share a hash key. A Bloom filter skips other texts in the scan."""
    with_counts = materialize(
        join_salted(
            doc_hashes, key_counts.filter(col("count") > 1), ["key"], ["doc_id"], "left"
        )
    )
    colliding = with_counts.filter(col("count").isNotNull())
    unique = with_counts.filter(col("count").isNull())
    colliding_texts = bloom_prefilter(texts, colliding.select("doc_id")).join(
        colliding, "doc_id"
    )
    with_bytes = colliding_texts.select(
        *doc_hashes.columns, normalize_whitespace("text").cast("binary").alias("bytes")
    )
    return materialize(with_bytes).unionByName(
        unique.drop("count"), allowMissingColumns=True
    )


def _deduplicate_buckets(
    probes: DataFrame, directory: HashDirectory, location: str
) -> DataFrame:
    """Deduplicate each bucket in a single task, chaining distinct texts that share a key.

    To limit skew, duplicates are pre-aggregated into at most one row per shuffle partition, so a
    single task never receives every copy of a frequent text.
    """
    partial_aggs = probes.groupBy(
        "key",
        "bytes",
        hash_bucket(get_shuffle_partitions(probes), "doc_id").alias("parcel"),
    ).agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    partitioned = directory.locate(partial_aggs, "parcel").repartition("bucket")
    entries = partitioned.groupBy("bucket", "key", "bytes").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("keep_id")
    return _write_and_reload(
        entries.withColumn("link", row_number().over(chain_window) - 1), location
    )


def find_exact_duplicates(
    docs: DataFrame,
    location: str | None = None,
    bucket_keys: int = MAX_KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the smallest ID in each group as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized
    text's ``text_sha256``. The index is written to a new directory at ``location``, by default under the
    shared scratch directory. The hash key is the first ``key_bits`` bits of the digest. Texts that share a
    key are compared byte by byte, so the result does not depend on ``key_bits`` or ``bucket_keys``.
    Texts with a unique key need no comparison, so their bytes are not stored.

    Null text is treated as empty, and texts are never truncated. See ``corpus.select_texts`` for the handling
    of null IDs, duplicate IDs and extra columns. Empty input produces no rows and a single-bucket index.
    """
    if not 1 <= key_bits <= KEY_BITS or bucket_keys < 1:
        raise ValueError(
            f"key_bits must be from 1 to {KEY_BITS}, and bucket_keys at least 1"
        )
    location = location or new_scratch_location(docs.sparkSession, "hash-index")
    texts = select_texts(docs)
    key = shiftright(
        conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long"),
        KEY_BITS - key_bits,
    )
    doc_hashes = materialize(
        texts.select(
            "doc_id", sha2(normalize_whitespace("text"), 256).alias("text_sha256")
        ).withColumn("key", key)
    )
    key_counts = materialize(doc_hashes.groupBy("key").count())
    probes = _with_collision_bytes(doc_hashes, key_counts, texts)

    directory = grow_directory(
        key_counts, f"{location}/directory", key_bits, bucket_keys
    )
    entries = _deduplicate_buckets(probes, directory, f"{location}/buckets")

    # Join on a struct for null-safe equality, since ``bytes`` is null for unique keys.
    join_key = struct("bucket", "key", "bytes").alias("entry")
    matched = join_salted(
        directory.locate(probes, "doc_id").select("doc_id", "text_sha256", join_key),
        entries.select(join_key, "keep_id", "group_size"),
        ["entry"],
        ["doc_id"],
    )
    is_kept = col("doc_id") == col("keep_id")
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, location: str | None = None) -> DataFrame:
    """Drop the duplicates identified by ``find_exact_duplicates``, preserving all columns."""
    return drop_documents(
        docs, find_exact_duplicates(docs, location).filter(~col("kept"))
    )
