"""Per-author statistics for indexed documents. The ``author`` field is a byline of comma-separated names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    trim,
    unhex,
    xxhash64,
)

from articleflow.functions.articles import category_label
from articleflow.functions.expressions import elements_after
from articleflow.functions.text import doc_key
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import first_per_group, join_salted, repartition_by_keys
from articleflow.schemas import NO_PUBLISHER


def parse_author_names(byline: Column | str = "author") -> Column:
    """Parse a byline into a sorted array of distinct names, excluding blanks and placeholders."""
    names = transform(split(byline, ", "), lambda name: trim(name))
    return sort_array(array_except(names, lit(["", NO_PUBLISHER])))


def author_profiles(documents: DataFrame) -> DataFrame:
    """Return each author's distinct text and coauthor counts, main category, and first and last arrival times."""
    digest = unhex(doc_key("text"))
    doc_cols = (
        parse_author_names().alias("names"),
        digest.alias("digest"),
        category_label().alias("category"),
    )
    parsed_docs = materialize(documents.select(*doc_cols, "kafka_timestamp"))
    author_docs = parsed_docs.withColumn("author", explode("names"))
    activity = author_docs.groupBy("author").agg(
        count_distinct("digest").alias("articles"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    category_counts = author_docs.groupBy(
        "author", col("category").alias("main_category")
    ).count()
    return (
        activity.join(
            first_per_group(
                category_counts, ["author"], [-col("count"), "main_category"]
            ),
            "author",
        )
        .join(_count_coauthors(parsed_docs.select("names").distinct()), "author")
        .select(
            "author",
            "articles",
            "coauthors",
            "main_category",
            "first_seen",
            "last_seen",
        )
    )


def _count_coauthors(bylines: DataFrame) -> DataFrame:
    """Count distinct coauthors per ``author``, given distinct, sorted ``names`` arrays.

    To avoid generating every author pair, authors with identical sets of bylines are grouped into a *team*
    (e.g. the members of a large collaboration, or names unique to one paper), and teams are paired instead.
    Team pairs can far outnumber authors, so bylines and teams get numeric IDs, kept stable by ``materialize``.
    """
    row_id = monotonically_increasing_id()
    exploded = materialize(
        bylines.withColumn("byline", row_id).select(
            "byline", explode("names").alias("author")
        )
    )
    # Compute a 128-bit fingerprint of each author's set of bylines without collecting the set.
    fingerprint = (
        bit_xor(xxhash64(lit(half), "byline")).alias(half) for half in ("high", "low")
    )
    author_fingerprints = exploded.groupBy("author").agg(*fingerprint)
    # All members of a team share a byline, so their names fit in a single row.
    grouped_authors = author_fingerprints.groupBy("high", "low").agg(
        collect_list("author").alias("names")
    )
    teams = materialize(grouped_authors.select(row_id.alias("team"), "names"))
    representatives = teams.select(
        "team", size("names").alias("size"), array_min("names").alias("author")
    )
    totals = _sum_coauthor_team_sizes(
        join_salted(exploded, representatives, ["author"], ["byline"]).drop("author")
    )
    coauthor_count = (size("names") - 1 + coalesce("others", lit(0))).alias("coauthors")
    return teams.join(totals, "team", "left").select(
        explode("names").alias("author"), coauthor_count
    )


def _sum_coauthor_team_sizes(team_bylines: DataFrame) -> DataFrame:
    """For each ``team`` that shares a ``byline`` with other teams, sum the ``size`` of those distinct teams.

    Each unordered pair is generated as one row, which contributes to both teams' totals.
    """
    team_pairs = (
        repartition_by_keys(team_bylines, "byline")
        .groupBy("byline")
        .agg(sort_array(collect_list(struct("team", "size"))).alias("teams"))
        .select("teams", posexplode("teams").alias("place", "own"))
        .select(
            "own.team",
            "own.size",
            inline(elements_after("teams", "place")).alias("met", "met_size"),
        )
        .distinct()
    )
    both_directions = stack(lit(2), "team", "met_size", "met", "size").alias(
        "team", "others"
    )
    return (
        team_pairs.select(both_directions)
        .groupBy("team")
        .agg(F.sum("others").alias("others"))
    )
