"""Group texts into stories: connected components of texts linked by shared URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from articleflow.functions.articles import has_url
from articleflow.scaling.components import connected_components
from articleflow.scaling.scratch import materialize
from articleflow.scaling.skew import join_salted


def group_versions_into_stories(articles: DataFrame) -> DataFrame:
    """Return each text's ``n_urls``, ``story_key`` (the smallest ``doc_key`` in its story) and ``story_size``."""
    doc_urls = materialize(
        articles.select("doc_key", when(has_url(), col("url")).alias("url")).distinct()
    )
    # Link each text to the smallest doc_key for its URL instead of generating all pairwise edges.
    url_roots = doc_urls.groupBy("url").agg(
        F.min("doc_key").alias("parent"), count("*").alias("texts")
    )
    edges = join_salted(
        doc_urls, url_roots.filter(col("texts") > 1), ["url"], ["doc_key"]
    )
    components = connected_components(
        edges.select(col("doc_key").alias("node"), "parent")
    )

    story_sizes = components.groupBy("parent").agg((count("*") + 1).alias("story_size"))
    story_members = join_salted(
        components, story_sizes, ["parent"], ["node"]
    ).unionByName(story_sizes.withColumn("node", col("parent")))
    url_counts = doc_urls.groupBy("doc_key").agg(count("url").alias("n_urls"))
    return url_counts.join(
        story_members.withColumnRenamed("node", "doc_key"), "doc_key", "left"
    ).select(
        "doc_key",
        "n_urls",
        coalesce("parent", "doc_key").alias("story_key"),
        coalesce("story_size", lit(1)).alias("story_size"),
    )
