"""The queue of articles waiting to be served, ordered by ``seq``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit

from articleflow.functions.expressions import floor_div
from articleflow.operators.feeds import explode_payload_articles
from articleflow.scaling.running import with_row_index, with_running_aggregates

PAGE_SIZE = 10


def assign_backlog_sequence(backlog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Explode ``feeds`` payloads into articles with consecutive ``seq`` values after the backlog's maximum.

    Only the payload sizes are sorted, in order of receipt. ``payloads`` is scanned more than once.
    """
    max_seq = backlog.agg(coalesce(F.max("seq"), lit(-1))).first()[0]
    sizes = payloads.select(
        "received_at", "origin_id", array_size("articles").alias("size")
    ).dropna()
    end_offsets = with_running_aggregates(
        sizes, [], ["received_at", "origin_id"], end=("sum", col("size"))
    )
    start_offsets = end_offsets.select(
        "origin_id", (col("end") - col("size") + (max_seq + 1)).alias("start")
    )
    articles = explode_payload_articles(payloads).join(start_offsets, "origin_id")
    return articles.withColumn("seq", col("start") + col("position")).drop("start")


def paginate_backlog(
    backlog: DataFrame, cursor: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Skip the first ``cursor`` articles in ``seq`` order and assign the rest a zero-based ``page``."""
    positions = with_row_index(backlog.select("seq"), [], ["seq"], "place").filter(
        col("place") >= cursor
    )
    return backlog.join(
        positions.select(
            "seq", floor_div(col("place") - cursor, page_size).alias("page")
        ),
        "seq",
    )
