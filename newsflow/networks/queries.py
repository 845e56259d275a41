"""Queries on story clusters and the ticker co-mention graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsflow.inputs import InputReader
from newsflow.networks.centrality import compute_page_rank
from newsflow.networks.co_mentions import compute_co_mentions, build_co_mention_graph
from newsflow.networks.communities import find_communities
from newsflow.networks.stories import cluster_stories
from newsflow.operators.enrich import with_mentions


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL with its story's ID, first-seen time and URL count."""
    return cluster_stories(InputReader(spark, data_dir).articles)


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-mentioned ticker pairs and how much more often they co-occur than by chance."""
    return compute_co_mentions(with_mentions(InputReader(spark, data_dir).articles))


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed ticker's PageRank; `strength` counts its articles with a co-mention."""
    return compute_page_rank(_load_co_mention_graph(spark, data_dir)).select(
        col("node").alias("ticker"),
        "neighbours",
        F.round("strength").cast("long").alias("strength"),
        "centrality",
    )


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community of each listed ticker in the co-mention graph."""
    return find_communities(_load_co_mention_graph(spark, data_dir)).withColumnRenamed(
        "node", "ticker"
    )


def _load_co_mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    return build_co_mention_graph(with_mentions(inputs.articles), inputs["listings"])
