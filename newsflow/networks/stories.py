"""Cluster articles into stories across syndication and headline rewrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from newsflow.functions.identity import ARRIVAL_ORDER, hash_columns, has_url
from newsflow.functions.text import normalize_text
from newsflow.functions.times import parse_local_date
from newsflow.operators.components import connected_components
from newsflow.operators.joins import with_group_totals
from newsflow.workspace import materialize


def cluster_stories(bronze: DataFrame) -> DataFrame:
    """Return one row per URL with its story's earliest row ID, first-seen time and URL count.

    URLs are linked if they share a normalised title and publication date, and each connected
    component is a story. Each URL is linked to one representative URL of the headline rather than
    to all of them, so the number of edges is linear in the number of URLs.
    """
    normalised = bronze.filter(has_url()).withColumns(
        {"title": normalize_text("title"), "day": parse_local_date("published_at")}
    )
    headline_key = when(
        (col("title") != "") & col("day").isNotNull(), hash_columns(["title", "day"])
    )
    url_headlines = normalised.groupBy("url", headline_key.alias("headline")).agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first")
    )
    url_headlines = materialize(
        with_group_totals(
            url_headlines,
            ["url"],
            {"url_first": (F.min, "first")},
            spread_by="headline",
        )
    )

    # Use the `row_id` of each URL's earliest row as its node ID.
    node_id = col("url_first.row_id")
    headline_nodes = url_headlines.dropna(subset="headline").select(
        "headline", node_id.alias("a")
    )
    edges = with_group_totals(
        headline_nodes, ["headline"], {"b": (F.min, "a")}, spread_by="a"
    )
    urls = (
        url_headlines.filter(col("first") == col("url_first"))
        .select("url", "first", node_id.alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("url", "first", coalesce("component", "node").alias("story"))
    )
    aggregates = {"origin": (F.min, "first"), "story_urls": (F.sum, lit(1))}
    return with_group_totals(urls, ["story"], aggregates, spread_by="url").select(
        "url",
        col("origin.row_id").alias("story_id"),
        col("origin.ingestion_timestamp").alias("first_seen"),
        "story_urls",
    )
