"""Combine polled API articles and pushed newswire stories into one table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from newsflow.sources.schemas import ARTICLE, LONG, STRING, schema
from newsflow.sources.wire import wire_articles

ALL_FEEDS = schema(schema(origin=STRING, origin_id=LONG), ARTICLE)


def union_feeds(bronze_df: DataFrame, wire_messages_df: DataFrame) -> DataFrame:
    """Union API rows and live wire stories; `origin` and `origin_id` identify the source record."""

    def with_origin(articles_df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return articles_df.select(lit(origin), id_column, *ARTICLE.names).toDF(
            *ALL_FEEDS.names
        )

    api_df = with_origin(bronze_df, "api", "row_id")
    return api_df.unionByName(
        with_origin(wire_articles(wire_messages_df), "wire", "item_id")
    )
