"""Queries for the dashboard and for reports."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.inputs import InputReader
from newsflow.operators.enrich import with_time_features
from newsflow.reports import companies, dashboard, headlines, profiles
from newsflow.reports.archive import ArchiveIndex
from newsflow.workspace import new_work_folder


def dash_articles_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of articles published today and yesterday."""
    return dashboard.articles_today(
        with_time_features(InputReader(spark, data_dir)["raw_articles"])
    )


def dash_avg_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sentiment per source and across all sources."""
    return dashboard.sentiment_by_source(InputReader(spark, data_dir).silver)


def commodity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of mentions and sentiment across commodities."""
    return dashboard.compute_commodity_shares(InputReader(spark, data_dir).silver)


def sentiment_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and exact quartiles of polarity and impact per topic."""
    return dashboard.compute_summary_statistics(InputReader(spark, data_dir).silver)


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment and impact for every combination of source, topic, week and market hours."""
    return dashboard.build_dashboard_cube(InputReader(spark, data_dir).silver)


def high_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article whose impact score marks it as potentially market-moving."""
    return headlines.select_alerts(InputReader(spark, data_dir).silver)


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one article per headline and publish date, with its copy count."""
    return headlines.deduplicate_headlines(InputReader(spark, data_dir).silver)


def high_impact_articles_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-impact distinct headlines."""
    return headlines.get_top_headlines(InputReader(spark, data_dir).silver)


def topic_daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-impact distinct headlines per day and topic."""
    return headlines.build_daily_digest(InputReader(spark, data_dir).silver)


def recent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 articles with their sentiment."""
    return headlines.latest_articles(InputReader(spark, data_dir).silver)


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions, sentiment and impact per ticker and day."""
    return companies.aggregate_ticker_daily(InputReader(spark, data_dir).ticker_news)


def sector_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sentiment per sector, with the previous week's value."""
    inputs = InputReader(spark, data_dir)
    return companies.aggregate_sector_weekly(inputs.ticker_news, inputs["listings"])


def publish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's volume, sentiment and impact by publication weekday and hour."""
    return profiles.build_hour_of_week_profile(InputReader(spark, data_dir).silver)


def outlet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's volume and sentiment versus all coverage of the same topics and days."""
    return profiles.build_outlet_profiles(InputReader(spark, data_dir).silver)


def news_archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive and return the 100 most relevant articles for each commodity's keywords."""
    inputs = InputReader(spark, data_dir)
    index = ArchiveIndex(spark, new_work_folder(spark, "archive"))
    index.build(inputs["raw_articles"])
    queries = (
        inputs["commodity_keywords"]
        .select("commodity", "keyword")
        .toDF("search", "text")
    )
    return index.search(queries).withColumnRenamed("search", "commodity")
