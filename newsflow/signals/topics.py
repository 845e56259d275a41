"""Daily time series per topic. Articles are pre-aggregated by day to keep windows small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lead,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from newsflow.functions.scores import (
    NEUTRAL_BAND,
    round_score,
    classify_by_threshold,
    count_and_sentiment_aggs,
)
from newsflow.functions.times import calendar_window
from newsflow.workspace import materialize_with_metrics

SIGNALS = ("bullish", "bearish", "flat")
# After this many half-lives, a contribution has decayed far below double precision.
_HALF_LIVES_PER_RESCALE = 400


def aggregate_topic_daily(silver: DataFrame) -> DataFrame:
    """Compute `article_count` and `avg_sentiment` per topic and publish date, skipping null dates."""
    dated = silver.filter(col("publish_date").isNotNull())
    return dated.groupBy("topic", "publish_date").agg(*count_and_sentiment_aggs())


def compute_sentiment_trend(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily sentiment and its trailing `window_days` mean, skipping days without news."""
    trailing_window = calendar_window("topic", "publish_date").rangeBetween(
        1 - window_days, 0
    )
    return aggregate_topic_daily(silver).withColumns(
        {
            "trailing_sentiment": avg("avg_sentiment").over(trailing_window),
            "trailing_days": F.count("*").over(trailing_window).cast("int"),
        }
    )


def signals(silver: DataFrame, neutral_band: float = NEUTRAL_BAND) -> DataFrame:
    """Compute each day's signal, sentiment change from the previous day, and streak length.

    A calendar day without news has no signal and ends the streak.
    """
    topic_window = calendar_window("topic", "publish_date")
    previous_day_window = topic_window.rangeBetween(-1, -1)
    avg_sentiment = col("avg_sentiment")
    signal = col("signal")
    starts_streak = ~signal.eqNullSafe(col("previous_signal"))
    streak_start = F.max(when(starts_streak, col("publish_date"))).over(topic_window)
    return (
        aggregate_topic_daily(silver)
        .drop("article_count")
        .withColumn(
            "signal",
            classify_by_threshold(round_score(avg_sentiment), SIGNALS, neutral_band),
        )
        .withColumn("previous_signal", F.max(signal).over(previous_day_window))
        .withColumn(
            "sentiment_change",
            avg_sentiment - F.max(avg_sentiment).over(previous_day_window),
        )
        .withColumn("streak_days", datediff("publish_date", streak_start) + 1)
    )


def detect_volume_spikes(
    daily: DataFrame, baseline_days: int = 14, factor: float = 3, min_articles: int = 5
) -> DataFrame:
    """Return the `aggregate_topic_daily` rows whose volume exceeds `factor` times the baseline.

    The baseline is the topic's mean daily volume over the preceding `baseline_days`.
    """
    baseline_window = calendar_window("topic", "publish_date").rangeBetween(
        -baseline_days, -1
    )
    count = col("article_count")
    prior_count = col("earlier_articles")
    baseline = prior_count / baseline_days
    volume_cols = ["topic", "publish_date", "article_count"]
    return (
        daily.withColumn("earlier_articles", F.sum(count).over(baseline_window))
        .filter(
            (count >= min_articles) & (count * baseline_days > prior_count * factor)
        )
        .withColumns({"baseline": baseline, "spike_ratio": count / baseline})
        .select(
            *volume_cols, "baseline", "spike_ratio", *daily.drop(*volume_cols).columns
        )
    )


def build_point_in_time_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each day's sentiment as its articles were ingested.

    Each version is valid from `known_from` (inclusive) to `known_to` (exclusive), so a backtest
    can read what was known on any day without look-ahead bias from late-arriving articles.
    """
    keys = ["topic", "publish_date"]
    increments = (
        silver.filter(col("publish_date").isNotNull())
        .groupBy(*keys, col("ingestion_date").alias("known_from"))
        .agg(
            F.count("*").alias("articles"),
            F.sum("sentiment_polarity").alias("polarity"),
        )
    )
    cumulative_window = Window.partitionBy(keys).orderBy("known_from")
    running_count = F.sum("articles").over(cumulative_window)
    return increments.select(
        *keys,
        "known_from",
        lead("known_from").over(cumulative_window).alias("known_to"),
        running_count.alias("article_count"),
        (F.sum("polarity").over(cumulative_window) / running_count).alias(
            "avg_sentiment"
        ),
    )


def compute_decayed_index(silver: DataFrame, half_life_days: float = 3) -> DataFrame:
    """Compute a gap-free daily index of mean polarity, weighted by impact with exponential decay.

    The index runs from a topic's first ingestion date to the last ingestion date of any topic.
    Sums are computed on days with news. Days without news forward-fill the index, no matter how
    far the weight has decayed.
    """
    impact, day = col("impact_score"), col("day")
    daily, metrics = materialize_with_metrics(
        silver.groupBy("topic", col("ingestion_date").alias("day")).agg(
            F.count("*").alias("articles"),
            F.sum(impact).alias("weight"),
            F.sum(impact * col("sentiment_polarity")).alias("pull"),
        ),
        day=F.max(day),
    )
    next_news_day = lead(day).over(calendar_window("topic", "day"))
    gap_days = coalesce(
        datediff(next_news_day, day) - 1, datediff(lit(metrics["day"]), day)
    )
    gap_filled = (
        _with_decayed_sums(daily, ["weight", "pull"], half_life_days)
        .withColumn("quiet_days", gap_days)
        .withColumn("age", explode(sequence(lit(0), "quiet_days")))
    )
    age_days = col("age")
    return gap_filled.select(
        "topic",
        date_add(day, age_days).alias("index_date"),
        when(age_days == 0, col("articles")).otherwise(0).alias("new_articles"),
        (col("weight") * F.pow(0.5, age_days / half_life_days)).alias("news_weight"),
        try_divide("pull", "weight").alias("sentiment_index"),
    )


def _with_decayed_sums(
    daily: DataFrame, columns: list[str], half_life_days: float
) -> DataFrame:
    """Replace `columns` with their exponentially decayed running sums per topic.

    Scaling values by 2 ** half_lives reduces this to a plain running sum. To avoid overflow, the
    exponent resets in each `era`, a time bucket of `_HALF_LIVES_PER_RESCALE` half-lives. Each
    era's sum also includes the rows of the previous era.
    """
    half_lives = unix_date("day") / half_life_days
    row_era = floor(half_lives / _HALF_LIVES_PER_RESCALE)
    scale = F.pow(2.0, half_lives - col("era") * _HALF_LIVES_PER_RESCALE)
    cumulative_window = Window.partitionBy("topic", "era").orderBy("day")
    return (
        daily.withColumn("era", explode(array(row_era, row_era + 1)))
        .withColumns(
            {
                name: F.sum(col(name) * scale).over(cumulative_window) / scale
                for name in columns
            }
        )
        .filter(col("era") == row_era)
        .drop("era")
    )
