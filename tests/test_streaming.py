"""Test streaming jobs on synthetic input batches, restarting the job before each batch.

The scorer uses the join-based lexicon lookup, which supports lexicons of any size.
"""

from datetime import date, timedelta
from pathlib import Path

import pytest

from newsflow.operators.enrich import enrich
from newsflow.operators.sentiment import LexiconScorer
from newsflow.plans.bronze import BronzeLoader, bronze_table
from newsflow.plans.silver import silver_table
from newsflow.session import STATE_STORE_SETTING
from newsflow.sources.landing import land_responses
from newsflow.sources.schemas import TICKS, TOPICS, WIRE_MESSAGES
from newsflow.sources.table import Table
from newsflow.streaming import layers, live_tables, runtime
from newsflow.streaming.alert_trades import AlertTradesJob, read_time_buckets
from newsflow.streaming.all_feeds import FeedsToGoldJob
from newsflow.streaming.bursts import BurstDetectionJob
from newsflow.streaming.ticker_alerts import start_ticker_alerts
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.made_up import (
    article,
    at,
    bronze,
    day,
    frame,
    lexicon,
    make_wire_message,
    make_api_response,
    responses,
    make_tick,
)
from tests.stops import inject_failure

ALERT_HEADLINE = "superb QAA"


class StreamingHarness:
    """Input directories, source streams, and output and checkpoint paths for testing one job."""

    def __init__(self, spark, root: Path, scorer):
        self._spark = spark
        self._folders = {
            name: str(root / name) for name in ("landing", "bronze", "ticks", "wire")
        }
        for folder in self._folders.values():
            Path(folder).mkdir()
        self.responses = runtime.response_stream(spark, self._folders["landing"])
        self.bronze = runtime.bronze_stream(spark, self._folders["bronze"])
        self._scored = layers.live_silver_table(spark, str(root / "silver"))
        self._scoring = (scorer, runtime.StreamConfig(str(root / "silver_checkpoint")))
        self.silver = runtime.silver_stream(spark, self._scored.path)
        self.wire = runtime.wire_stream(spark, self._folders["wire"])
        self.ticks = runtime.tick_stream(spark, self._folders["ticks"])
        self.output = str(root / "output")
        self.schedule = runtime.StreamConfig(str(root / "checkpoint"))

    def land(self, *records):
        land_responses(responses(self._spark, *records), self._folders["landing"])

    def publish(self, *articles):
        bronze(self._spark, *articles).write.parquet(
            self._folders["bronze"], mode="append"
        )

    def trade(self, *ticks):
        frame(self._spark, TICKS, list(ticks)).write.parquet(
            self._folders["ticks"], mode="append"
        )

    def send(self, *messages):
        messages_df = frame(self._spark, WIRE_MESSAGES, list(messages))
        messages_df.write.parquet(self._folders["wire"], mode="append")

    def job(self, start_query, *args, **kwargs):
        """Return a function that starts the job and blocks until available input is processed."""

        def run():
            if args[0] is self.silver:
                layers.start_silver(
                    self.bronze, self._scored, *self._scoring
                ).awaitTermination()
            start_query(*args, self.schedule, **kwargs).awaitTermination()

        return run


@pytest.fixture(scope="module")
def scorer(spark):
    return LexiconScorer(lexicon(spark), max_inline_words=0)


@pytest.fixture
def feeds(spark, tmp_path, scorer):
    return StreamingHarness(spark, tmp_path, scorer)


def test_bronze_batch_replay_is_idempotent(spark, feeds):
    table = bronze_table(spark, feeds.output)
    feeds.land(
        make_api_response(1, {"title": "a"}, {"title": "a"}),
        make_api_response(2, body="{"),
    )
    with inject_failure(Table, "append", after=True):
        feeds.job(layers.start_bronze, feeds.responses, BronzeLoader(table))()
    feeds.land(make_api_response(3, {"title": "b"}))
    feeds.job(layers.start_bronze, feeds.responses, BronzeLoader(table))()
    assert_rows(table.read().select("title"), [("a",), ("a",), ("b",)])
    assert len(set(collect_rows(table.read().select("row_id")))) == 3


def test_streaming_silver_matches_batch_enrichment_after_replay(spark, feeds, scorer):
    table = silver_table(spark, feeds.output)
    run = feeds.job(layers.start_silver, feeds.bronze, table, scorer)
    rows = [
        article(1, "<b>good</b> gold QAA"),
        article(2, published_at="?"),
        article(3, "bad"),
    ]
    feeds.publish(*rows[:2])
    with inject_failure(Table, "append", after=True):
        run()
    feeds.publish(rows[2])
    run()
    batch_df = enrich(bronze(spark, *rows), scorer)
    assert_rows(table.read().select(batch_df.columns), collect_rows(batch_df))


def test_bronze_schema_evolution_after_stream_creation_propagates_to_silver(
    spark, feeds, scorer
):
    source_table = bronze_table(spark, f"{feeds.output}-bronze")
    target_table = silver_table(spark, feeds.output)
    old_schema_stream = runtime.bronze_stream(spark, source_table.path)
    source_table.append(bronze(spark, article(1)))
    source_table.append(
        bronze(spark, article(2)).selectExpr("*", "'metals' AS section")
    )
    feeds.job(
        layers.start_silver,
        old_schema_stream,
        target_table,
        scorer,
        origin=source_table,
    )()
    assert_rows(
        target_table.read_evolved().select("row_id", "section"),
        [(1, None), (2, "metals")],
    )


def test_running_query_reads_appends_to_initially_empty_bronze_table(
    spark, feeds, tmp_path
):
    stream_config = runtime.StreamConfig(
        feeds.schedule.checkpoint, interval="100 milliseconds"
    )
    bronze_df = bronze(spark, article(1, "good"), article(2, "bad", topic=""))
    query = stream_config.append_to(feeds.bronze, feeds.output)
    try:
        bronze_table(spark, str(tmp_path / "bronze")).append(bronze_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(spark.read.parquet(feeds.output), collect_rows(bronze_df))


def test_deduplication_drops_arbitrarily_late_duplicates(spark, feeds):
    run = feeds.job(layers.start_deduplication, feeds.bronze, feeds.output)
    shared_fields = {"url": None, "published_at": None}
    feeds.publish(*(article(n, **shared_fields) for n in range(50)))
    run()
    feeds.publish(
        article(50, None, 9000, **shared_fields), article(51, "", 9000, **shared_fields)
    )
    run()
    deduplicated_df = spark.read.parquet(feeds.output).select(
        "title", "ingestion_timestamp"
    )
    assert_rows(deduplicated_df, [(None, at(0)), ("", at(9000))])


def test_deduplication_uses_rocksdb_state_store_without_session_config(
    spark, feeds, configure
):
    configure(STATE_STORE_SETTING, "")
    spark.conf.unset(STATE_STORE_SETTING)
    feeds.publish(article(1))
    feeds.job(layers.start_deduplication, feeds.bronze, feeds.output)()
    assert (
        "RocksDBStateStoreProvider"
        in Path(feeds.schedule.checkpoint, "offsets/0").read_text()
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_deduplication_state_expires_after_horizon(spark, feeds):
    run = feeds.job(
        layers.start_deduplication, feeds.bronze, feeds.output, horizon=timedelta(1)
    )
    shared_fields = {"url": None, "published_at": None}
    feeds.publish(
        article(1, "a", **shared_fields),
        article(2, "a", 1, **shared_fields),
        article(3, "b", 100),
    )
    run()
    feeds.publish(article(4, "a", 101, **shared_fields))
    run()
    assert_rows(
        spark.read.parquet(feeds.output).select("title"), [("a",), ("b",), ("a",)]
    )


def test_pre_deduplicate_keeps_first_row_per_key(spark):
    df = frame(
        spark,
        "key string, n long",
        [("a", 3), (None, 5), ("a", 1), (None, 4), ("b", 2)],
    )
    deduplicated_df = runtime.pre_deduplicate(df.coalesce(1), ["key"], first_by="n")
    assert_rows(deduplicated_df, [("a", 1), ("b", 2), (None, 4)])


def test_live_commodities_deduplicate_refetches_but_count_revisions(
    spark, feeds, scorer
):
    table = layers.live_commodity_table(spark, feeds.output)
    run = feeds.job(layers.start_commodity_analysis, feeds.responses, table, scorer)
    story = {"title": "bad gold", "publishedAt": "2024-01-01"}
    feeds.land(make_api_response(1, story, story, {"title": "oil"}))
    with inject_failure(Table, "merge", after=True):
        run()
    feeds.land(
        make_api_response(
            2, story, story | {"content": "flat"}, {"title": "oil again"}, hour=900
        )
    )
    run()
    assert_rows(
        table.read().select(
            "commodity", "publish_date", "mention_count", "avg_sentiment"
        ),
        [("gold", date(2024, 1, 1), 2, -0.375), ("oil", None, 2, 0.0)],
    )


def test_hourly_window_is_emitted_immediately_and_updated_by_late_data(spark, feeds):
    table = live_tables.hourly_sentiment_table(spark, feeds.output)
    run = feeds.job(live_tables.start_hourly_sentiment, feeds.silver, table)
    columns = [
        "window_start",
        "window_end",
        "article_count",
        "negative_count",
        "avg_sentiment",
    ]
    feeds.publish(article(1, "bad", 1), article(2, "bad", published_at=None))
    run()
    assert_rows(table.read().select(columns), [(at(1), at(2), 1, 1, -0.5)])
    feeds.publish(
        article(3, "flat", 900, published_at=at(1.99).isoformat()), article(4, "bad", 2)
    )
    run()
    expected = [(at(1), at(2), 2, 1, -0.25), (at(2), at(3), 1, 1, -0.5)]
    assert_rows(table.read().select(columns), expected)


def test_late_articles_go_to_late_table_without_changing_finalized_day(
    spark, feeds, tmp_path
):
    finalized_table = live_tables.finalized_days_table(spark, feeds.output)
    late_table = Table(spark, str(tmp_path / "late"), live_tables.LATE_ARTICLES)
    run = feeds.job(
        live_tables.start_daily_finalization, feeds.silver, finalized_table, late_table
    )
    published_monday = {"published_at": "2024-03-04"}
    feeds.publish(article(1, "bad", published_at="2099-01-01"))
    run()
    feeds.publish(
        article(2, "bad", 47.99, **published_monday),
        article(3, "good", 48, **published_monday),
    )
    with inject_failure(Table, "merge", after=True):
        run()
    run()
    assert_rows(
        finalized_table.read().select(live_tables.FINALIZED_DAYS.names),
        [
            ("gold", date(2024, 3, 4), 1, 1, -0.5),
            ("gold", date(2099, 1, 1), 1, 0, -0.5),
        ],
    )
    assert_rows(late_table.read().select("row_id"), [(3,)])


def test_older_headline_does_not_replace_newer_headline(spark, feeds):
    table = live_tables.headline_feed_table(spark, feeds.output)
    run = feeds.job(live_tables.start_headline_feed, feeds.silver, table, length=2)
    feeds.publish(
        article(1, "a", 1), article(2, "b", 2), article(3, "c", 3), article(4, "<p>", 9)
    )
    run()
    feeds.publish(article(5, "old", 0), article(6, "<b>a</b>", 4), article(7, "c", 3))
    run()
    feed_df = table.read().select("feed_rank", "row_id", "clean_title")
    assert_rows(feed_df, [(1, 6, "a"), (2, 3, "c")])


def test_ticker_alerts_are_suppressed_for_24_hours_across_restarts(spark, feeds):
    run = feeds.job(start_ticker_alerts, feeds.silver, feeds.output)
    feeds.publish(
        article(2, ALERT_HEADLINE), article(1, ALERT_HEADLINE), article(3, "calm QBB")
    )
    run()
    feeds.publish(article(4, f"{ALERT_HEADLINE} QBB", 23.9))
    run()
    feeds.publish(
        article(5, ALERT_HEADLINE, 24),
        article(6, ALERT_HEADLINE, 47),
        article(7, ALERT_HEADLINE, 48),
    )
    run()
    assert_rows(
        spark.read.parquet(feeds.output).select("ticker", "row_id", "alerted_at"),
        [
            ("QAA", 1, at(0)),
            ("QBB", 4, at(23.9)),
            ("QAA", 5, at(24)),
            ("QAA", 7, at(48)),
        ],
    )


def test_burst_spans_restarts_and_is_finalized_after_it_ends(spark, feeds):
    job = BurstDetectionJob(spark, feeds.output)
    run = feeds.job(job.start, feeds.silver)
    feeds.publish(article(1, "QAA", 0), article(2, "QAA", 1), article(3, "QBB", 4))
    run()
    feeds.publish(
        article(4, "bad QAA", 4), *(article(n, "QAA", 7.5) for n in (5, 6, 7))
    )
    for fail_after_write in (False, True):
        with inject_failure(Table, "replace_partitions", after=fail_after_write):
            run()
    run()
    ended_burst = ("QAA", at(0), at(4), 3, -0.5 / 3, 1.8, False)
    active_burst = ("QAA", at(7.5), at(7.5), 3, 0.0, 0.8, True)
    assert_rows(job.read(), [ended_burst, active_burst])
    assert_rows(job.ended.read().select("ticker", "burst_start"), [("QAA", at(0))])


def test_alerts_join_trades_regardless_of_arrival_order(spark, feeds):
    job = AlertTradesJob(spark, feeds.output)
    topics_df = frame(
        spark, TOPICS, [("gold", "metals", "XQGOL"), ("rates", "macro", None)]
    )
    run = feeds.job(job.start, feeds.silver, feeds.ticks, topics_df)
    feeds.publish(
        article(1, ALERT_HEADLINE, 166),
        article(2, ALERT_HEADLINE, topic="rates"),
        article(3, "calm"),
    )
    feeds.trade(
        make_tick(1, 0, 5.0),
        make_tick(2, 5.99, 7.0, quantity=None),
        make_tick(3, 6, 9.0),
    )
    run()
    feeds.publish(article(4, ALERT_HEADLINE, 0), article(5, ALERT_HEADLINE, 500))
    feeds.trade(
        make_tick(1, 0, 5.0),
        make_tick(4, 165, 1.0),
        *[make_tick(5, 171, 3.0)] * 2,
        make_tick(6, 167, -1.0),
    )
    with inject_failure(Table, "upsert"):
        run()
    run()
    assert_rows(
        job.matches.read().select(
            "row_id", "tick_count", "volume", "low_price", "high_price"
        ),
        [(1, 1, 10, 3.0, 3.0), (4, 2, 10, 5.0, 7.0), (5, 0, 0, None, None)],
    )
    first_hour = int(at(0).timestamp()) // 3600
    bucket_df = read_time_buckets(
        job.trades, "traded_at", [first_hour], timedelta(hours=1)
    )
    assert all("day=2024-03-04" in file for file in bucket_df.inputFiles())
    assert "GreaterThanOrEqual(traded_at," in get_physical_plan(bucket_df)
    assert_rows(bucket_df.select("tick_id"), [(1,)])


def test_corrected_and_killed_stories_are_retracted_from_gold(spark, feeds, scorer):
    job = FeedsToGoldJob(spark, feeds.output, scorer)
    run = feeds.job(job.start, feeds.bronze, feeds.wire)

    def make_story(item_id, revision, headline, day_offset, *topics):
        published_ms = int(at(24 * day_offset).timestamp() * 1000)
        return make_wire_message(
            item_id, revision, headline, published_ms=published_ms, subjects=topics
        )

    def read_gold_metrics():
        columns = [
            "publish_date",
            "topic",
            "article_count",
            "wire_count",
            "avg_sentiment",
        ]
        return job.gold.read().select(*columns, "max_impact_score")

    feeds.publish(article(1, "flat"))
    feeds.send(
        make_story(1, 1, "bad", 0, "gold", "oil"),
        make_story(2, 1, "bad", 40),
        make_wire_message(3, 2, None),
    )
    run()
    initial_rows = [
        (day(0), "gold", 2, 1, -0.25, 1.7),
        (day(0), "oil", 1, 1, -0.5, 1.7),
    ]
    assert_rows(
        read_gold_metrics(), [*initial_rows, (day(40), "untagged", 1, 1, -0.5, 1.7)]
    )

    feeds.publish(article(2, "bad", published_at=None))
    feeds.send(
        *[make_story(1, 2, "flat", 1, "oil")] * 2,
        make_wire_message(2, 2, None),
        make_story(3, 1, "bad", 5),
    )
    with inject_failure(Table, "overwrite"):
        run()
    run()
    remaining_rows = [(day(0), "gold", 1, 0, 0.0, 0.7), (day(1), "oil", 1, 1, 0.0, 0.7)]
    assert_rows(read_gold_metrics(), [*remaining_rows, (None, "gold", 1, 0, -0.5, 1.7)])
