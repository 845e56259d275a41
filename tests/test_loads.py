"""Tests for batch loads on synthetic articles: load reports, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from newsflow.functions.mentions import EXTENDED_COMMODITY_KEYWORDS
from newsflow.operators.enrich import enrich
from newsflow.plans import (
    daily_merge,
    full_load,
    gold,
    queries,
    silver,
    upserts,
    validation,
)
from newsflow.plans.bronze import BronzeLoader, BronzeReport
from newsflow.plans.compaction import get_partition_sizes
from newsflow.sources.landing import land_responses
from newsflow.sources.schemas import BRONZE, WIRE_MESSAGES
from newsflow.sources.table import Table
from newsflow.sql import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import (
    article,
    at,
    bronze,
    day,
    frame,
    make_wire_message,
    make_api_response,
    responses,
)
from tests.reads import with_read_counter
from tests.stops import inject_failure

POSITIVE_ARTICLE = {"title": "good gold", "publishedAt": "2024-03-04"}
NEGATIVE_ARTICLE = {"title": "bad oil"}


@pytest.fixture
def warehouse(spark, tmp_path):
    return full_load.Warehouse(spark, str(tmp_path / "warehouse"))


def test_bronze_load_reports_counts_and_is_idempotent(spark, warehouse):
    landed = [
        make_api_response(1, POSITIVE_ARTICLE, POSITIVE_ARTICLE),
        make_api_response(2, NEGATIVE_ARTICLE, topic="oil"),
        make_api_response(3, body="{"),
    ]
    report = BronzeLoader(warehouse.bronze).load(
        responses(spark, *landed), loaded_at=at(24.5)
    )
    outcomes = {"failed": 0, "corrupt": 1, "without_articles": 0, "usable": 2}
    assert report == BronzeReport(outcomes, {"gold": 2, "oil": 1}, 3)
    assert Path(
        warehouse.bronze.path, "extraction_date=2024-03-04", "topic=oil"
    ).is_dir()
    metadata_df = warehouse.bronze.read().select(
        "author", "ingestion_timestamp", "ingestion_date"
    )
    assert_rows(metadata_df, [(None, at(24.5), date(2024, 3, 5))] * 3)

    rerun_report = BronzeLoader(warehouse.bronze).load(
        responses(spark, *landed, make_api_response(4, POSITIVE_ARTICLE))
    )
    assert rerun_report == BronzeReport(outcomes | {"usable": 1}, {"gold": 1}, 1)
    assert len(set(collect_rows(warehouse.bronze.read().select("row_id")))) == 4


@pytest.mark.parametrize(
    "landed",
    [
        [],
        [make_api_response(1), make_api_response(2, POSITIVE_ARTICLE, http_status=429)],
    ],
)
def test_bronze_load_without_articles_writes_nothing(spark, warehouse, landed):
    report = BronzeLoader(warehouse.bronze).load(responses(spark, *landed))
    assert (report.articles_loaded, sum(report.responses_by_outcome.values())) == (
        0,
        len(landed),
    )
    assert not Path(warehouse.bronze.path).exists()


def test_silver_load_adds_missing_rows_evolves_schema_and_compacts(
    spark, warehouse, scorer
):
    first = article(1, "good")
    second = article(2, "good")
    silver.load_silver(bronze(spark, second), warehouse.silver, scorer)
    evolved_df = bronze(spark, first, second).withColumn("section", lit("metals"))

    assert silver.load_silver(
        evolved_df, warehouse.silver, scorer
    ) == silver.SilverReport(2, 1)
    assert silver.load_silver(
        evolved_df, warehouse.silver, scorer
    ) == silver.SilverReport(2, 0)
    stored_df = warehouse.silver.read_evolved()
    assert_rows(stored_df.select("row_id", "section"), [(1, "metals"), (2, None)])
    assert set(collect_rows(get_partition_sizes(warehouse.silver).select("files"))) == {
        (1,)
    }


def test_silver_load_fully_scans_bronze_only_once(
    spark, warehouse, scorer, monkeypatch
):
    def load_days(days):
        warehouse.bronze.append(
            bronze(spark, *(article(n, "good", 24 * n) for n in days))
        )
        source_df, read_counter = with_read_counter(warehouse.bronze.read(), "url")
        monkeypatch.setattr(warehouse.bronze, "read_evolved", lambda: source_df)
        return full_load.bronze_to_silver(warehouse, scorer), read_counter.value

    assert load_days(range(20)) == (silver.SilverReport(20, 20), 20)
    report, rows_read = load_days([20])
    assert report == silver.SilverReport(21, 1)
    assert rows_read < 1.5 * 21


@pytest.mark.parametrize("options", [{}, {"whole_history": True}])
def test_silver_load_counts_null_and_duplicate_ids(spark, warehouse, scorer, options):
    def load_ids(*ids):
        source_df = bronze(spark, *(article(n, "good") for n in ids))
        return silver.load_silver(source_df, warehouse.silver, scorer, **options)

    assert load_ids(5, 5, None) == silver.SilverReport(3, 3)
    assert load_ids() == silver.SilverReport(0, 0)
    assert load_ids(7, None) == silver.SilverReport(2, 2)
    assert load_ids(5, 5, None, 6, 6) == silver.SilverReport(5, 2)
    assert load_ids(1) == silver.SilverReport(1, 1)
    stored_df = warehouse.silver.read().select("row_id")
    assert_rows(stored_df, [(n,) for n in (None, None, 1, 5, 5, 6, 6, 7)])


def test_large_initial_silver_load_does_not_rewrite_partitions(
    spark, warehouse, scorer, configure, monkeypatch
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    monkeypatch.setattr(
        Table, "replace_partitions", lambda *_, **__: pytest.fail("rewritten")
    )
    articles_df = bronze(
        spark, *(article(n, f"good {n}") for n in range(400))
    ).repartition(4)
    assert silver.load_silver(
        articles_df, warehouse.silver, scorer
    ) == silver.SilverReport(400, 400)
    assert_rows(get_partition_sizes(warehouse.silver).select("files"), [(1,)])
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1k"


def test_silver_load_does_not_read_unaffected_partitions(spark, warehouse, scorer):
    for row in (article(1, topic="oil"), article(2, topic="oil"), article(3)):
        warehouse.silver.append(silver.to_silver(bronze(spark, row), scorer))
    for file in Path(warehouse.silver.path).glob("*/topic=oil/*/*.parquet"):
        file.write_text("made-up damage, so that opening the file fails")
    silver.load_silver(bronze(spark, article(4)), warehouse.silver, scorer)
    file_counts_df = get_partition_sizes(warehouse.silver).select("topic", "files")
    assert_rows(file_counts_df, [("gold", 1), ("oil", 2)])


def test_deduplicating_load_keeps_earliest_fetch_of_first_batch(
    spark, warehouse, scorer
):
    duplicates = [
        article(n, "good", 9 - n, url=None, published_at=None) for n in (1, 2, 3)
    ]
    distinct_article = article(4, "good", url="", published_at=None)
    reports = [
        silver.load_new_articles(bronze(spark, *batch), warehouse.silver, scorer)
        for batch in (duplicates[:2], [*duplicates, distinct_article])
    ]
    assert reports == [silver.SilverReport(2, 1), silver.SilverReport(4, 1)]
    assert_rows(warehouse.silver.read().select("row_id"), [(2,), (4,)])


def test_interrupted_backfill_can_be_rerun(spark, warehouse, scorer):
    rows = [article(n, "platinum", hour=24 * n) for n in range(3)]
    malformed_date_row = article(3, "platinum", extraction_date="2024-03-05 ")
    silver.load_silver(
        bronze(spark, *rows, malformed_date_row), warehouse.silver, scorer
    )
    backfill_args = (
        warehouse.silver,
        date(2024, 3, 5),
        date(2024, 3, 5),
        EXTENDED_COMMODITY_KEYWORDS,
    )
    with inject_failure(Table, "_write", after=True):
        silver.backfill_keywords(*backfill_args)
    silver.backfill_keywords(*backfill_args)
    assert_rows(
        warehouse.silver.read().select(
            "row_id", "mentioned_commodities", "impact_score"
        ),
        [(0, [], 0.7), (1, ["platinum"], 1.0), (2, [], 0.7), (3, [], 0.7)],
    )
    plan = get_physical_plan(
        warehouse.silver.read().where(silver.extracted_between(day(1), day(2)))
    )
    assert "GreaterThanOrEqual(extraction_date,2024-03-05)" in plan
    assert "LessThanOrEqual(extraction_date,2024-03-06)" in plan


def test_gold_tables_have_documented_sort_order(spark, awkward_dir):
    daily_rows = collect_rows(queries.gold_daily_sentiment(spark, awkward_dir))
    sort_keys = [
        (publish_date or date.min, topic) for publish_date, topic, *_ in daily_rows
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and sort_keys[0][0] == date.min < sort_keys[-1][0]
    )
    mention_counts = (
        queries.gold_commodity_analysis(spark, awkward_dir).toPandas().mention_count
    )
    assert mention_counts.is_monotonic_decreasing and mention_counts.nunique() > 1


def test_failed_refresh_preserves_previous_gold_rows(
    spark, warehouse, scorer, monkeypatch
):
    silver.load_silver(bronze(spark, article(1, "good gold")), warehouse.silver, scorer)
    gold.refresh_gold(warehouse.silver, warehouse.gold)
    table = warehouse.gold["gold_commodity_analysis"]
    rows_before = collect_rows(table.read())
    failing_df = table.read().where("raise_error('made up') IS NULL")
    monkeypatch.setattr(gold, "commodity_analysis", lambda _: failing_df)
    with pytest.raises(PySparkException, match="made up"):
        gold.refresh_gold(warehouse.silver, warehouse.gold)
    assert (
        collect_rows(spark.read.parquet(table.path))
        == collect_rows(table.read())
        == rows_before
        != []
    )


def test_duplicates_count_towards_high_impact_top_n(spark, scorer):
    titles = ["superb", "superb", "good", "bad"]
    bronze_df = bronze(
        spark, *(article(n, t, published_at=None) for n, t in enumerate(titles))
    )
    assert_rows(
        gold.high_impact_articles(enrich(bronze_df, scorer), top_n=3).select(
            "title", "url"
        ),
        [("superb", "https://news.example/0"), ("good", "https://news.example/2")],
    )


def test_full_load_is_idempotent_after_failure_between_stages(
    spark, warehouse, scorer, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        responses(
            spark,
            make_api_response(1, POSITIVE_ARTICLE, NEGATIVE_ARTICLE),
            make_api_response(2, POSITIVE_ARTICLE),
        ),
        landing_dir,
    )
    for stage in ("load_silver", "refresh_gold"):
        with inject_failure(full_load, stage):
            full_load.run_full_load(landing_dir, warehouse, scorer)
    report = full_load.run_full_load(landing_dir, warehouse, scorer)
    assert (report.bronze.articles_loaded, report.silver) == (
        0,
        silver.SilverReport(3, 0),
    )
    assert report.gold == dict.fromkeys(gold.GOLD_SCHEMAS, 2)

    land_responses(
        responses(spark, make_api_response(3, POSITIVE_ARTICLE, hour=48)), landing_dir
    )
    report = full_load.run_full_load(
        landing_dir, warehouse, scorer, since=date(2024, 3, 5)
    )
    assert report.silver == silver.SilverReport(1, 1)
    daily_df = warehouse.gold["gold_daily_sentiment"].read()
    assert_rows(
        daily_df.select("publish_date", "article_count", "positive_count"),
        [(date(2024, 3, 4), 3, 3), (None, 1, 0)],
    )


def test_late_arriving_response_fetched_before_start_date_reaches_gold(
    spark, warehouse, scorer, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        responses(spark, make_api_response(1, POSITIVE_ARTICLE)), landing_dir
    )
    full_load.run_full_load(landing_dir, warehouse, scorer, since=day(1))
    land_responses(
        responses(spark, make_api_response(2, POSITIVE_ARTICLE, hour=47.99)),
        landing_dir,
    )
    with inject_failure(full_load, "load_silver"):
        full_load.run_full_load(landing_dir, warehouse, scorer, since=day(2))
    report = full_load.run_full_load(landing_dir, warehouse, scorer, since=day(3))

    assert not any(report.bronze.responses_by_outcome.values())
    assert report.silver == silver.SilverReport(1, 1)
    assert_rows(
        warehouse.gold["gold_daily_sentiment"].read().select("article_count"), [(2,)]
    )


def test_incremental_merge_matches_full_rebuild(spark, scorer, tmp_path):
    first_batch = [
        article(1, "good"),
        article(2, "bad", published_at=None),
        article(3, "bad", 30),
    ]
    second_batch = [
        article(4, "bad"),
        article(5, "good", published_at=None),
        article(6, "good", 900),
    ]
    table = daily_merge.merged_daily_table(spark, str(tmp_path))
    for load_id, batch in [
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ]:
        daily_merge.merge_daily_sentiment(
            table, enrich(bronze(spark, *batch), scorer), load_id
        )

    rebuilt_df = gold.daily_sentiment(
        enrich(bronze(spark, *first_batch, *second_batch), scorer)
    )
    assert_rows(table.read().select(rebuilt_df.columns), collect_rows(rebuilt_df))
    actions_df = table.read().select(daily_merge.merge_action("second"))
    assert_rows(actions_df, [("updated",), ("updated",), ("unchanged",), ("inserted",)])


def test_article_upsert_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    batches = {
        "april": [
            article(2, None, 900, url="u", topic="oil"),
            article(1, "b", 900, url="u"),
        ],
        "march": [article(3, "a", url="u"), article(4, "no url", url="")],
    }
    table = upserts.latest_articles_table(spark, str(tmp_path))
    for load_id in ("april", "march", "april"):
        upserts.upsert_articles(table, bronze(spark, *batches[load_id]), load_id)
    stored_df = table.read().drop("content", "published_at", "home_day")
    assert_rows(stored_df, [("u", 2, None, at(0), at(900), 3, ["gold", "oil"])])


def test_upsert_rewrites_only_partitions_where_keys_were_first_seen(
    spark, scorer, tmp_path
):
    articles_table = upserts.latest_articles_table(spark, str(tmp_path / "urls"))
    stories_table = upserts.wire_stories_table(spark, str(tmp_path / "stories"))

    def upsert_and_list_files(revision, *arrivals):
        articles = [article(key, "a", 24 * day_offset) for key, day_offset in arrivals]
        messages = [
            make_wire_message(key, revision, "a", 24 * day_offset)
            for key, day_offset in arrivals
        ]
        upserts.upsert_articles(articles_table, bronze(spark, *articles), str(revision))
        upserts.apply_wire_messages(
            stories_table, frame(spark, WIRE_MESSAGES, messages), scorer
        )
        return set(tmp_path.glob("*/*/*.parquet"))

    initial_files = upsert_and_list_files(1, *((n, n) for n in range(10)))
    new_files = upsert_and_list_files(2, (3, 12), (50, 12)) - initial_files
    assert {file.parent.name for file in new_files} == {
        f"home_day={day(n)}" for n in (3, 12)
    }
    assert spark.read.parquet(*map(str, new_files)).count() == 4


def test_versions_of_skewed_url_are_numbered_across_partitions(
    spark, awkward_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "23")
    history_df = queries.article_revision_history(spark, awkward_dir)
    assert_matches_sql(
        history_df, load_statement("article_revision_history"), awkward_dir
    )


def test_late_lower_revision_does_not_override_correction_or_withdrawal(
    spark, scorer, tmp_path
):
    early_batch = [
        make_wire_message(1, 2, "bad"),
        make_wire_message(2, 2, None),
        make_wire_message(3, 2, None),
    ]
    late_batch = [
        make_wire_message(1, 1, "good", 900),
        make_wire_message(2, 1, "good", 900),
        make_wire_message(3, 3, "good", 900),
    ]
    table = upserts.wire_stories_table(spark, str(tmp_path))
    for batch in (early_batch, late_batch, early_batch):
        upserts.apply_wire_messages(table, frame(spark, WIRE_MESSAGES, batch), scorer)
    live_df = upserts.read_live_stories(table).select(
        "item_id", "revision", "sentiment_label"
    )
    assert_rows(live_df, [(1, 2, "negative"), (3, 3, "positive")])


def test_validation_writes_each_row_once_and_counts_violations(spark, tmp_path):
    valid_row = article(1, "<b>", url="HTTP://a.example")
    invalid_rows = [
        article(2, "?!", url=None, published_at=""),
        article(3, "a", published_at="2099-01-01"),
    ]
    accepted = Table(spark, str(tmp_path / "accepted"), BRONZE)
    quarantine = Table(spark, str(tmp_path / "quarantine"), validation.QUARANTINE)
    counts = validation.validate_and_quarantine(
        bronze(spark, valid_row, *invalid_rows), accepted, quarantine
    )

    assert counts == dict(
        no_text=1, bad_url=1, missing_date=0, bad_date=1, future_date=1
    )
    assert_rows(accepted.read(), collect_rows(bronze(spark, valid_row)))
    assert_rows(
        quarantine.read().select("row_id", "problems"),
        [(2, ["no_text", "bad_url", "bad_date"]), (3, ["future_date"])],
    )
    with pytest.raises(ValueError, match="url is missing"):
        validation.validate_and_quarantine(
            bronze(spark, valid_row).drop("url"), accepted, quarantine
        )
