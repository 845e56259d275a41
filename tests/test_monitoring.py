"""Tests for feed and load monitoring, using synthetic rows and hand-computed results."""

from newsflow.monitoring import feeds, loads, requests
from newsflow.sources.schemas import WIRE_MESSAGES
from tests.compare import assert_rows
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


def test_each_request_is_counted_under_one_outcome(spark):
    responses_df = responses(
        spark,
        make_api_response(1, *[{}] * 100),
        make_api_response(2, *[{}] * 99, "no object"),
        make_api_response(3, {}, http_status=429),
        make_api_response(4, http_status=None),
        make_api_response(5, body="<html>"),
        make_api_response(6, body="{}"),
        make_api_response(7, hour=24),
    )
    assert_rows(
        requests.summarize_fetch_outcomes(responses_df).drop("source", "topic"),
        [(day(0), 6, 2, 1, 1, 2, 1, 199, 1), (day(1), 1, 0, 0, 0, 1, 0, 0, 0)],
    )


def test_outage_spans_polled_hours_without_usable_response(spark):
    status_by_hour = {0: 500, 0.5: 200, 1: 429, 4.5: 500, 5: 500, 5.5: 200, 6: None}
    records = [
        make_api_response(0, hour=hour, http_status=status)
        for hour, status in status_by_hour.items()
    ]
    other_source_record = make_api_response(0, hour=2, source="other")
    assert_rows(
        requests.detect_outages(responses(spark, *records, other_source_record)),
        [("api", at(1), at(4.5), at(5.5), 2, 1), ("api", at(6), at(6), None, 1, 0)],
    )


def test_reconciliation_counts_duplicate_on_its_extraction_date(spark, scorer):
    shared_fields = {"url": None, "published_at": None}
    bronze_df = bronze(
        spark,
        article(2, "good", **shared_fields),
        article(1, "good", 24, **shared_fields),
        article(3),
    )
    assert_rows(
        loads.reconcile_row_counts(bronze_df, scorer).drop("source"),
        [("2024-03-04", 2, 2, 0, 1, 1), ("2024-03-05", 1, 0, 1, 0, 0)],
    )


def test_ingestion_lag_uses_first_fetch_per_url_and_exactly_one_day_is_not_late(spark):
    published_monday = {"published_at": "2024-03-04"}
    rows = [
        *(
            article(n, None, hour, **published_monday)
            for n, hour in enumerate([0, 24, 34])
        ),
        article(3, None, 100, url="https://news.example/0", **published_monday),
        article(4, published_at="2099-01-01"),
    ]
    result_df = loads.compute_ingestion_lags(bronze(spark, *rows))
    assert_rows(result_df, [("api", day(0), 3, 24 * 3600.0, 33 * 3600.0, 1)])


def test_feed_lag_is_measured_from_earliest_delivery_of_url(spark):
    polled_articles = [
        *(article(0, None, hour, url="https://wire.example/1") for hour in (2, 9)),
        article(0, None, 5, url="https://wire.example/2"),
        article(3),
        article(4, url=""),
    ]
    messages = [
        make_wire_message(1, 1, "a"),
        make_wire_message(2, 1, "b", 5),
        make_wire_message(2, 2, None),
    ]
    result_df = feeds.compute_feed_lead_times(
        bronze(spark, *polled_articles), frame(spark, WIRE_MESSAGES, messages)
    )
    assert_rows(result_df, [("api", 1, 2, 1, 3600.0), ("wire", 0, 2, 2, 0.0)])


def test_correction_effects_compare_first_label_with_highest_revision(spark, scorer):
    revision_histories = [
        ["good"],
        ["good", None, "good"],
        ["good", "bad"],
        ["good", None],
        [None],
    ]
    messages = [
        make_wire_message(item_id, revision, headline, hour=-revision)
        for item_id, headlines in enumerate(revision_histories)
        for revision, headline in enumerate(headlines)
    ]
    result_df = feeds.compute_correction_effects(
        frame(spark, WIRE_MESSAGES, messages * 2), scorer
    )
    outcomes = [("positive", 2, 0.5), ("negative", 1, 0.25), ("withdrawn", 1, 0.25)]
    assert_rows(result_df, [("wire", "positive", *outcome) for outcome in outcomes])
