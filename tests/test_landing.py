"""Tests for polling and reading API responses, using synthetic keys, hosts and malformed bodies."""

import io
import json
import os
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from newsflow.sources import polling
from newsflow.sources.landing import (
    land_responses,
    explode_articles,
    parse_responses,
    read_response_documents,
    read_responses,
)
from tests.compare import assert_rows, collect_rows
from tests.made_up import at, frame, make_api_response, responses


def test_each_response_has_one_outcome(spark):
    outcomes = {
        (200, '\n{"articles": [{}]} '): "usable",
        (200, '{"articles": []}'): "usable",
        (500, '{"articles": [{}]}'): "failed",
        (None, None): "failed",
        (200, None): "corrupt",
        (200, '{"articles": [{}, {"title": "cu'): "corrupt",
        (200, '{"articles": [{}]}{"articles": []}'): "corrupt",
        (200, '{"articles": [{}]}}'): "corrupt",
        (200, '{"articles": [{}]}, "more": 1'): "corrupt",
        (200, '{"articles": [{}]}, {}'): "corrupt",
        (200, "{'articles': [{}]}"): "corrupt",
        (200, '[{"articles": [{}]}]'): "corrupt",
        (200, '{"articles":[{"title":"x"}]}],"z":[1'): "corrupt",
        (200, '{"articles":[{"title":"x"}]}],"complete":true} junk'): "corrupt",
        (200, '{"articles": [{}]}, "marker"] junk'): "corrupt",
        (200, '{"articles": [tru]}'): "corrupt",
        (200, '{"articles": [{}], "total": NaN}'): "corrupt",
        (200, '{"articles": "[{}]"}'): "without_articles",
        (200, '{"articles": {"title": "x"}}'): "without_articles",
        (200, '{"status": "ok"}'): "without_articles",
        (200, '{"articles": "none"}'): "without_articles",
    }
    records = [
        make_api_response(n, http_status=code, body=body)
        for n, (code, body) in enumerate(outcomes)
    ]
    parsed_df = parse_responses(responses(spark, *records))
    assert_rows(
        parsed_df.select("response_id", "outcome"), enumerate(outcomes.values())
    )
    assert_rows(explode_articles(parsed_df).select("response_id"), [(0,)])


def test_explode_articles_preserves_positions_and_values(spark):
    mistyped_article = {"title": 12, "author": {"name": "A"}, "paywalled": "true"}
    valid_article = {
        "title": "café\n",
        "author": None,
        "paywalled": False,
        "source": {"id": 1},
    }
    records = [
        make_api_response(1, None, valid_article, "text", mistyped_article),
        make_api_response(2, mistyped_article, hour=23.5),
    ]
    articles_df = explode_articles(
        parse_responses(responses(spark, *records), [], ["paywalled"])
    )
    assert_rows(
        articles_df.select(
            "article_pos", "source", "title", "author", "paywalled", "extracted_at"
        ),
        [
            (1, "api", "café\n", None, False, "2024-03-04T00:00:00.000000+00:00"),
            (3, "api", "12", '{"name":"A"}', None, "2024-03-04T00:00:00.000000+00:00"),
            (0, "api", "12", '{"name":"A"}', None, "2024-03-04T23:30:00.000000+00:00"),
        ],
    )


def test_array_elements_are_parsed_independently(spark):
    expected_by_json = {
        '{"title":"a","k":1,"k":2}': ("a", None),
        '{"author":{"z":1,"a":2},"title":"{b}"}': ("{b}", '{"z":1,"a":2}'),
    }
    prefixes = ["", "7,", '"{}",', '"\\u007b}",', "[{}],"]
    cases = [(prefix, element) for prefix in prefixes for element in expected_by_json]
    records = [
        make_api_response(n, body=f'{{"articles":[{"".join(c)}]}}')
        for n, c in enumerate(cases)
    ]
    articles_df = explode_articles(parse_responses(responses(spark, *records)))
    assert_rows(
        articles_df.select("response_id", "article_pos", "title", "author"),
        [
            (n, int(bool(prefix)), *expected_by_json[element])
            for n, (prefix, element) in enumerate(cases)
        ],
    )


def test_landing_round_trips_and_tolerates_corrupt_file(spark, sample, tmp_path):
    land_responses(sample["api_responses"], str(tmp_path))
    assert_rows(
        read_responses(spark, str(tmp_path)), collect_rows(sample["api_responses"])
    )

    (tmp_path / "damaged.json").write_text(
        '{"response_id": 1, "http_status": 200, "body": "{'
    )
    articles_df = explode_articles(
        parse_responses(read_responses(spark, str(tmp_path)))
    )
    assert (
        articles_df.count()
        == explode_articles(parse_responses(sample["api_responses"])).count()
    )


def test_read_responses_skips_files_modified_before_start_date(spark, tmp_path):
    land_responses(responses(spark, make_api_response(1)), str(tmp_path))
    for old_file in tmp_path.iterdir():
        os.utime(old_file, (0, at(-0.5).timestamp()))
    land_responses(responses(spark, make_api_response(2)), str(tmp_path))
    assert_rows(
        read_responses(spark, str(tmp_path), at(0).date()).select("response_id"), [(2,)]
    )


def test_raw_documents_get_source_and_topic_from_partition_path(spark, tmp_path):
    partition_dir = tmp_path / "source=api" / "topic=eur%2Fusd"
    partition_dir.mkdir(parents=True)
    (partition_dir / "whole.json").write_text(
        make_api_response(1, {"title": "Euro up"})["body"]
    )
    (partition_dir / "cut.json").write_text('{"articles": [{"title": "Euro down"}')
    articles_df = explode_articles(
        parse_responses(read_response_documents(spark, str(tmp_path)))
    )
    assert_rows(
        articles_df.select("source", "topic", "title"), [("api", "eur/usd", "Euro up")]
    )


def test_poll_sends_one_request_per_topic_and_records_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(spark.sparkContext.environment, "NEWS_TEST_KEY", "made-up-key")
    request_log = tmp_path / "asked"

    def fake_fetch(url, _):
        with request_log.open("a") as log:
            log.write(f"{url}\n")
        (topic,) = parse_qs(urlsplit(url).query)["q"]
        response = (200, json.dumps({"articles": [{"title": topic}]}))
        return (None, None) if topic == "oil" else response

    topics_df = frame(spark, "topic string", [("m&a",), ("oil",), ("m&a",), (None,)])
    api = polling.FeedApi(
        "api", "https://api.example/search", "NEWS_TEST_KEY", connections=2
    )
    parsed_df = parse_responses(polling.poll(topics_df, api, fake_fetch))

    assert_rows(
        parsed_df.select("topic", "outcome"), [("m&a", "usable"), ("oil", "failed")]
    )
    assert_rows(explode_articles(parsed_df).select("source", "title"), [("api", "m&a")])
    common_params = "language=en&sortBy=publishedAt&apiKey=made-up-key&pageSize=100"
    expected_urls = [
        f"{api.url}?q={topic}&{common_params}" for topic in ("m%26a", "oil")
    ]
    assert sorted(request_log.read_text().split()) == expected_urls


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (addinfourl(io.BytesIO(b"{}"), {}, "", 200), (200, "{}")),
        (HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), (429, "slow down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_does_not_raise_on_request_errors(monkeypatch, answer, expected):
    def fake_urlopen(url, timeout):
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(polling, "urlopen", fake_urlopen)
    assert polling.http_get("https://api.example", 1) == expected
