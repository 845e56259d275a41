"""Tests for the command-line interface, using synthetic API responses."""

import pytest

from newsflow.catalog import get_all_queries
from newsflow.cli import main
from newsflow.sources.landing import land_responses, read_responses
from newsflow.sources.polling import DEFAULT_TOPICS
from newsflow.sql import PACKAGE_FOLDER, load_statement
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import lexicon, make_api_response, responses


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "ticker_mentions", "--data", sample_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), load_statement("ticker_mentions"), sample_dir
    )


def test_poll_lands_failed_requests_when_api_is_unreachable(
    spark, tmp_path, monkeypatch
):
    # The API key and URL are fake; no connection is ever attempted for this URL scheme.
    monkeypatch.setitem(spark.sparkContext.environment, "NEWS_TEST_KEY", "made-up-key")
    monkeypatch.setitem(
        spark.sparkContext.environment, "PYTHONPATH", str(PACKAGE_FOLDER.parent)
    )
    api_args = [
        "--source=api",
        "--url=nowhere://search",
        "--key-variable=NEWS_TEST_KEY",
    ]
    main(["poll", f"--landing={tmp_path}", *api_args])
    landed_df = read_responses(spark, str(tmp_path)).select(
        "topic", "http_status", "body"
    )
    assert_rows(landed_df, [(topic, None, None) for topic in DEFAULT_TOPICS])


def test_batch_and_streaming_commands_interleave_on_one_warehouse(spark, tmp_path):
    def get_path(name):
        return str(tmp_path / name)

    def run_command(command, *path_options):
        extra_args = (
            [f"--checkpoint={get_path(command)}"]
            if command.startswith("stream")
            else []
        )
        extra_args += ["--keep-text=section"] if "landing" in path_options else []
        path_args = [f"--{name}={get_path(name)}" for name in path_options]
        main([*command.split(), "--schema=desk", *extra_args, *path_args])

    def land_article(response_id, title, section):
        response = make_api_response(response_id, {"title": title, "section": section})
        land_responses(responses(spark, response), get_path("landing"))

    lexicon(spark).write.parquet(get_path("lexicon"))
    land_article(1, "bad gold", "by load")
    run_command("load", "landing", "warehouse", "lexicon")
    land_article(2, "flat gold", "by stream")
    run_command("stream-bronze", "landing")
    run_command("stream-silver", "lexicon")
    land_article(3, "calm", "by batch")
    run_command("stream-bronze", "landing")
    run_command("silver", "lexicon")
    run_command("compact")
    run_command("refresh-gold")

    assert_rows(
        spark.table("desk.gold_commodity_analysis"), [("gold", None, 2, -0.25, 1.5)]
    )
    sections_df = spark.sql("SELECT section FROM desk.silver")
    assert_rows(sections_df, [("by load",), ("by stream",), ("by batch",)])
    # The data directory contains neither articles nor a lexicon.
    run_command("query dash_avg_sentiment", "data", "output")
    totals_df = spark.read.parquet(get_path("output")).filter("is_total")
    assert_rows(totals_df.select("article_count", "avg_sentiment"), [(3, -0.5 / 3)])


def test_load_requires_lexicon(capsys):
    with pytest.raises(SystemExit):
        main(["load", "--landing=landing", "--warehouse=warehouse"])
    assert "required: --lexicon" in capsys.readouterr().err
