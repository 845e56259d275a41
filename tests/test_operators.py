"""Test generic operators against brute-force results on random data with a skewed key."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, repeat

from newsflow.operators import quantiles
from newsflow.operators.components import connected_components
from newsflow.operators.joins import (
    prepare_lookup_table,
    join_periods,
    with_group_totals,
)
from newsflow.operators.ranking import top_n_per_group
from newsflow.operators.regression import compute_product_sums, solve_normal_equations
from newsflow.operators.rows import with_surrogate_ids
from newsflow.operators.timeline import coarsen_timestamps, aggregate_as_of
from newsflow.signals.topics import compute_decayed_index
from newsflow.workspace import new_work_folder, get_shared_folder
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.made_up import at, frame

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b"]


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("looking_ahead", [False, True])
def test_aggregate_as_of_matches_brute_force(spark, draw, looking_ahead):
    def random_timestamp():
        return at(draw.randrange(-400, 400) / 100)

    facts = [
        (draw.choice(SKEWED_KEYS), random_timestamp(), draw.randrange(99))
        for _ in range(900)
    ]
    lookups = [
        (draw.choice([*SKEWED_KEYS, "none"]), random_timestamp()) for _ in range(60)
    ] + [("a", at(99))]
    lookups_df = frame(spark, "key string, at timestamp", lookups)
    facts_df = coarsen_timestamps(
        frame(spark, "key string, at timestamp, n long", facts), lookups_df
    )

    def expected_total(key, as_of):
        in_range = (
            (lambda time: time >= as_of)
            if looking_ahead
            else (lambda time: time <= as_of)
        )
        values = [
            n for fact_key, time, n in facts if fact_key == key and in_range(time)
        ]
        return sum(values) if values else None

    result_df = aggregate_as_of(
        facts_df, lookups_df, ["key"], {"n": F.sum}, looking_ahead=looking_ahead
    )
    assert_rows(
        result_df, [(*lookup, expected_total(*lookup)) for lookup in set(lookups)]
    )


@pytest.mark.parametrize("closed", ["start", "end"])
def test_join_periods_matches_brute_force(spark, draw, closed):
    def random_timestamp():
        return at(draw.randrange(20) * 6)

    events = [(n, draw.choice(SKEWED_KEYS), random_timestamp()) for n in range(100)]
    periods = [
        (n, draw.choice(SKEWED_KEYS), random_timestamp(), random_timestamp())
        for n in range(40)
    ]
    joined_df = join_periods(
        frame(
            spark, "event long, key string, at timestamp", [*events, (-1, "a", None)]
        ),
        "at",
        frame(
            spark,
            "n long, key string, period_start timestamp, period_end timestamp",
            periods,
        ),
        ["key"],
        closed=closed,
    )
    expected = [
        (event, n)
        for event, key, time in events
        for n, period_key, start, end in periods
        if key == period_key
        and (start <= time < end if closed == "start" else start < time <= end)
    ]
    assert_rows(joined_df.select("event", "n"), expected)


def test_lookup_table_is_broadcast_only_below_size_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10).withColumn("texts", array(repeat(lit("x"), 1000)))
    broadcast_df, sort_merge_df = (
        facts_df.join(prepare_lookup_table(lookup_df, limit), "id")
        for limit in (20_000, 10_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert_rows(sort_merge_df, collect_rows(broadcast_df))


def test_group_totals_handle_skewed_and_null_keys(spark, draw):
    rows = [(draw.choice([*SKEWED_KEYS, None]), n) for n in range(200)]
    group_sizes = Counter(key for key, _ in rows)
    aggregations = {"size": (F.sum, lit(1))}
    result_df = with_group_totals(
        frame(spark, "key string, n long", rows), ["key"], aggregations, "n"
    )
    assert_rows(result_df, [(key, n, group_sizes[key]) for key, n in rows])


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


@pytest.mark.parametrize("sketch_accuracy", [quantiles.SKETCH_ACCURACY, 10])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, draw, monkeypatch, sketch_accuracy
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", sketch_accuracy)
    groups = {
        "hot": [draw.expovariate(1) for _ in range(30_000)],
        "tied": [float(draw.randrange(3)) for _ in range(500)],
        "pair": [1.0, 2.0],
        None: [-4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "quartile": 0.25, "median": 0.5, "most": 1.0}
    values_df = frame(spark, "key string, value double", rows)
    assert_rows(
        quantiles.exact_quantiles(values_df, ["key"], "value", probabilities),
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


def test_connected_components_of_chain_star_and_pairs_across_partitions(
    spark, draw, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = draw.sample(range(600), 600)
    expected_components = [
        set(chain),
        set(range(1000, 1300)),
        {2000, 2001},
        {2002, 2003},
    ]
    edges = [*zip(chain, chain[1:]), *((n, 1000) for n in expected_components[1])]
    edges += [(2000, 2001), (2001, 2000), (2002, 2003), (3000, 3000)]

    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(frame(spark, "a long, b long", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_least_squares_returns_null_without_unique_solution(spark, draw):
    points = [(draw.random(), draw.gauss(50, 9), draw.random()) for _ in range(200)]
    rows = [
        *(("sound", x, z, 3 * x - z + noise) for x, z, noise in points),
        *(("collinear", x, 0.3 * x + 1, noise) for x, _, noise in points),
        *(("constant feature", x, 0.1, noise) for x, _, noise in points),
        *(("constant target", x, z, 0.1) for x, z, _ in points),
        ("too few", 1.0, 2.0, 3.0),
    ]
    design_matrix = np.array([(1, x, z) for x, z, _ in points])
    target = np.array([row[-1] for row in rows[: len(points)]])
    coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, target)

    training_df = frame(spark, "key string, x double, z double, y double", rows)
    assert_rows(
        solve_normal_equations(
            compute_product_sums(training_df, ["key"], ["x", "z"], "y"), 2
        ),
        [
            ("sound", 200, list(coefficients), 1 - residual / (200 * target.var())),
            ("collinear", 200, None, None),
            ("constant feature", 200, None, None),
            ("constant target", 200, [0.1, 0.0, 0.0], None),
            ("too few", 1, None, None),
        ],
    )


def test_decayed_index_is_numerically_stable_over_many_years(spark, draw):
    days = [*sorted(draw.sample(range(900), 300)), 3000]
    articles = [
        ("gold", at(24 * day).date(), 1 + draw.random(), draw.random()) for day in days
    ]
    schema = "topic string, ingestion_date date, impact_score double, sentiment_polarity double"
    result_by_date = {
        row[1]: row[3:]
        for row in collect_rows(
            compute_decayed_index(frame(spark, schema, articles), 0.5)
        )
    }

    assert len(result_by_date) == days[-1] - days[0] + 1
    for position, (_, as_of_date, _, _) in enumerate(articles, start=1):
        weights = [
            impact * 0.25 ** (as_of_date - day).days
            for _, day, impact, _ in articles[:position]
        ]
        expected_index = np.average(
            [row[-1] for row in articles[:position]], weights=weights
        )
        assert result_by_date[as_of_date] == pytest.approx(
            (sum(weights), expected_index)
        )
    assert result_by_date[at(24 * 2999).date()] == (
        0.0,
        result_by_date[articles[-2][1]][1],
    )


def test_surrogate_ids_are_unique_and_above_existing_ids(spark):
    skewed_df = spark.range(0, 100, 1, 5).filter("id < 30 OR id > 95")
    result_df, last_id = with_surrogate_ids(skewed_df, "row_id", 2**31 - 2)
    ids = {row_id for row_id, _ in collect_rows(result_df)}
    assert len(ids) == 34
    assert 2**31 - 2 < min(ids) <= max(ids) <= last_id


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
