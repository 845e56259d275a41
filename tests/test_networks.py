"""Tests for centrality and community detection, checked against dense NumPy computations."""

from itertools import combinations, permutations

import numpy as np
import pytest

from newsflow.networks import queries
from newsflow.networks.centrality import compute_page_rank
from newsflow.networks.co_mentions import build_co_mention_graph
from newsflow.networks.communities import find_communities
from newsflow.operators.enrich import with_mentions
from newsflow.sources.schemas import LISTINGS
from newsflow.sql import load_statement
from tests.compare import assert_rows, collect_rows, run_sql
from tests.made_up import article, bronze, frame


def make_bidirectional_edges(spark, pairs):
    edges = [(*endpoints, 1.0) for a, b in pairs for endpoints in ((a, b), (b, a))]
    return frame(spark, "node string, neighbour string, weight double", edges)


def exact_page_rank(weights):
    num_nodes = len(weights)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(0),
        [0.15 / num_nodes] * num_nodes,
    )


@pytest.fixture(scope="module")
def network(sample_dir):
    """Return the sample's co-mentioned tickers, sorted, and their weighted adjacency matrix."""
    listed_symbols = {
        symbol
        for (symbol,) in collect_rows(
            run_sql("SELECT symbol FROM listings", sample_dir)
        )
    }
    mentions = run_sql(load_statement("ticker_mentions"), sample_dir)[
        "mentioned_tickers"
    ].to_pylist()
    groups = [
        group for group in map(listed_symbols.intersection, mentions) if len(group) > 1
    ]
    ticker_index = {
        ticker: index for index, ticker in enumerate(sorted(set().union(*groups)))
    }
    weights = np.zeros((len(ticker_index), len(ticker_index)))
    for group in groups:
        for a, b in combinations(group, 2):
            weights[ticker_index[a], ticker_index[b]] += 1 / (len(group) - 1)
    return list(ticker_index), weights + weights.T


def test_edge_weights_sum_to_one_per_article_and_listed_ticker(spark):
    symbols = ["Q" + "".join(letters) for letters in combinations("ABCDEFGHIJKLM", 2)]
    listings = [
        {"listing_id": n, "symbol": symbol}
        for n, symbol in enumerate([*symbols, "QAB"])
    ]
    titles = ["QAC QAB QAB CEO", "QAB QAC", "QAB alone", None, " ".join(symbols)]
    articles_df = with_mentions(
        bronze(spark, *(article(n, title) for n, title in enumerate(titles)))
    )
    expected = [
        (a, b, 1 / (len(symbols) - 1) + (2 if {a, b} == {"QAB", "QAC"} else 0))
        for a, b in permutations(symbols, 2)
    ]
    assert_rows(
        build_co_mention_graph(articles_df, frame(spark, LISTINGS, listings)), expected
    )


def test_centrality_matches_exact_page_rank(spark, sample_dir, network):
    tickers, weights = network
    result = (
        queries.ticker_centrality(spark, sample_dir).toPandas().sort_values("ticker")
    )
    assert list(result.ticker) == tickers
    assert list(result.neighbours) == list((weights > 0).sum(0))
    assert list(result.strength) == list(weights.sum(0).round())
    assert np.abs(result.centrality - exact_page_rank(weights)).sum() < 1e-7


def test_page_rank_converges_on_star_graph_with_disconnected_pair(spark):
    pairs = [(0, 1), (0, 2), (0, 3), (4, 5)]
    weights = np.zeros((6, 6))
    weights[tuple(zip(*pairs))] = 1
    edges_df = make_bidirectional_edges(spark, [(str(a), str(b)) for a, b in pairs])
    result = compute_page_rank(edges_df, tolerance=1e-4).toPandas().sort_values("node")
    assert np.abs(result.centrality - exact_page_rank(weights + weights.T)).sum() < 1e-4


def test_no_node_move_or_community_merge_improves_modularity(
    spark, sample_dir, network
):
    tickers, weights = network
    result = (
        queries.ticker_communities(spark, sample_dir).toPandas().sort_values("ticker")
    )
    assert list(result.ticker) == tickers
    tickers_by_community = result.groupby("community").ticker
    assert (tickers_by_community.transform("min") == result.community).all()
    assert (tickers_by_community.transform("size") == result.community_size).all()

    normalized_weights = weights / weights.sum()
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(0), normalized_weights.sum(0)
    )
    membership = (
        result.community.to_numpy()[:, None] == result.community.unique()
    ).astype(float)
    community_modularity = membership.T @ modularity_matrix @ membership
    assert community_modularity.trace() >= 0.3
    assert 2 * np.triu(community_modularity, 1).max() <= 0.001
    node_gains = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    assert 2 * (node_gains.max(1) - (node_gains * membership).sum(1)).max() <= 0.001

    intra_adjacency = (weights > 0) * (membership @ membership.T)
    num_components = (
        np.linalg.eigvalsh(np.diag(intra_adjacency.sum(0)) - intra_adjacency) < 1e-8
    ).sum()
    assert num_components == result.community.nunique()


def test_cliques_joined_by_one_edge_form_separate_communities(spark):
    pairs = [*combinations("abcd", 2), *combinations("efgh", 2), ("d", "e"), ("x", "y")]
    expected = [
        (node, group[0], len(group))
        for group in ("abcd", "efgh", "xy")
        for node in group
    ]
    assert_rows(find_communities(make_bidirectional_edges(spark, pairs)), expected)


def test_empty_graph_returns_no_rows(spark):
    assert compute_page_rank(make_bidirectional_edges(spark, [])).isEmpty()
    assert find_communities(make_bidirectional_edges(spark, [])).isEmpty()
