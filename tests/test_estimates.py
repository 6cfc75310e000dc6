"""Tests that compare sketch estimates and PageRank scores with exact results."""

import numpy as np
import pytest

from tallyhouse.operators.random_walk import stationary_distribution
from tallyhouse.queries import engagement
from tallyhouse.queries.definitions import get_query_sql
from tests.builders import make_df
from tests.compare import open_database


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with open_database(data_dir) as database:
        return database.sql(sql).fetchall()


def solve_stationary_distribution(
    nodes: list[int], edges: list[tuple]
) -> dict[int, float]:
    """Compute the exact stationary distribution by solving the random walk's balance equations."""
    n_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n_nodes) - transitions.T, np.full(n_nodes, 0.15 / n_nodes)
            ),
        )
    )


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT project, period, date_trunc(period, created_at)::DATE, count(*),
                  count(DISTINCT user_id)
           FROM user_events, unnest(['day', 'week', 'month']) AS periods(period) GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in engagement.approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT project, 'duration_seconds',
                   list(((epoch_us(last_activity_at) - epoch_us(created_at)) || 'e-6')::DOUBLE)
            FROM user_sessions WHERE last_activity_at >= created_at GROUP BY ALL
            UNION ALL
            SELECT project, 'sum_in_usd', list(sum_in_usd::VARCHAR::DOUBLE)
            FROM ({get_query_sql("sum_of_transactions_in_session")}) GROUP BY ALL""",
    )
    values_by_group = {
        (project, metric): np.array(values) for project, metric, values in groups
    }
    estimates = engagement.approx_session_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(values_by_group)
    for project, metric, quantile, n, estimate in estimates:
        values = values_by_group[project, metric]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    counts = run_sql(
        data_dir,
        """SELECT project, dimension, item_id,
                  sum(count(*)) OVER (PARTITION BY project, dimension), count(*)
           FROM (UNPIVOT user_events ON user_id AS 'user', page_id AS 'page'
                 INTO NAME dimension VALUE item_id)
           GROUP BY project, dimension, item_id""",
    )
    exact = {row[:4]: row[4] for row in counts}
    estimates = {
        row[:4]: row[4]
        for row in engagement.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        item for item, n in exact.items() if n >= 0.01 * item[3]
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact[item] >= 0.009 * item[3]
        assert abs(estimate - exact[item]) <= 0.001 * item[3]


def test_page_rank_matches_stationary_distribution(spark, data_dir):
    graphs = run_sql(
        data_dir,
        """SELECT project, list(DISTINCT page_id),
                  list((source, page_id, 1)) FILTER (source <> page_id AND created_at <= deadline)
           FROM (SELECT *, lag(page_id) OVER in_order AS source,
                        lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS deadline
                 FROM user_events
                 WINDOW in_order AS (PARTITION BY project, user_id ORDER BY created_at, id))
           GROUP BY project""",
    )
    exact = {
        (project, page): score
        for project, pages, edges in graphs
        for page, score in solve_stationary_distribution(pages, edges or []).items()
    }
    estimates = {
        row[:2]: row.score for row in engagement.page_rank(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=1e-5)


def test_random_walk_handles_cycles_and_dangling_isolated_and_salted_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.random_walk.LINKS_PER_SALT", 1)
    large_id = 2**62 + 1
    edges = [(1, 2, 1), (1, large_id, 30), (2, 1, 1), (2, large_id, 30)]
    rows = [("g", *edge) for edge in edges] + [("g", None, 9, 5), ("other", None, 1, 1)]
    schema = {
        "graph": "string",
        "source": "bigint",
        "target": "bigint",
        "weight": "bigint",
    }
    result_df = stationary_distribution(make_df(spark, schema, rows))
    exact = {
        ("g", node): score
        for node, score in solve_stationary_distribution(
            [1, 2, large_id, 9], edges
        ).items()
    }
    estimates = {row[:2]: row.score for row in result_df.collect()}
    assert estimates == pytest.approx(exact | {("other", 1): 1.0}, rel=1e-5)
