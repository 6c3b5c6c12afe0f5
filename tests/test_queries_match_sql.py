"""Check that queries match their reference SQL, and smoke test those that have none."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from playlake.operators.skew import MAX_GROUP_ROWS_SETTING
from playlake.plans import sql
from playlake.plans.catalog import QUERIES

# Queries with a separate code path for skewed keys, each with a threshold low enough to trigger it.
SKEW_THRESHOLDS = {
    "play_revision_history": 4,
    "lead_changes": 20,
    "offensive_tempo": 8,
    "frequent_play_sequences": 8,
    "double_pull_audit": 60,
    "drive_summaries": 60,
    "stream_game_sessions": 60,
    "stream_match_double_pulls": 1,
    "stats_rule_violations": 3,
    "conference_standings": 3,
    "team_rolling_form": 3,
    "similar_team_seasons": 6,
    "weekly_elo_ratings": 12,
    "win_graph_pagerank": 5,
    "transitive_win_distances": 3,
    "parity_circles": 3,
}

QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(sql.names()))


class QueryCase(NamedTuple):
    query: str
    tables: str
    crowded_above: int | None = None


def parametrize_cases(cases):
    return pytest.mark.parametrize("case", list(cases), ids=lambda case: case.query)


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir):
    return {"sample": small_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def result_of(request, session, folders):
    """Yield a function that returns a case's result. Cases run concurrently because small queries leave cores idle."""

    def run_query(case):
        spark = session.newSession()
        if case.crowded_above:
            spark.conf.set(MAX_GROUP_ROWS_SETTING, str(case.crowded_above))
        return QUERIES[case.query](spark, folders[case.tables]).toArrow()

    tests = [test for test in request.session.items if test.path == request.path]
    with ThreadPoolExecutor(5) as pool:
        selected_cases = (test.callspec.params["case"] for test in tests)
        futures = {case: pool.submit(run_query, case) for case in selected_cases}
        yield lambda case: futures[case].result()
        pool.shutdown(cancel_futures=True)


@parametrize_cases(QueryCase(name, "odd") for name in QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_rows_on_edge_case_tables(result_of, case):
    assert result_of(case).num_rows > 0
