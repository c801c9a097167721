"""Compare each built-in query with its reference SQL on realistic, dirty, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext
from threading import Lock

import pytest

from netweir.queries.index import all_queries, get_reference_sql
from netweir.queries.reports_sql import FLOW_FINDINGS_SQL
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_results_equal, run_duckdb
from tests.plans import written_plans
from tests.rows import write_landing_tables

QUERIES = all_queries()
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
VIEW_REGISTERING_QUERIES = ("catalog_setup", "conversation_view")


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "realistic": data_root / "sf0.01",
        "odd": data_root / "odd",
        "awkward": write_landing_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_landing_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def sessions(spark, folders):
    return {dataset: spark.newSession() for dataset in folders}


@pytest.fixture(scope="module")
def writes(sessions):
    """Capture write plans from jobs on the edge-case dataset and from all streaming micro-batches."""
    excluded_sessions = [
        session for dataset, session in sessions.items() if dataset != "awkward"
    ]
    with written_plans(lambda session: session not in excluded_sessions) as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, sessions, folders, writes):
    """Yield futures for each selected case's rows and plan. Planning dominates small queries, so run concurrently."""
    catalog_locks = {dataset: Lock() for dataset in folders}

    def run_query(name: str, tables: str):
        with (
            catalog_locks[tables] if name in VIEW_REGISTERING_QUERIES else nullcontext()
        ):
            result = QUERIES[name](sessions[tables], str(folders[tables]))
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in module_items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_avoids_slow_operators(
    outcomes, folders, name, tables
):
    if tables == "odd" and not folders[tables].exists():
        pytest.skip("TEST_DATA_DIR has no tables with nulls and repeats")
    rows, plan = outcomes[name, tables].result()
    assert [operator for operator in SLOW_PLAN_OPERATORS if operator in plan] == []
    if name == "flow_report":
        assert_results_equal(
            rows.drop_columns("message"), run_duckdb(folders[tables], FLOW_FINDINGS_SQL)
        )
    elif sql := get_reference_sql(QUERIES[name]):
        assert_results_equal(rows, run_duckdb(folders[tables], sql))
    if tables == "realistic":
        assert rows.num_rows > 0


def test_write_plans_avoid_slow_operators(outcomes, writes):
    wait(outcomes.values())
    assert writes or ("flow_report", "awkward") not in outcomes
    assert [
        plan
        for plan in writes
        if any(operator in plan for operator in SLOW_PLAN_OPERATORS)
    ] == []
