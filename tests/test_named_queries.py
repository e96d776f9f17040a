"""Check named queries against their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from logkiln.cli import get_named_queries
from logkiln.models import duckdb_sql as model_sql
from tests.awkward_snapshot import make_edge_case_tables, write_snapshot
from tests.builders import physical_plan
from tests.oracle import connect, diff_against_sql

# The reference SQL for these queries covers every column except the last, which is the prediction.
MODEL_REFERENCE_SQL = {
    "predict_server_errors": model_sql.HOLDOUT_OUTCOMES,
    "predict_latency": model_sql.HOLDOUT_LATENCIES,
    "infer_missing_levels": model_sql.HOLDOUT_LEVELS,
    "forecast_hourly_traffic": model_sql.ACTUAL_HOURLY_TRAFFIC,
    "cluster_clients": model_sql.CLIENT_PROFILES,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def snapshot(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.001")
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(spark, snapshot):
    """Yield a future of each query's rows and physical plan, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(query):
        df = query(spark, snapshot)
        return df.toArrow(), physical_plan(df)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, query)
            for name, query in get_named_queries().items()
        }


@pytest.mark.parametrize("name", sorted(MODEL_REFERENCE_SQL))
def test_model_queries_return_expected_rows_with_non_null_predictions(
    name, results, snapshot
):
    table, _ = results[name].result()
    *reference_cols, prediction_col = table.column_names
    sql = MODEL_REFERENCE_SQL[name]
    assert diff_against_sql(table.select(reference_cols), connect(snapshot), sql) == ""
    assert not table[prediction_col].to_pandas().isna().any()


def test_template_counts_sum_to_non_blank_line_count(results, snapshot):
    templates, _ = results["mine_message_templates"].result()
    messages = (
        connect(snapshot)
        .sql("SELECT coalesce(message, '') FROM log_history")
        .fetchall()
    )
    line_count = sum(
        bool(line.strip()) for (message,) in messages for line in message.split("\n")
    )
    assert sum(templates["lines"].to_pylist()) == line_count


def test_queries_avoid_cross_joins_and_row_at_a_time_python_udfs(results):
    for name, future in results.items():
        _, plan = future.result()
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert operator not in plan, name
