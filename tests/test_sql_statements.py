"""Test each query that has a reference SQL statement against DuckDB's result for that statement."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tabgrove.queries.catalog import all_queries
from tests.helpers import assert_rows, connect_duckdb, physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def step_plans(spark):
    """Capture the physical plan of every intermediate DataFrame that the queries checkpoint or write."""
    plans = []

    def capture_plans(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(physical_plan(get_df(instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            capture_plans(dataframe_cls.checkpoint, lambda df: df),
        )
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                name,
                capture_plans(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, spread_out, small_tables, awkward_tables, step_plans):
    """Yield a (result, physical plan) future for each selected query and tables directory.

    The queries run concurrently because small Spark jobs spend most of their time waiting.
    """

    def run_query(name, session, tables_dir):
        result_df = QUERIES[name](session, tables_dir)
        return result_df.toArrow(), physical_plan(result_df)

    sessions = {small_tables: spark, awkward_tables: spread_out}
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: {
                tables_dir: pool.submit(run_query, name, session, tables_dir)
                for tables_dir, session in sessions.items()
            }
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, step_plans, name):
    for tables_dir, future in runs[name].items():
        actual, plan = future.result()
        expected = connect_duckdb(tables_dir).sql(STATEMENTS[name]).to_arrow_table()
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert actual.num_rows > 0
        assert_rows(actual, expected)
        step_plans.append(plan)
    while step_plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", step_plans.pop()
        )
