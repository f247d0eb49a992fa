"""Compare catalog queries with their reference SQL on sample, corrupted and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from courtledger.plans import catalog
from tests.builders import write_dataset
from tests.compare import assert_same_rows, run_statement
from tests.odd_data import write_odd_dataset

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.load_sql_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def datasets(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_odd_dataset(tmp_path_factory.mktemp("odd")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield futures for the selected tests' queries, run concurrently as small queries are latency-bound."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, datasets, name, dataset):
    expected = run_statement(datasets[dataset], name)
    actual = results[name, dataset].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert dataset != "odd" or actual.num_rows > 0


@pytest.mark.parametrize("dataset", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_corrupted_and_empty_tables(results, name, dataset):
    assert (results[name, dataset].result().num_rows == 0) == (dataset == "empty")


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
