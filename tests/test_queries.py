"""Compare each query with its reference SQL, where available, on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmart.catalogue import all_queries, build_standalone_sql
from fleetmart.operators import sizes, skew
from tests.comparison import assert_same_table, run_plain_sql
from tests.rough_data import make_messy_tables, write_tables

QUERIES = all_queries()
WITH_SQL = [name for name in QUERIES if build_standalone_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# These thresholds make the small messy dataset use the query plans intended for 100 TB inputs.
TINY_LIMITS = [
    (sizes, "SMALL_INPUT_BYTES", 0),
    (sizes, "DAILY_SLICES_UP_TO_BYTES", 5_000),
    (skew, "HOT_KEY_ROWS", 50),
    (skew, "SAMPLED_SHARE", 0.5),
]


@pytest.fixture(scope="module")
def data(request):
    with pytest.MonkeyPatch.context() as patch:
        for override in TINY_LIMITS if request.param == "rough-as-if-large" else []:
            patch.setattr(*override)
        yield request.param


@pytest.fixture(scope="module")
def data_dir(data, sample_dir, tmp_path_factory):
    if data == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp(data), {} if data == "empty" else make_messy_tables()
    )


@pytest.fixture(scope="module")
def results(request, spark, awkward_spark, data, data_dir):
    """Run the selected queries concurrently, since planning dominates their runtime on small inputs."""

    def run_query(name):
        return QUERIES[name](
            awkward_spark if data.startswith("rough") else spark, data_dir
        ).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        case["name"]: pool.submit(run_query, case["name"])
        for case in selected
        if case["data"] == data
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize(
    "data", ["empty", "sample", "rough", "rough-as-if-large"], indirect=True
)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_plain_sql(build_standalone_sql(name), data_dir)
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"], indirect=True)
def test_query_without_sql_handles_empty_tables(results, name):
    result = results[name].result()
    if name == "gated_build":
        assert result["outcome"].to_pylist() == ["skipped"] * 14
    else:
        assert result.num_rows == 0
