"""Test that each query expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.queries import catalog, plain_sql
from tests.compare import assert_same_table, run_sql

# Maps each data directory fixture to the Spark session fixture used to query it.
SESSIONS = {"sample_dir": "spark", "awkward_dir": "strained", "empty_dir": "spark"}


def compare(name, session, data_dir) -> int:
    expected = run_sql(plain_sql.render_sql(name), data_dir)
    assert_same_table(catalog()[name](session, data_dir), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare,
                case["name"],
                request.getfixturevalue(SESSIONS[case["tables"]]),
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSIONS)
@pytest.mark.parametrize("name", plain_sql.names())
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty_dir"
