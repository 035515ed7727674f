import pytest

from tremorlake.cli import discover_queries
from tremorlake.schemas import FLAT_SCHEMA

EMPTY_INPUT_ROW_COUNTS = {"time_bounds": 1, "column_profile": len(FLAT_SCHEMA)}


@pytest.fixture(scope="module")
def data_dir(empty_dir):
    return empty_dir


@pytest.mark.parametrize("query", discover_queries().values(), ids=discover_queries())
def test_query_runs_on_empty_tables(results, query):
    assert len(results[query].result().collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )
