"""Tests that every query with an exact result matches its DuckDB reference in rows and types."""

from importlib import import_module

import pytest

from cartlake.operators.sequence import HOT_ROWS_SETTING
from tests.support import (
    assert_same_table,
    discover_queries,
    run_queries,
    run_sql,
    settings,
)

PACKAGES = ("bronze", "silver", "gold", "history", "audits", "analytics")

# Exclude sketch-based approximations and per-month file counts, which have no exact expected value.
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in discover_queries(
        import_module(f"cartlake.plans.{package}.queries")
    ).items()
    if not name.startswith("approx_") and name != "write_month_clustered"
}


@pytest.fixture(scope="module", params=["typical", "awkward"])
def archive(request, data_root, awkward_archive):
    return f"{data_root}/sf0.001" if request.param == "typical" else awkward_archive


@pytest.fixture(scope="module")
def results(request, spark, archive, awkward_archive):
    """Run the selected queries, forcing hot-key splitting on the edge-case archive."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with settings(
        spark, {HOT_ROWS_SETTING: "15"} if archive == awkward_archive else {}
    ):
        return run_queries(spark, {name: QUERIES[name] for name in names}, archive)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, archive, results):
    sql_module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    assert_same_table(
        results[name].result(), run_sql(archive, getattr(sql_module, name.upper()))
    )
