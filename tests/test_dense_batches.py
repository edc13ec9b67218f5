"""Dense batches (many requests per session) materialize less data without changing results."""

from unittest.mock import Mock

import pytest
from rollbook.plans import selection
from rollbook.service.requests import get_valid_requests
from rollbook.sources.tables import open_tables
from rollbook.streaming.report_service import ReportService
from tests.support import write_table


@pytest.fixture
def storing(monkeypatch, as_if_large):
    """Treat every batch as dense and return a spy on `selection.materialize`."""
    for name in ("FEW_REQUESTS", "MANY_SESSIONS", "DENSE_REQUESTS_PER_SESSION"):
        monkeypatch.setattr(selection, name, 0)
    monkeypatch.setattr(selection, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(
        selection, "materialize", spy := Mock(wraps=selection.materialize)
    )
    return spy


def test_sessions_are_materialized_only_if_they_can_change_mid_batch(
    spark, awkward, storing
):
    tables = open_tables(spark, awkward).reopened()
    requests_df = get_valid_requests(tables["report_requests"])
    assert selection.Selection.of_requests(
        tables, requests_df, requests_df.count()
    ).is_dense
    assert not storing.called
    overridden_tables = tables.replacing(sessions=tables["sessions"])
    assert selection.Selection.of_requests(
        overridden_tables, requests_df, requests_df.count()
    ).is_dense
    assert storing.call_count == 1
