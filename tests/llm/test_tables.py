"""Test joining filter results back to the documents table."""

import pytest

from opsflow.llm import tables
from opsflow.session import overridden
from tests.comparing import collect_rows
from tests.llm.corpus import NO_BROADCAST_SETTINGS
from tests.test_plans import get_executed_plan


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_ids_are_broadcast_only_up_to_the_limit(
    spark, table, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", limit)
    docs = table("doc_id bigint", [(1,), (2,), (3,)])
    with overridden(spark, NO_BROADCAST_SETTINGS):
        filtered_docs = tables.exclude_documents(docs, docs.where("doc_id < 3"))
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_docs)) == broadcast
        assert collect_rows(filtered_docs) == [(3,)]
