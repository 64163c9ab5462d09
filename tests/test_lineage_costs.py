"""Tests that component lineage reuses link resolution lookups for the old and new components."""

from unittest.mock import Mock

from linkweave.operators import links
from linkweave.plans import changes, changes_sql
from tests import made_up_wiki
from tests.support import assert_matches_sql


def test_link_target_map_is_built_once_for_old_and_new_components(
    spark, tmp_path, monkeypatch
):
    root = made_up_wiki.write(tmp_path, made_up_wiki.make_edge_case_tables(seed=2))
    monkeypatch.setattr(
        links, "link_target_map", target_map_spy := Mock(wraps=links.link_target_map)
    )
    assert_matches_sql(
        changes.component_lineage(spark, root), changes_sql.COMPONENT_LINEAGE, root
    )
    assert target_map_spy.call_count == 1
