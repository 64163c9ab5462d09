"""Task sizes stay bounded when finding mutual pairs among direct and resolved edges."""

from dataclasses import replace

from linkweave.operators.link_reports import redirect_effect
from tests.support import TARGET_OFFSET, make_path_edges, rows, make_tiny_dump
from tests.test_task_sizes import N_EDGES, measure_max_task_rows, make_random_edges


def test_redirect_effect_distributes_links_across_tasks(spark):
    link_exprs = ["src AS pl_from", f"dst + {TARGET_OFFSET} AS pl_target_id"]
    links = make_random_edges(spark).selectExpr(*link_exprs)
    dump = replace(make_tiny_dump(spark, make_path_edges(range(2000))), pagelinks=links)
    assert (
        measure_max_task_rows(spark, lambda: rows(redirect_effect(dump))) < N_EDGES / 4
    )
