"""The pairing stream uses one stateful operator and does not replay earlier batches on restart."""

from pathlib import Path

from linkweave.streaming.mutual_links import PairingStream
from tests.support import parse_edges, create_edges_df, rows


def test_emits_each_pair_once_with_one_state_operator_and_no_changelog(
    spark, workspace, tmp_path
):
    job = PairingStream(str(tmp_path / "inbox"), workspace)
    for batch in ("1>2 2>1 3>4 5>5", "1>2 2>1 4>3 4>3", "3>4 2>1 6>7"):
        create_edges_df(spark, parse_edges(batch)).write.parquet(job.inbox, "append")
        query = job.start()
        query.awaitTermination()
        assert len(query.lastProgress["stateOperators"]) == 1
    assert rows(job.result()) == [(1, 2), (3, 4)]
    assert not list(Path(workspace.root.uri).rglob("*.changelog"))
