"""Check that shingles are shuffled only once when building the prefix lists."""

import re

from joblens.llm import prefix_lists
from joblens.operators.snapshots import snapshot
from tests.support import collect_sorted_tuples


def test_shingles_are_shuffled_once_with_auto_broadcast_disabled(
    spark, capsys, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shingle_sets = [(0, 5, [1, 2, 3, 4, 5]), (1, 5, [1, 2, 3, 4, 6]), (2, 3, [4, 7, 8])]
    segments_df = session.createDataFrame(
        shingle_sets, "node long, size long, shingles array<long>"
    )
    segments_df = snapshot(segments_df).rows

    def explain_and_snapshot(df, total_of=None):
        df.collect()
        df.explain()
        return snapshot(df, total_of)

    monkeypatch.setattr(prefix_lists, "snapshot", explain_and_snapshot)
    prefix_index = prefix_lists.PrefixLists(segments_df, 60)
    final_plans = re.findall(
        r"(?s)== Final Plan ==(.*?)== Initial Plan ==", capsys.readouterr().out
    )
    assert "".join(final_plans).count("Generate explode(shingles") == 1
    assert sorted(
        collect_sorted_tuples(prefix_index.members, "list", "node", "rest")
    ) == [(1, 0, 4), (1, 1, 4)]
