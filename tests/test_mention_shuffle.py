"""Check that join_mentions does not shuffle a copy of a long expression for every name in it."""

import re

import pytest
from pyspark.sql import functions as F

from joblens.operators.mentions import join_mentions
from tests.support import collect_sorted_tuples
from tests.test_query_plans import get_query_plan

BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


def measure_shuffle_bytes(spark, capsys, n_names: int, whole_word: bool) -> float:
    name_col = F.format_string("row1.c%05d", "id")
    names_df = spark.range(n_names).select(
        F.lit("m").alias("mapper"), name_col.alias("name")
    )
    expression = " + ".join(f"row1.c{n:05d}" for n in range(n_names))
    texts_df = spark.createDataFrame([("m", expression)], "mapper string, text string")
    matches_df = join_mentions(
        names_df, texts_df, ["mapper"], F.col("name"), "text", whole_word=whole_word
    )
    matches_df = matches_df.select("name")
    assert len(matches_df.collect()) == n_names
    matches_df.explain("formatted")
    stage_size_pattern = (
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
    )
    return sum(
        float(n) * BYTES_PER_UNIT[unit]
        for n, unit in re.findall(stage_size_pattern, capsys.readouterr().out)
    )


@pytest.mark.parametrize("whole_word", [True, False])
def test_shuffle_size_scales_linearly_with_name_count(
    spark, capsys, monkeypatch, whole_word
):
    monkeypatch.setattr("joblens.operators.mentions.SMALL_SCOPE_ROWS", 100)
    small_bytes, large_bytes = (
        measure_shuffle_bytes(spark, capsys, n, whole_word) for n in (500, 4000)
    )
    assert 0 < large_bytes < 10 * small_bytes


def test_whole_word_join_shuffles_each_side_once_for_small_scopes(spark):
    names_df = spark.createDataFrame(
        [("m", "a.id"), ("m", "a.id2")], "mapper string, name string"
    )
    expressions = [
        ("m", "a.id2 + ba.id"),
        ("m", "(a.id)"),
        ("m", "(a.id)"),
        ("other", "a.id"),
    ]
    texts_df = spark.createDataFrame(expressions, "mapper string, text string")
    matches_df = join_mentions(
        names_df, texts_df, ["mapper"], F.col("name"), "text", whole_word=True
    )
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(matches_df))) == 2
    assert sorted(collect_sorted_tuples(matches_df, "name", "text")) == [
        ("a.id", "(a.id)"),
        ("a.id2", "a.id2 + ba.id"),
    ]
