import itertools
import random

import pytest
from pyspark.sql import functions as F

from joblens.functions.flags import flag
from joblens.operators.constraints import validate_append
from joblens.operators.mentions import join_mentions
from joblens.operators.merge import (
    delete_matching,
    insert_missing,
    keep_matching,
    mark_matching,
    upsert,
)
from joblens.operators.partitioning import find_hot_keys, tiled_join
from joblens.operators.windows import forward_fill
from tests.support import contains_whole_word, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    "_",
    "1",
    "é",
    "𠮷",
    "²",
    ".",
    ".",
    " ",
    "-",
    "\\E",
    "(",
    "\n",
    "",
]


def is_mentioned(name: str, text: str, whole_word: bool) -> bool:
    return contains_whole_word(text, name) if whole_word else name in text


@pytest.mark.parametrize(
    ("whole_word", "small_scope_rows"),
    [(False, 10_000), (False, 300), (False, 0), (True, 0)],
)
def test_join_mentions_matches_brute_force(spark, whole_word, small_scope_rows):
    rng = random.Random(7)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    scopes = [1, 1, 1, 2, None]
    names = [
        (rng.choice(scopes), f"{random_text(2)}.{random_text(3)}") for _ in range(400)
    ]
    texts = [(rng.choice(scopes), random_text(14)) for _ in range(600)]
    expected = {
        (scope, name, body)
        for (scope, name), (text_scope, body) in itertools.product(names, texts)
        if scope is not None
        and scope == text_scope
        and is_mentioned(name, body, whole_word)
    }
    input_dfs = (
        spark.createDataFrame([*names, (1, None)], "scope int, name string"),
        spark.createDataFrame([*texts, (1, None)], "scope int, body string"),
    )
    hot_keys = find_hot_keys(input_dfs, ["scope"], small_scope_rows)
    matches_df = join_mentions(
        *input_dfs,
        ["scope"],
        F.col("name"),
        "body",
        whole_word=whole_word,
        large=hot_keys,
    )
    assert set(collect_sorted_tuples(matches_df)) == expected


def test_join_mentions_handles_skewed_scope_and_long_texts(spark):
    ids_df = spark.range(100_000, 200_000)
    names_df = ids_df.selectExpr("1 AS scope", "'row1.column_' || id AS name")
    texts_df = ids_df.selectExpr(
        "1 AS scope",
        "if(id = 100000, repeat('x', 500000), '') || ' + row1.column_' || id AS body",
    )
    matches_df = join_mentions(names_df, texts_df, ["scope"], F.col("name"), "body")
    assert matches_df.count() == 100_000


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_join_matches_inner_join(spark, tile_rows, monkeypatch):
    monkeypatch.setattr("joblens.operators.partitioning.TILE_ROWS", tile_rows)
    key_expr = "CASE WHEN id < 40 THEN 0 WHEN id < 58 THEN id % 5 END AS key"
    left_df = spark.range(60).selectExpr(key_expr, "id DIV 2 AS a")
    right_df = spark.range(10, 60).selectExpr(key_expr, "id AS b")
    assert collect_sorted_tuples(
        tiled_join(left_df, right_df, ["key"])
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_tiled_join_does_not_replicate_large_side_when_other_side_is_small(
    spark, monkeypatch
):
    monkeypatch.setattr("joblens.operators.partitioning.TILE_ROWS", 10)
    small_df = spark.range(1).selectExpr("0 AS key", "id AS a")
    large_df = spark.range(300_000).selectExpr("0 AS key", "id AS b")
    assert tiled_join(small_df, large_df, ["key"]).count() == 300_000


@pytest.fixture
def stored_and_incoming(spark):
    schema = "key string, turn int, value string, since int"
    stored = [
        ("a", 9, "old", 1),
        ("a", 8, "older", 0),
        ("b", 9, "stays", 1),
        (None, 9, "old", 1),
    ]
    incoming = [
        ("a", 1, "first", 2),
        ("a", 2, None, 2),
        ("c", 1, "x", 2),
        ("c", 2, "y", 3),
    ]
    incoming.append((None, 1, "new", 2))
    return spark.createDataFrame(stored, schema), spark.createDataFrame(
        incoming, schema
    )


def test_upsert_keeps_latest_incoming_row_even_with_nulls(stored_and_incoming):
    stored_df, incoming_df = stored_and_incoming
    merged_df = upsert(stored_df, incoming_df, ["key"], ["turn"])
    assert dict(collect_sorted_tuples(merged_df, "key", "value")) == {
        "a": None,
        "b": "stays",
        "c": "y",
        None: "new",
    }
    assert collect_sorted_tuples(
        upsert(merged_df, incoming_df, ["key"], ["turn"])
    ) == collect_sorted_tuples(merged_df)


def test_upsert_can_preserve_stored_columns(stored_and_incoming):
    merged_df = upsert(*stored_and_incoming, ["key"], ["turn"], preserve=["since"])
    expected = [("a", None, 1), ("b", "stays", 1), ("c", "y", 3), (None, "new", 1)]
    assert collect_sorted_tuples(merged_df, "key", "value", "since") == expected


def test_insert_missing_never_overwrites(stored_and_incoming):
    merged_df = insert_missing(*stored_and_incoming, ["key"], ["turn"])
    expected = {"a": "older", "b": "stays", "c": "x", None: "old"}
    assert dict(collect_sorted_tuples(merged_df, "key", "value")) == expected


def test_matching_ignores_null_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, key string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted_tuples(keep_matching(df, keys_df)) == [(1, "a")]
    assert collect_sorted_tuples(delete_matching(df, keys_df)) == [(2, "b"), (3, None)]
    assert collect_sorted_tuples(mark_matching(df, keys_df, "hit"), "id", "hit") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_validate_append_reports_first_applicable_reject_reason(spark):
    schema = "row_id long, key string, value string"
    incoming = [
        (None, "long"),
        ("a", "long"),
        ("a", "𠮷𠮷𠮷"),
        ("a", "x"),
        ("b", None),
        ("c", "x"),
    ]
    validated_df = validate_append(
        spark.createDataFrame([(99, "c", "x")], schema),
        spark.createDataFrame([(n, *row) for n, row in enumerate(incoming)], schema),
        ["key"],
        {"value": 3},
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(validated_df, "row_id", "reject_reason")
    ]
    assert reasons == [
        "null_key",
        "too_long",
        None,
        "duplicate_key",
        None,
        "duplicate_key",
    ]


def test_forward_fill_respects_partitions_and_propagates_marked_nulls(spark):
    rows = [("f", "x", False), ("f", "a", True), ("f", "y", False), ("f", None, True)]
    rows += [("f", "z", False), ("f", "b", True), ("g", "z", False)]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "n int, file string, v string, marked boolean",
    )
    filled_df = df.select("n", forward_fill("v", F.col("marked"), "file", "n"))
    assert [value for _, value in collect_sorted_tuples(filled_df)] == [
        None,
        "a",
        "a",
        None,
        None,
        "b",
        None,
    ]


@pytest.mark.parametrize("default", [None, True, False])
def test_parse_boolean_accepts_only_lowercase_true_and_false(spark, default):
    df = spark.createDataFrame(
        [("true",), ("false",), ("TRUE",), ("1",), (None,)], "t string"
    )
    expected = {
        "true": True,
        "false": False,
        "TRUE": default,
        "1": default,
        None: default,
    }
    assert dict(collect_sorted_tuples(df.select("t", flag("t", default)))) == expected
