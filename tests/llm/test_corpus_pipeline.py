from collections import Counter

import corpus_pipeline
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    def make_page(n):
        # The footer is too rare to trigger the quality rules, but frequent enough per host for line deduplication.
        return " ".join(generate_words(n, 60)) + ("\nSubscribe today" if n < 12 else "")

    rows = [(n, make_page(n), "ab"[n % 2]) for n in range(60)]
    rows += [(70, "too short", "a"), (71, "buy now " * 30, "a")]
    rows += [(72, make_page(20), "b"), (73, make_page(21) + " indeed", "a")]
    input_df = corpus(rows + EDGE_CASE_ROWS)

    stage_df, ids_by_stage = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        result = stage_df.collect()
        ids_by_stage[name] = Counter(row.doc_id for row in result)
        if name != "bpe_tokens":
            assert stage_df.columns == input_df.columns
            assert all(row.n_chars == len(row.text) for row in result)
            assert any("Subscribe" in row.text for row in result) == (
                name == "quality_rules"
            )

    assert ids_by_stage["quality_rules"] == Counter(
        [*range(60), 72, 73, 9005, 9006, 9006, None]
    )
    assert ids_by_stage["line_dedup"] == ids_by_stage["quality_rules"]
    assert ids_by_stage["near_duplicates"] == Counter([*range(60), 9005, 9006, None])
    assert {ids_by_stage["source_mix"][n] for n in range(60)} == {3}
    assert ids_by_stage["bpe_tokens"] == ids_by_stage["source_mix"]
    assert all(row.round_trips and row.n_tokens for row in result)


def test_keeps_exactly_one_copy_of_same_host_duplicates(spark, corpus, tmp_path):
    def make_article(n):
        return "\n".join(
            " ".join(generate_words(10 * n + line, 15)) for line in range(4)
        )

    rows = [(n, make_article(n), "a") for n in range(300)]
    rows += [(1000 + n, make_article(400), "a") for n in range(5)]
    rows += [(2000 + n, make_article(401), "a") for n in range(500)]
    stage_df = corpus(rows, extra_columns=())
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, stage_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
    expected = [
        *rows[:300],
        (1000, make_article(400), "a"),
        (2000, make_article(401), "a"),
    ]
    assert (
        sorted((row.doc_id, row.text, row.source) for row in stage_df.collect())
        == expected
    )


def test_empty_table_passes_through_every_stage(spark, corpus, tmp_path):
    corpus([], extra_columns=()).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
