import hashlib
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from joblens.llm import tokens
from tests.llm.conftest import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    fragments = [
        *"  \n\t'''stremvld a0.!é中 　\x1c\x85\x00😀",
        "<|endoftext|>",
        "aaaa",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    random_unicode = "".join(chr(rng.randrange(0xD800)) for _ in range(3000))
    texts += [
        random_unicode,
        "a" * 20_001,
        "\n" * 999 + "x",
        "The cat's hat. " * 80_000,
    ]
    return [(n, text, "web") for n, text in enumerate(texts)] + EDGE_CASE_ROWS


def test_token_ids_match_reference_tokenizer_and_round_trip(corpus, rows, library_ids):
    decoded_rows = tokens.decode(tokens.encode(corpus(rows))).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(
        (doc_id, text or "") for doc_id, text, _ in rows
    )
    for row in decoded_rows:
        expected_ids = library_ids(row.text)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected_ids
        assert (row.n_tokens, row.content) == (len(expected_ids), "extra")


def test_report_digests_match_reference(spark, sample_root, library_ids):
    def build_expected_row(text):
        ids = np.array(library_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet").collect()
    report = tokens.round_trip_report(spark, f"{sample_root}/sf0.001").collect()
    assert {row[0]: row[1:] for row in report} == {
        d.doc_id: build_expected_row(d.text) for d in documents
    }


def test_preserves_columns_with_dotted_names(corpus):
    documents_df = corpus([(1, "some text", "web")], extra_columns=["meta.url", "_0"])
    (row,) = tokens.decode(tokens.encode(documents_df)).collect()
    assert (row["meta.url"], row["_0"], row.text) == ("extra", "extra", "some text")


def test_length_report_matches_reference_on_sample_data(
    spark, sample_root, library_ids
):
    documents = spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet").collect()
    report = tokens.token_length_report(spark, f"{sample_root}/sf0.001").collect()
    length_counts = Counter(len(library_ids(document.text)) for document in documents)
    assert {row.n_tokens: row.n_documents for row in report} == length_counts


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark, library_ids):
    partial_char_id = library_ids("😀")[0]
    ids = np.array([*library_ids("ok"), 99_999, partial_char_id], "<u4").tobytes()
    encoded_df = spark.createDataFrame([(ids,), (None,)], "token_ids binary")
    assert [row.text for row in tokens.decode(encoded_df).collect()] == ["ok�", ""]


def test_histogram_totals_quantiles_and_truncation(corpus, rows, library_ids):
    lengths = sorted(len(library_ids(text)) for _, text, _ in rows)
    histogram_df = tokens.compute_length_histogram(corpus(rows)).cache()
    histogram_rows = histogram_df.collect()
    assert {row.n_tokens: row.n_documents for row in histogram_rows} == Counter(lengths)
    for row in histogram_rows:
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)

    limits = [0, 5, 1000, 10**7]
    quantiles = [0.25, 0.5, 0.999, 1]
    assert sorted(
        map(tuple, tokens.compute_truncation_totals(histogram_df, limits).collect())
    ) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert dict(tokens.compute_length_quantiles(histogram_df, quantiles).collect()) == {
        quantile: lengths[math.ceil(quantile * len(lengths)) - 1]
        for quantile in quantiles
    }
    histogram_df.unpersist()


def test_empty_table(corpus):
    assert tokens.compute_length_histogram(corpus([])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.load_vocabulary(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
