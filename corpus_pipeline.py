"""Pipeline that turns raw documents into a tokenised training data mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
The first stage drops null and empty texts, and no stage truncates long texts. Null sources are
treated as a single source, duplicate rows are removed during deduplication, extra columns are
passed through, and empty input produces empty output. Thresholds are inclusive.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.llm import boilerplate, mixing, near_duplicates, tokens
from joblens.scratch import new_scratch_path
from joblens.session import build_session

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or mostly boilerplate documents, and strip boilerplate lines."""
    filtered_df = boilerplate.apply_quality_rules(docs)
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in too many documents of a source, and drop documents left blank.

    Duplicate documents count once, so their lines are preserved and the next stage can keep one.
    """
    cleaned_df = boilerplate.drop_boilerplate_lines(
        docs, count_column=None, copies_count_once=True
    )
    has_words = F.col("text").rlike(mixing.WORD_PATTERN)
    return cleaned_df.filter(has_words).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, and return documents in training order.

    Ties in the shuffled order are broken by id and content, so the order is deterministic.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text and check that its token ids decode back to the original."""
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select("doc_id", "source", "text", text_hash.alias("text_sha256"))
    return tokens.decode(tokens.encode(texts)).select(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        (F.sha2("text", 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared scratch storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
