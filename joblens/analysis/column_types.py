"""Suggest a schema column's type from how similar columns are typed in other jobs.

The model is a decision list. Each feature (``cue``) of a column, such as its name suffix, predicts
the type it most often occurs with, and the most reliable feature determines the prediction.
Training only requires counts, so jobs are hashed into cross-validation folds and each fold's model
uses the counts from the other folds. This prevents leakage: no column is scored by a model trained
on its own job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.operators.merge import build_lookup_table
from joblens.tables import JOB

# Added to the denominator of a feature's accuracy to avoid overconfidence in rare features.
_RELIABILITY_SMOOTHING = 1.0


def _explode_features(profiles: DataFrame) -> DataFrame:
    profile = F.col("profile")
    name = F.lower(profile["aud_columnname"])
    suffix = F.substring_index(name, "_", -1)
    format_fields = [
        F.coalesce(profile[field], F.lit(""))
        for field in ("aud_pattern", "aud_precision")
    ]
    features = (
        [name],
        [suffix],
        [F.substring_index(name, "_", -2)],
        [profile["aud_sourcetype"]],
        [*format_fields, profile["aud_length"]],
        [*format_fields, suffix],
    )
    hashes = (
        F.xxhash64(F.lit(index), *feature) for index, feature in enumerate(features)
    )
    return profiles.withColumn("cue", F.explode(F.array(*hashes)))


def _learn_type_rules(training_df: DataFrame, num_folds: int) -> DataFrame:
    """Learn the best ``rule`` (reliability and type) per feature and fold from the other folds."""
    out_of_fold_counts = (
        F.count_if(F.col("fold") != fold) for fold in range(num_folds)
    )
    counts = (
        _explode_features(training_df)
        .groupBy("cue", "declared_type")
        .agg(F.array(*out_of_fold_counts).alias("counts"))
        .select("cue", "declared_type", F.posexplode("counts").alias("fold", "seen"))
        .filter(F.col("seen") > 0)
    )
    rule = F.struct(
        (F.max("seen") / (F.sum("seen") + _RELIABILITY_SMOOTHING)).alias("reliability"),
        F.max(F.struct("seen", "declared_type"))["declared_type"].alias("type"),
    )
    return build_lookup_table(counts, ["cue", "fold"], rule.alias("rule"))


def _add_fallback_type(columns: DataFrame) -> DataFrame:
    """Add a fallback type from another job, for columns that share no feature with other folds."""
    job = F.struct(*JOB)
    example = F.struct(job.alias("job"), F.col("declared_type").alias("type"))
    min_max_examples = columns.filter(F.col("declared_type").isNotNull()).agg(
        F.struct(F.min(example).alias("first"), F.max(example).alias("last"))
    )
    first = F.col("examples.first")
    last = F.col("examples.last")
    return columns.withColumn("examples", min_max_examples.scalar()).withColumn(
        "fallback_type",
        F.when(first["job"] != job, first["type"]).when(
            last["job"] != job, last["type"]
        ),
    )


def suggest_types(schema_columns: DataFrame, num_folds: int = 10) -> DataFrame:
    """Predict a ``suggested_type`` for each named column.

    ``is_suspect`` flags columns whose declared type differs from the prediction.
    """
    columns = schema_columns.filter(F.col("aud_columnname").isNotNull()).select(
        "row_id",
        *JOB,
        F.col("aud_type").alias("declared_type"),
        F.pmod(F.xxhash64(*JOB), F.lit(num_folds)).cast("int").alias("fold"),
        F.struct(
            "aud_columnname",
            "aud_sourcetype",
            "aud_length",
            "aud_precision",
            "aud_pattern",
        ).alias("profile"),
    )
    rules = _learn_type_rules(
        columns.filter(F.col("declared_type").isNotNull()), num_folds
    )
    # Many columns share a profile, so score each profile once per fold rather than once per row.
    matched_rules = _explode_features(
        columns.select("profile", "fold").distinct()
    ).join(rules, ["cue", "fold"])
    predictions = build_lookup_table(
        matched_rules, ["profile", "fold"], F.max("rule")["type"].alias("learnt_type")
    )
    suggested_type = F.coalesce("learnt_type", "fallback_type")
    return (
        _add_fallback_type(columns)
        .join(predictions, ["profile", "fold"], "left")
        .select(
            "row_id",
            "declared_type",
            suggested_type.alias("suggested_type"),
            (F.col("declared_type") != suggested_type)
            .eqNullSafe(True)
            .alias("is_suspect"),
        )
    )
