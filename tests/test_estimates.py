"""Tests that jobs with approximate results stay within their documented error bounds."""

from collections import Counter

from joblens import tables
from joblens.analysis import column_types, projects
from joblens.plans import reports
from joblens.sources.store import AuditStore
from tests.model import group_by_key
from tests.support import read_rows, run_sql, collect_sorted_tuples, write_tables


def test_cardinalities_are_close_to_exact_counts(spark, data_dir, database):
    exact_counts = run_sql(
        database,
        """SELECT nameproject, count(*) AS parameter_rows, count(DISTINCT namejob) AS jobs,
            count(DISTINCT (namejob, aud_componentvalue))
                FILTER (aud_componentvalue IS NOT NULL) AS components,
            count(DISTINCT aud_valueelementnode) AS parameter_values
        FROM aud_elementnode GROUP BY ALL ORDER BY nameproject""",
    )
    estimates = (
        reports.approx_project_cardinalities(spark, data_dir)
        .sort("nameproject")
        .collect()
    )
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == (exact["nameproject"], exact["parameter_rows"])
        for name in ("jobs", "components", "parameter_values"):
            assert abs(estimate[name] - exact[name]) <= max(2, 0.05 * exact[name])


def test_cardinality_estimates_handle_large_and_zero_counts(spark):
    parameters_df = spark.range(1_000_000).selectExpr(
        "'P' AS nameproject",
        "string(id) AS namejob",
        "string(NULL) AS aud_componentvalue",
        "'' AS aud_valueelementnode",
    )
    estimate = projects.estimate_cardinalities(parameters_df).first()
    assert abs(estimate.jobs - 1_000_000) < 50_000
    assert (estimate.components, estimate.parameter_values) == (0, 1)


def test_length_quantiles_are_within_rank_error_bounds(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    all_rows = read_rows(data_dir, "aud_elementnode")
    rows = [row for row in all_rows if row["aud_valueelementnode"] is not None]
    groups = group_by_key(rows, ["aud_nameelementnode"])
    groups.pop((None,), None)
    for stats in reports.approx_value_length_quantiles(spark, data_dir).collect():
        lengths = [
            len(row["aud_valueelementnode"])
            for row in groups.pop((stats.parameter_name,))
        ]
        assert (stats.value_count, stats.max_length) == (len(lengths), max(lengths))
        for quantile, estimate in (
            (0.5, stats.p50),
            (0.9, stats.p90),
            (0.99, stats.p99),
        ):
            assert estimate in lengths
            assert (
                sum(length <= estimate for length in lengths)
                >= (quantile - 0.005) * len(lengths) - 1
            )
            assert (
                sum(length < estimate for length in lengths)
                <= (quantile + 0.005) * len(lengths) + 1
            )
    assert not groups


def test_type_suggestions_are_accurate_on_held_out_jobs_and_deterministic(
    spark, sample_root
):
    columns_df = AuditStore(spark, str(sample_root / "sf0.01")).read(
        tables.SCHEMA_COLUMNS
    )
    rows = collect_sorted_tuples(column_types.suggest_types(columns_df))
    assert len(rows) == columns_df.filter("aud_columnname IS NOT NULL").count()
    match_counts = Counter(
        declared == suggested for _, declared, suggested, _ in rows if declared
    )
    assert match_counts[True] / match_counts.total() >= 0.9
    assert sum(is_suspect for *_, is_suspect in rows) == match_counts[False]
    assert (
        collect_sorted_tuples(column_types.suggest_types(columns_df.repartition(5)))
        == rows
    )


def test_type_suggestions_do_not_leak_labels_from_same_job(spark, tmp_path):
    def get_suggested_types(subdir, *columns):
        field_names = ("namejob", "aud_columnname", "aud_type")
        rows = [dict(zip(field_names, column, strict=True)) for column in columns]
        data_dir = write_tables(tmp_path / subdir, aud_metadata=rows)
        return [
            row[2]
            for row in collect_sorted_tuples(
                reports.suggest_column_types(spark, data_dir)
            )
        ]

    same_name_columns = [("a", "x", "int"), ("a", "x", "int"), ("b", "x", "text")]
    assert get_suggested_types("same", *same_name_columns) == ["text", "text", "int"]
    one_labelled_job = [("a", "x", "int"), ("a", "x", None), ("b", "y", None)]
    assert get_suggested_types("one", *one_labelled_job) == [None, None, "int"]
