"""Tests for context variable resolution. All hosts and passwords here are dummy values."""

from joblens.plans import reports
from tests.support import (
    make_job_file,
    node,
    parameter,
    collect_sorted_tuples,
    write_tables,
    build_xml,
)

# Maps each parameter value to its expected result in the (dev, prod) environments.
EXPECTED_RESOLUTIONS = {
    ' "jdbc://" +\n context.host+":1" ': ("jdbc://context.port:1", "unset"),
    "context.port": ("2", "9"),
    '"context.host\n"': ("context.host\n", "context.host\n"),
    r'"\"\\n\t\101\uuD83D\ude00\7" + context.port': ('"\\n\tA😀\a2', '"\\n\tA😀\a9'),
    "context.word + context.port": ("secret", "unset"),
    "context.Port": ("unset", "unset"),
    "context.port.trim()": ("code", "code"),
    "context.port + 1": ("code", "code"),
    r'"c:\data" + context.port': ("code", "code"),
}


def build_context_xml(name, *variables):
    variable_elements = (
        build_xml("contextParameter", name=n, value=v, type=t) for n, v, t in variables
    )
    return build_xml("context", *variable_elements, name=name)


def test_settings_are_resolved_per_environment(spark, tmp_path):
    contexts = [
        build_context_xml("dev", ("host", "context.port", None), ("port", "1", None)),
        build_context_xml(
            "dev", ("port", "2", None), ("word", "made-up", "id_Password")
        ),
        build_context_xml(
            "prod", ("host", "db", None), ("host", None, None), ("port", "9", None)
        ),
        build_context_xml(None, ("port", "0", None)),
    ]
    settings = [
        parameter(str(n), value) for n, value in enumerate(EXPECTED_RESOLUTIONS)
    ]
    settings += [parameter("PASS", "context.port", "PASSWORD")]
    settings += [
        parameter("HOST", "context.host"),
        parameter("HOST", '"the last one counts"'),
    ]
    inactive_node = node("off_1", parameter("ACTIVATE", "false", "CHECK"), settings[1])
    files = [make_job_file("P.a_1", *contexts, node("tDB_1", *settings), inactive_node)]
    files.append(make_job_file("P.without_environments_1", node("tDB_1", *settings)))

    data_dir = write_tables(tmp_path, workspace_files=files)
    resolved_df = reports.resolve_context_settings(spark, data_dir)
    expected = dict(enumerate(EXPECTED_RESOLUTIONS.values())) | {
        "PASS": ("secret", "secret")
    }
    assert set(collect_sorted_tuples(resolved_df)) == {
        ("P", "a", "tDB_1", str(name), environment)
        + (
            (result, None)
            if result in ("code", "unset", "secret")
            else ("resolved", result)
        )
        for name, results in expected.items()
        for environment, result in zip(("dev", "prod"), results)
    }
