"""Tests for the command-line interface."""

import pytest

from rentroll import cli
from tests.comparison import assert_matches_definition


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions_by_job = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions_by_job.keys() == cli.discover_jobs().keys()


def test_run_writes_full_result_to_output_path(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--source-dir",
        messy_dir,
        "--as-of",
        "2026-06-30",
        "--output",
        output_path,
    ]
    assert cli.main(["run", "property_dim", *options]) == 0
    assert_matches_definition(
        spark.read.parquet(output_path), "property_dim", messy_dir
    )


def test_run_rejects_unsupported_job_option(messy_dir):
    with pytest.raises(SystemExit, match="takes no target_dir"):
        cli.main(
            ["run", "tenant_dim", "--source-dir", messy_dir, "--target-dir", "anywhere"]
        )


@pytest.mark.usefixtures("spark")
def test_violations_prints_failing_rows(messy_dir, capsys):
    cli.main(
        [
            "violations",
            "staging",
            "accepted_values",
            "work_orders",
            "priority",
            "--source-dir",
            messy_dir,
        ]
    )
    assert "urgent" in capsys.readouterr().out
