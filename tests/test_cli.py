"""Test the command-line interface."""

from datetime import date
from pathlib import Path

from flightlens import cli
from tests.helpers import values


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    for name in cli.find_jobs():
        assert name in usage and f"`{name}`" in readme


def test_runs_job_and_saves_result(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    cli.main(
        ["preview_first_departures", small_data, "--rows", "3", "--save", output_path]
    )
    assert values(spark.read.parquet(output_path), "row_position") == [1, 2, 3]
