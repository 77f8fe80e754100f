"""Tests for the corpus job CLI."""

from flightlens import cli
from flightlens.llm.__main__ import COMMANDS
from tests.llm.helpers import stored


def test_cli_options_match_job_parameters():
    parse = cli.build_parser(COMMANDS).parse_args
    assert parse(["source_mix", "in", "--weights", "3", "0.5"]).weights == [3, 0.5]
    assert parse(["near_duplicates", "in", "--shingle-words", "7"]).shingle_words == 7


def test_cli_runs_job_and_saves_result(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["chat_examples", small_data, "--save", str(tmp_path / "trees")], COMMANDS)
    trees = spark.read.parquet(str(tmp_path / "trees")).collect()
    conv_ids = [(entry.conv_id,) for tree in trees for entry in tree.conversations]
    assert sorted(conv_ids) == sorted(
        set(stored(small_data, "conversations", "conv_id"))
    )
