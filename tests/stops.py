"""Helpers for injecting driver failures after selected commits and restarting the job."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightlens.sources import files


class Stopped(Exception):
    """Raised to simulate a crash of the Spark application."""


def record_commits(monkeypatch):
    """Record commits as (table, mark) and fail once after each commit matching ``stop_if``."""

    class CommitLog(list):
        stop_if = staticmethod(lambda table, mark: False)

    commit_log = CommitLog()
    create_text = files.create_text

    def commit(spark, path: str, text: str) -> None:
        create_text(spark, path, text)
        commit_log.append((Path(path).parents[1].name, json.loads(text)["mark"]))
        if commit_log.count(commit_log[-1]) == 1 and commit_log.stop_if(
            *commit_log[-1]
        ):
            raise Stopped

    monkeypatch.setattr(files, "create_text", commit)
    return commit_log


def run_until_finished(job):
    """Run the job, retrying on simulated failures, and return its result and attempt count."""
    for attempt in range(1, 10):
        try:
            return job(), attempt
        except (Stopped, StreamingQueryException) as error:
            if Stopped.__name__ not in f"{type(error).__name__} {error}":
                raise
    pytest.fail("The job made no progress")
