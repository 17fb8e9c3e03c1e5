"""Tests for the command-line interface."""

import pytest

from dockside import cli
from dockside.plans.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == list(JOBS)


def test_run_prints_and_writes_query_result(spark, sample_dir, out, capsys):
    cli.main(["run", "city_utilization", "--input", sample_dir, "--output", out])
    assert "city_utilization_rate" in capsys.readouterr().out
    cli.main(["tables", "--output", out])
    table_name, table_path = capsys.readouterr().out.split()
    assert (
        table_name == "city_utilization" and spark.read.parquet(table_path).count() == 1
    )


def test_run_rejects_unsupported_job_option(sample_dir):
    with pytest.raises(SystemExit, match="takes no cutoff"):
        cli.main(["run", "city_utilization", "--input", sample_dir, "--cutoff", "0"])
