"""Tests for the CLI, run in-process against the test Spark session."""

import inspect
from pathlib import Path

import pytest

from coinloom.cli import main
from coinloom.registry import get_all_jobs
from tests.comparing import read_csv_files

pytestmark = pytest.mark.usefixtures("spark")


def test_generate_then_report(tmp_path, capsys, caplog):
    main(["generate", "--rows", "500", "--seed", "7", "--output", str(tmp_path)])
    path_args = ["--input", f"{tmp_path}/dataset", "--output", str(tmp_path)]

    main(["report", *path_args])
    [ranking] = read_csv_files(tmp_path / "avg_price_by_crypto")
    coins = ["Bitcoin", "Ethereum", "Solana", "Polkadot", "Cardano"]
    assert [row[0] for row in ranking[1:]] == coins
    assert "total_fees_usd" in capsys.readouterr().out
    assert "price_usd: double" in caplog.text and "Read 500 rows" in caplog.text

    main(
        [
            "cached-report",
            *path_args,
            "--partitions",
            "3",
            "--declared-types",
            "--single-line",
        ]
    )
    assert sum(map(len, read_csv_files(tmp_path / "avg_price_by_crypto"))) == len(coins)
    assert "into 3 partitions" in caplog.text


def test_chain_command_runs_end_to_end(tmp_path, awkward_dir, capsys):
    main(["chain", "--rows", "200", "--lists", awkward_dir, "--output", str(tmp_path)])
    assert "Never Traded" in capsys.readouterr().out


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_job_with_description():
    docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, job in get_all_jobs().items():
        assert f"`{name}`\n\n{inspect.getdoc(job).splitlines()[0]}" in docs


def test_run_command_saves_job_result(spark, awkward_dir, tmp_path):
    path_args = [
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--save",
        f"{tmp_path}/saved",
    ]
    main(["run", "exchange_history", *path_args])
    saved_df, published_df = (
        spark.read.parquet(str(path)) for path in tmp_path.iterdir()
    )
    assert saved_df.count() == published_df.count() > 0


def test_output_option_is_rejected_for_job_that_writes_no_output(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "row_count", "--data", awkward_dir, "--output", str(tmp_path)])


def test_options_are_passed_to_job(awkward_dir, capsys):
    main(["run", "rebalance", "--data", awkward_dir, "--partitions", "7"])
    assert " 7|" in capsys.readouterr().out
