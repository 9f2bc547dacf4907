"""The command-line runner lists and runs jobs."""

from keyflow.__main__ import all_jobs, main


def test_runner_lists_and_runs_a_job(spark, odd_dir, capsys, tmp_path):
    assert "account_balance" in all_jobs() and "enrich_purchases_stream" in all_jobs()
    assert main([]) == 0
    assert "colour_moves" in capsys.readouterr().out.split()
    assert main(["colour_moves", odd_dir, "--show", "3", "--out", str(tmp_path / "moves")]) == 0
    assert spark.read.parquet(str(tmp_path / "moves")).count() > 0
