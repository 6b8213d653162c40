"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from custpulse.__main__ import available_jobs, main


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "user_behavior_metric" in out
    assert all(fn.__doc__ for fn in available_jobs().values())


def test_runs_a_job_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "metric")
    assert main(["user_behavior_metric", f"{data_root}/sf0.001", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["customer_id", "amount_spent", "review_score", "review_count", "insert_date"]
    assert written.count() > 0
