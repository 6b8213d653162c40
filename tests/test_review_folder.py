"""Vendor files followed in their landing folder: restarts, redeliveries, late files, odd names."""

from __future__ import annotations

import datetime as dt
import os

from custpulse.streaming import jobs
from custpulse.streaming.jobs import follow_review_folder


def test_each_path_is_taken_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing zone+"

    def land(name, text, day):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        at = dt.datetime(2021, 10, day, 8, 30, 59, 900_000, dt.timezone.utc).timestamp()
        os.utime(path, (at, at))

    def run():
        out = follow_review_folder(spark, f"{landing}/", f"{tmp_path}/out", f"{tmp_path}/progress")
        return sorted((r.file_name, r.arrived_at, r.record_number, r.cid, r.positive_review) for r in out.collect())

    # Made-up vendor files.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        land("a/one + 1%20é.csv", 'cid,review_str\r\n1,"so good\r\n"\r\n,bad\r\n', 20)
        land("header only.csv", "cid,review_str\n", 20)
        at = dt.datetime(2021, 10, 20, 8, 30, 59)
        first = [("a/one + 1%20é.csv", at, 1, 1, "1"), ("a/one + 1%20é.csv", at, 2, None, "0")]
        found = run()
        assert found == first
        assert run() == found
        # Other texts replace files that were taken; another file is written weeks late.
        land("a/one + 1%20é.csv", "cid,review_str\n7,good\n", 28)
        land("header only.csv", "cid,review_str\n8,good\n", 28)
        land("late.csv", "review_id,review_str,cid\n5,good,3\n", 1)
        assert run() == sorted(found + [("late.csv", dt.datetime(2021, 10, 1, 8, 30, 59), 1, 3, "1")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_many_new_files_are_listed_by_few_tasks(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    for n in range(80):
        path = landing / f"day {n % 40}" / f"{n}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"cid,review_str\n{n},good\n")  # made up
    queries, run_available = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda *args: queries.append(run_available(*args)))
    monkeypatch.setattr(jobs, "LISTING_TASKS", 9)
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    out = follow_review_folder(spark, str(landing), f"{tmp_path}/out", f"{tmp_path}/progress")
    assert sorted(r.cid for r in out.collect()) == list(range(80))
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(queries[0].runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= 9
