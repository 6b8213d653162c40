"""Streams over tables that are written anew between two runs, and merged batches."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from custpulse import jobs
from custpulse.streaming.batches import merge_batches, numbered_folders, read_batches, write_batch

STREAMS = {
    jobs.streaming_purchase_file_load: "purchase_file_lines",
    jobs.daily_review_ingest: "review_csv_files",
    jobs.streaming_review_daily_label_counts: "review_csv_files",
    jobs.streaming_review_dedupe: "movie_review",
    jobs.streaming_metric_upsert: "movie_review",
    jobs.streaming_purchase_hourly_revenue: "user_purchase",
    jobs.streaming_customer_sessions: "user_purchase",
}


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_begins_again_after_a_full_refresh(spark, data_root, tmp_path, job):
    table = f"{STREAMS[job]}.parquet"
    given = spark.read.parquet(f"{data_root}/sf0.001/{table}")
    half = given.where(F.xxhash64(*given.columns) % 2 == 0)
    expected = rows(job(spark, f"{data_root}/sf0.001"))

    half.repartition(2).write.parquet(f"{tmp_path}/{table}")
    assert rows(job(spark, str(tmp_path))) != expected
    given.repartition(2).write.mode("overwrite").parquet(f"{tmp_path}/{table}")
    assert rows(job(spark, str(tmp_path))) == expected


def test_a_replaced_single_file_is_read_again(spark, data_root, tmp_path):
    for scale in ("sf0.001", "sf0.01"):
        shutil.copy(f"{data_root}/{scale}/movie_review.parquet", tmp_path / "new")
        (tmp_path / "new").rename(tmp_path / "movie_review.parquet")
        for _ in range(2):
            out = jobs.streaming_metric_upsert(spark, str(tmp_path))
            assert rows(out) == rows(jobs.review_score_per_customer(spark, f"{data_root}/{scale}"))


def test_appended_files_are_taken_once_and_only_they(spark, data_root, tmp_path):
    given = spark.read.parquet(f"{data_root}/sf0.001/user_purchase.parquet")
    table = f"{tmp_path}/user_purchase.parquet"
    for times in (1, 2, 3):
        given.write.mode("append").parquet(table)
        out = jobs.streaming_purchase_hourly_revenue(spark, str(tmp_path))
        assert out.agg(F.sum("lines")).first()[0] == times * given.where("invoice_date IS NOT NULL").count()
    folder = jobs.job_dir(spark, str(tmp_path), "stream_hourly_revenue")
    assert numbered_folders(spark, folder, "refresh") == [0]
    assert len(numbered_folders(spark, f"{folder}/refresh=0/partials", "batch_id")) == 3


def test_merged_batches_read_the_same(spark, tmp_path):
    path = str(tmp_path)
    for i in range(6):
        write_batch(spark.createDataFrame([(i,)], "n int"), path, i)
        merge_batches(spark, path, "n int", more_than=2)
        assert sorted(r.n for r in read_batches(spark, path, "n int").collect()) == list(range(i + 1))
        assert sorted(r.n for r in read_batches(spark, path, "n int", before=i).collect()) == list(range(i))
    assert numbered_folders(spark, path, "upto") == [2, 4]
    # A merge that was cut short doesn't count.
    spark.createDataFrame([(-1,)], "n int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/upto=5")
    assert sorted(r.n for r in read_batches(spark, path, "n int").collect()) == list(range(6))
