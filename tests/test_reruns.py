"""Running a job again replaces its output, and a stream takes only new files."""

from __future__ import annotations

from custpulse import jobs


def copy_tables(spark, source, target, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{target}/{name}.parquet")


def test_exports_and_loads_replace_the_earlier_ones(spark, data_root, tmp_path):
    copy_tables(spark, f"{data_root}/sf0.001", tmp_path, "user_purchase", "purchase_file_lines", "review_csv_files")
    for job in (jobs.export_purchases_json, jobs.load_user_purchase, jobs.land_review_files_raw):
        first = job(spark, str(tmp_path)).count()
        again = job(spark, str(tmp_path))
        assert first == again.count() > 0
        assert first == job(spark, f"{tmp_path}/").count()


def test_a_stream_goes_on_where_it_stopped(spark, data_root, tmp_path):
    copy_tables(spark, f"{data_root}/sf0.001", tmp_path, "user_purchase")
    first = jobs.streaming_purchase_hourly_revenue(spark, str(tmp_path)).agg({"lines": "sum"}).first()[0]
    assert jobs.streaming_purchase_hourly_revenue(spark, str(tmp_path)).agg({"lines": "sum"}).first()[0] == first
    table = f"{tmp_path}/user_purchase.parquet"
    spark.read.parquet(f"{data_root}/sf0.001/user_purchase.parquet").write.mode("append").parquet(table)
    assert jobs.streaming_purchase_hourly_revenue(spark, str(tmp_path)).agg({"lines": "sum"}).first()[0] == 2 * first


def test_publishing_twice_keeps_one_snapshot_of_the_day(spark, data_root, tmp_path):
    copy_tables(spark, f"{data_root}/sf0.001", tmp_path, "user_purchase", "movie_review")
    first = jobs.publish_user_behavior_metric(spark, str(tmp_path))
    table_rows = sorted(map(tuple, first.collect()))
    assert table_rows and sorted(map(tuple, jobs.publish_user_behavior_metric(spark, str(tmp_path)).collect())) == table_rows


def test_customer_id_defaults_to_zero_only_when_left_out(spark, data_root, tmp_path):
    copy_tables(spark, f"{data_root}/sf0.001", tmp_path, "purchase_file_lines")
    jobs.load_user_purchase(spark, str(tmp_path))
    table = f"{jobs._namespace(spark, str(tmp_path))}.user_purchase"
    spark.sql(f"INSERT INTO {table} (invoice_number, stock_code) VALUES ('left-out', 'a')")
    spark.sql(f"INSERT INTO {table} (invoice_number, stock_code, customer_id) VALUES ('null', 'a', NULL)")
    got = {r[0]: r[1] for r in spark.sql(f"SELECT invoice_number, customer_id FROM {table} WHERE stock_code = 'a'").collect()}
    assert got == {"left-out": 0, "null": None}
