"""Stream sources over tables stored as folders, and parsing edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from custpulse.functions.text import tokenize
from custpulse.sources.review_files import parse_review_records
from custpulse.sources.tables import read_stream_table, read_table


def test_stream_reads_folder_tables_and_single_files(spark, data_root, tmp_path):
    single = read_table(spark, f"{data_root}/sf0.001", "movie_review")
    single.repartition(3).write.parquet(str(tmp_path / "movie_review.parquet"))
    for number, folder in enumerate((str(tmp_path), f"{data_root}/sf0.001")):
        stream = read_stream_table(spark, folder, "movie_review", single.schema)
        (stream.writeStream.format("memory").queryName(f"reviews_{number}").option("checkpointLocation", str(tmp_path / f"c{number}"))
         .trigger(availableNow=True).start().awaitTermination())
        assert spark.table(f"reviews_{number}").count() == single.count()


def test_other_line_separators_are_no_white_space(spark):
    rows = spark.createDataFrame([("a \u0085",), (" \u2028",)], "t string")
    assert [r[0] for r in rows.select(tokenize(F.col("t"))).collect()] == [["a", "\u0085"], ["", "\u2028"]]


def test_long_reviews_and_lone_carriage_returns_stay_in_one_field(spark):
    # Made-up review files: very long fields, line breaks of every kind, text after a closing quote.
    long = "x" * 200_000
    text = f'cid,review_str\r\n1,{long}\n2,"{long}""\n"\n\n3,a\rb\r\n4,"c"d\n5,"e, f"'
    files = spark.createDataFrame([("f", text), ("empty", ""), ("none", None)], "file_name string, content string")
    rows = parse_review_records(files).orderBy("record_number").collect()
    assert [(r["record_number"], r["cid"], r["review_str"]) for r in rows] == [
        (1, "1", long), (2, "2", long + '"\n'), (3, "3", "a\rb"), (4, "4", '"c"d'), (5, "5", "e, f")]
