"""Streams: each file once, restarts neither lose nor repeat work, and the
final results equal the batch computations."""

from __future__ import annotations

import datetime as dt


from custpulse.schemas import FILE_LINES, MOVIE_REVIEW, REVIEW_FILES, USER_PURCHASE
from custpulse.sources.purchase_text import accepted_rows, parse_purchase_lines
from custpulse.streaming import jobs as sj
from custpulse.operators.metrics import classify_reviews, review_score_per_customer
from custpulse.operators.reviews import first_review_version

HEADER = "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country"


def land(df, folder, name):
    """Write one arrival as a single Parquet file into the landing folder."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def stream(spark, schema, folder, per_trigger=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger)
            .option("recursiveFileLookup", "true").parquet(folder))


def rows(df, cols=None):
    data = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(data, key=lambda t: tuple((x is None, x) for x in t))


def purchase_file(spark, name, body):
    data = [(name, i + 1, line) for i, line in enumerate([HEADER] + body)]
    return spark.createDataFrame(data, FILE_LINES)


def test_purchase_file_stream_restarts_and_takes_each_file_once(spark, tmp_path):
    # Made-up delivered files; "bad line" is broken on purpose.
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    f1 = purchase_file(spark, "a.csv", ["1,A,x,1,2021-01-01 10:00:00,1.000,1,UK", "bad line"])
    f2 = purchase_file(spark, "b.csv", ["2,B,y,2,2021-01-02 10:00:00,2.000,2,UK"])
    land(f1, landing, "a")
    land(f2, landing, "b")
    first = sj.load_purchase_file_stream(stream(spark, FILE_LINES, landing), out, ckpt)
    assert first.count() == 2
    # A redelivery of a.csv and a new file arrive; the stream resumes from its checkpoint.
    land(f1, landing, "a_again")
    f3 = purchase_file(spark, "c.csv", ["3,C,z,3,2021-01-03 10:00:00,3.000,3,UK"])
    land(f3, landing, "c")
    final = sj.load_purchase_file_stream(stream(spark, FILE_LINES, landing), out, ckpt)
    expected = accepted_rows(parse_purchase_lines(f1.unionByName(f2).unionByName(f3), "text"))
    assert rows(final) == rows(expected)
    assert sj.read_purchase_quarantine(spark, out).count() == 1
    # Nothing new: a restart changes nothing.
    again = sj.load_purchase_file_stream(stream(spark, FILE_LINES, landing), out, ckpt)
    assert rows(again) == rows(expected)


def review_file(spark, name, day, delivered, content):
    return spark.createDataFrame([(name, day, delivered, content)], REVIEW_FILES)


def test_review_ingest_and_label_counts(spark, tmp_path):
    landing = str(tmp_path / "in")
    d1, d2 = dt.date(2021, 10, 1), dt.date(2021, 10, 2)
    a = review_file(spark, "r1.csv", d1, dt.datetime(2021, 10, 1, 9), 'cid,review_str\n1,good\n2,"bad, good."\n')
    a_late_copy = review_file(spark, "r1.csv", d1, dt.datetime(2021, 10, 9, 9),
                              'cid,review_str\n1,good\n2,"bad, good."\n')
    b = review_file(spark, "r2.csv", d2, dt.datetime(2021, 10, 5, 0), 'cid,review_str\n3,GOOD\n')
    land(a, landing, "1")
    ingest_ckpt, counts_ckpt = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    sj.ingest_review_file_stream(stream(spark, REVIEW_FILES, landing), str(tmp_path / "o1"), ingest_ckpt)
    sj.review_label_count_stream(stream(spark, REVIEW_FILES, landing), str(tmp_path / "o2"), counts_ckpt)
    land(a_late_copy, landing, "2")
    land(b, landing, "3")
    ingested = sj.ingest_review_file_stream(stream(spark, REVIEW_FILES, landing), str(tmp_path / "o1"),
                                            ingest_ckpt)
    assert rows(ingested, ["file_name", "record_number", "cid", "positive_review"]) == [
        ("r1.csv", 1, 1, "1"), ("r1.csv", 2, 2, "0"), ("r2.csv", 1, 3, "1")]
    counts = sj.review_label_count_stream(stream(spark, REVIEW_FILES, landing), str(tmp_path / "o2"),
                                          counts_ckpt)
    assert rows(counts, ["feed_date", "files", "reviews", "positive_reviews", "late_files"]) == [
        (d1, 1, 2, 1, 0), (d2, 0, 0, 0, 1)]


def reviews_df(spark, data):
    return spark.createDataFrame(data, MOVIE_REVIEW)


def test_review_dedupe_and_tally_streams_do_not_depend_on_order(spark, tmp_path):
    d1, d2 = dt.date(2021, 10, 1), dt.date(2021, 10, 2)
    later = reviews_df(spark, [(1, "b", 10, d2), (None, "good", 11, d2), (2, "good", 12, d1)])
    earlier = reviews_df(spark, [(1, "a", 10, d2), (3, None, 10, d2), (1, "x", 10, d1), (4, "z", None, d1)])
    landing = str(tmp_path / "in")
    land(later, landing, "1")
    land(earlier, landing, "2")
    out = sj.dedupe_review_stream(stream(spark, MOVIE_REVIEW, landing), str(tmp_path / "o"),
                                  str(tmp_path / "ck"))
    expected = first_review_version(later.unionByName(earlier))
    assert rows(out) == rows(expected)
    assert rows(out, ["review_id", "review_str"]) == [(10, "x"), (11, "good"), (12, "good")]
    tallies = sj.review_tally_upsert_stream(stream(spark, MOVIE_REVIEW, landing), str(tmp_path / "t"),
                                            str(tmp_path / "ck2"))
    want = review_score_per_customer(classify_reviews(later.unionByName(earlier)))
    assert rows(tallies) == rows(want)


def test_hourly_revenue_and_sessions_with_late_rows(spark, tmp_path):
    def p(inv, ts, q, price, cust):
        return (inv, "A", "x", q, ts, price, cust, "UK")
    from decimal import Decimal as D
    t0 = dt.datetime(2021, 5, 1, 10, 0)
    first = spark.createDataFrame([p("1", t0, 1, D("1.000"), 1),
                                   p("2", t0 + dt.timedelta(minutes=61), 2, D("1.500"), 1)], USER_PURCHASE)
    late = spark.createDataFrame([p("3", t0 + dt.timedelta(minutes=30), 1, None, 1),
                                  p("4", t0 - dt.timedelta(days=90), 1, D("2.000"), 2)], USER_PURCHASE)
    landing = str(tmp_path / "in")
    land(first, landing, "1")
    land(late, landing, "2")
    hourly = sj.hourly_revenue_stream(stream(spark, USER_PURCHASE, landing), str(tmp_path / "h"),
                                      str(tmp_path / "ck"))
    got = {r["window_start"]: (str(r["revenue"]), r["lines"], r["invoices"]) for r in hourly.collect()}
    assert got[t0] == ("1.000", 2, 2) and got[dt.datetime(2021, 5, 1, 11)] == ("3.000", 1, 1)
    sessions = sj.customer_session_stream(stream(spark, USER_PURCHASE, landing), str(tmp_path / "s"),
                                          str(tmp_path / "ck2"))
    got = rows(sessions, ["customer_id", "session_start", "session_end", "lines"])
    # The late row at +30 min joins the first session; +61 min is 31 min after it: a new session.
    assert got == [(1, t0, t0 + dt.timedelta(minutes=30), 2),
                   (1, t0 + dt.timedelta(minutes=61), t0 + dt.timedelta(minutes=61), 1),
                   (2, t0 - dt.timedelta(days=90), t0 - dt.timedelta(days=90), 1)]


def test_review_ingest_from_a_landing_folder_of_csv_files(spark, tmp_path):
    from custpulse.sources.review_files import review_file_stream
    landing = tmp_path / "landing"
    day1 = landing / "2021-10-01"
    day1.mkdir(parents=True)
    # Made-up vendor files.
    (day1 / "movie_review.csv").write_text('cid,review_str\r\n1,"so good\r\nreally, yes"\r\n2,bad\r\n', encoding="utf-8")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = sj.ingest_review_file_stream(review_file_stream(spark, str(landing)), out, ckpt)
    assert rows(first, ["record_number", "cid", "positive_review"]) == [(1, 1, "1"), (2, 2, "0")]
    day2 = landing / "2021-10-02"
    day2.mkdir()
    (day2 / "movie_review.csv").write_text("cid,review_str\n3,GOOD\n", encoding="utf-8")
    final = sj.ingest_review_file_stream(review_file_stream(spark, str(landing)), out, ckpt)
    got = rows(final, ["feed_date", "record_number", "cid", "positive_review"])
    assert got == [(dt.date(2021, 10, 1), 1, 1, "1"), (dt.date(2021, 10, 1), 2, 2, "0"),
                   (dt.date(2021, 10, 2), 1, 3, "1")]


def test_purchase_files_on_storage_batch_and_stream(spark, tmp_path):
    from custpulse.sources.purchase_text import purchase_file_stream, read_purchase_files
    landing = tmp_path / "purchases"
    landing.mkdir()
    # Made-up delivered purchase files: CR LF endings, a last line without terminator, a bad line.
    (landing / "a.csv").write_text(HEADER + "\r\n1,A,x,1,2021-01-01 10:00:00,1.000,1,UK\r\nbad\r\n",
                                   encoding="utf-8")
    (landing / "b.csv").write_text(HEADER + "\n2,B,y,2,2021-01-02 10:00:00,2.000,2,UK", encoding="utf-8")
    lines = read_purchase_files(spark, str(landing))
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_number"], r["line"]) for r in lines.collect())
    assert got == [("a.csv", 1, HEADER), ("a.csv", 2, "1,A,x,1,2021-01-01 10:00:00,1.000,1,UK"),
                   ("a.csv", 3, "bad"), ("b.csv", 1, HEADER),
                   ("b.csv", 2, "2,B,y,2,2021-01-02 10:00:00,2.000,2,UK")]
    loaded = sj.load_purchase_file_stream(purchase_file_stream(spark, str(landing)), str(tmp_path / "o"),
                                          str(tmp_path / "ck"))
    assert sorted(r["invoice_number"] for r in loaded.collect()) == ["1", "2"]
