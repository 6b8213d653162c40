"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<name>.parquet``) and returns the result DataFrame without
collecting it.  Jobs that must write (exports, staging, the warehouse, stream
sinks) do so in a folder of their own under ``spark.checkpoint.dir`` and return
what they wrote, read back.  The folder stays the same from run to run: an export
replaces the earlier one, and a stream takes only what has arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custpulse.config import job_dir, work_dir
from custpulse.operators import (
    activity, baskets, customers, metrics, models, products, quality, returns, revenue, reviews, sketches, snapshots)
from custpulse.plans import flows, sinks, warehouse
from custpulse.sources.purchase_text import rejected_rows
from custpulse.sources.review_files import latest_delivery, parse_review_records
from custpulse.sources.review_files import review_file_arrival_report as review_file_report
from custpulse.schemas import FILE_LINES, MOVIE_REVIEW, REVIEW_FILES, USER_PURCHASE
from custpulse.sources.tables import read_stream_table, read_table, table_path
from custpulse.streaming import jobs as stream_jobs
from custpulse.streaming.refresh import follow_table

RUN_DATE = metrics.DEFAULT_RUN_DATE


def _purchases(spark, tables_dir):
    return read_table(spark, tables_dir, "user_purchase")


def _reviews(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_review")


def _classified(spark, tables_dir):
    return metrics.classify_reviews(_reviews(spark, tables_dir))


def user_behavior_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who bought and reviewed: spend, positive and all reviews, run date."""
    return metrics.user_behavior_metric(_purchases(spark, tables_dir),
                                        _classified(spark, tables_dir), RUN_DATE, "inner")


def user_behavior_metric_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer, with zero review measures for those who never reviewed."""
    return metrics.user_behavior_metric(_purchases(spark, tables_dir),
                                        _classified(spark, tables_dir), RUN_DATE, "left")


def user_behavior_metric_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer or reviewer, zeros for the missing side."""
    return metrics.user_behavior_metric(_purchases(spark, tables_dir),
                                        _classified(spark, tables_dir), RUN_DATE, "full")


def amount_spent_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net spend and purchase line count per identified customer."""
    return metrics.amount_spent_per_customer(_purchases(spark, tables_dir))


def review_score_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and total reviews per reviewing customer."""
    return metrics.review_score_per_customer(_classified(spark, tables_dir))


# --- purchases: customers -------------------------------------------------

def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of the run date."""
    return customers.customer_rfm(_purchases(spark, tables_dir), RUN_DATE)


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime purchase profile per customer."""
    return customers.customer_lifetime_summary(_purchases(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers of each first-purchase-month cohort in each later month."""
    return customers.monthly_cohort_retention(_purchases(spark, tables_dir))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer invoice with the previous one and the seconds between them."""
    return customers.customer_purchase_gaps(_purchases(spark, tables_dir))


def customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's cumulative net spend after every invoice."""
    return customers.customer_running_spend(_purchases(spark, tables_dir))


def new_vs_returning_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new and returning customers per month."""
    return customers.new_vs_returning_customers_monthly(_purchases(spark, tables_dir))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per product."""
    return customers.product_return_rates(_purchases(spark, tables_dir))


def customer_returns_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines, units, refunds and refund share per returning customer."""
    return customers.customer_returns_summary(_purchases(spark, tables_dir))


def stock_code_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of constant unit price per product."""
    return customers.stock_code_price_history(_purchases(spark, tables_dir))


def trace_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the customer's latest earlier sale of the product."""
    return returns.trace_returns_to_sales(_purchases(spark, tables_dir))


def active_customers_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active per day, week and four weeks."""
    return activity.active_customers_rolling(_purchases(spark, tables_dir), _reviews(spark, tables_dir))


def spend_around_first_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers spend day by day before and after their first review."""
    return activity.spend_around_first_review(_purchases(spark, tables_dir), _reviews(spark, tables_dir), RUN_DATE)


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name, the latest price and the selling period per product."""
    return products.product_catalogue(_purchases(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose purchases carry more than one country."""
    return customers.customer_country_conflicts(_purchases(spark, tables_dir))


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping sessions per customer (gaps over 30 minutes split them), in batch."""
    return customers.customer_sessions(_purchases(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase history and review activity for every buyer or reviewer."""
    return customers.customer_profile(_purchases(spark, tables_dir), _classified(spark, tables_dir))


# --- purchases: revenue ---------------------------------------------------

def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return revenue.invoice_totals(_purchases(spark, tables_dir))


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net revenue, invoices, customers and lines per country."""
    return revenue.daily_revenue_by_country(_purchases(spark, tables_dir))


def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue by country and month with subtotals and a grand total."""
    return revenue.monthly_revenue_rollup(_purchases(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products per country, ties kept."""
    return revenue.top_products_by_country(_purchases(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the highest net spend, ties kept."""
    return revenue.top_customers_by_spend(_purchases(spark, tables_dir))


def customer_spend_rank_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of net spend within each customer's home country."""
    return revenue.customer_spend_rank_in_country(_purchases(spark, tables_dir))


def country_share_of_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's net revenue and share of the total."""
    return revenue.country_share_of_revenue(_purchases(spark, tables_dir))


def month_over_month_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per country beside the previous month's, with growth."""
    return revenue.month_over_month_revenue_growth(_purchases(spark, tables_dir))


def sales_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue, lines and invoices by weekday and hour."""
    return revenue.sales_by_weekday_hour(_purchases(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of invoices per line count."""
    return revenue.basket_size_distribution(_purchases(spark, tables_dir))


def anonymous_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's net revenue without a customer id."""
    return revenue.anonymous_sales_share(_purchases(spark, tables_dir))


# --- purchases: quality ---------------------------------------------------

def dedupe_user_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase rows with their number of copies."""
    return quality.dedupe_user_purchase(_purchases(spark, tables_dir))


def purchase_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows that occur more than once."""
    return quality.purchase_duplicate_report(_purchases(spark, tables_dir))


def purchase_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and lengths per purchase column."""
    return quality.purchase_column_profile(_purchases(spark, tables_dir))


def purchase_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows breaking consistency rules, one row per rule."""
    return quality.purchase_anomalies(_purchases(spark, tables_dir))


# --- purchases: baskets -----------------------------------------------------

def stock_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least a minimum number of invoices."""
    return baskets.stock_code_pairs(_purchases(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-product rules with support, confidence and lift."""
    return baskets.association_rules(_purchases(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets in at least 2% of baskets."""
    return baskets.frequent_itemsets(_purchases(spark, tables_dir))


def product_co_purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into clusters linked by frequent co-purchase."""
    return baskets.product_co_purchase_components(_purchases(spark, tables_dir))


# --- approximate and sampled ---------------------------------------------

def approx_distinct_customers_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per country and month."""
    return sketches.approx_distinct_customers_by_country_month(_purchases(spark, tables_dir))


def approx_invoice_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 invoice value per country."""
    return sketches.approx_invoice_value_quantiles(_purchases(spark, tables_dir))


def approx_top_stock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty products on the most purchase lines."""
    return sketches.approx_top_stock_codes(_purchases(spark, tables_dir))


def sampled_purchases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stratified sample of purchase lines with estimation weights."""
    return sketches.sampled_purchases_by_country(_purchases(spark, tables_dir))


# --- models -----------------------------------------------------------------

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of buyers (k-means)."""
    return models.customer_segments(_purchases(spark, tables_dir), _reviews(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products per customer from an implicit ALS model."""
    return models.product_recommendations(_purchases(spark, tables_dir))


def repeat_purchase_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer buys again within 30 days, beside what happened."""
    return models.repeat_purchase_prediction(_purchases(spark, tables_dir))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mixture of each review (LDA)."""
    return models.review_topics(_reviews(spark, tables_dir))


# --- reviews ----------------------------------------------------------------

def classify_movie_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every review and replace the classified Parquet in staging."""
    out = job_dir(spark, tables_dir, "classified_movie_review")
    return flows.classify_movie_reviews(_reviews(spark, tables_dir), out)


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token list, token count and stop-word-filtered tokens per review."""
    return reviews.review_tokens(_reviews(spark, tables_dir))


def review_token_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable five-row preview of reviews with their tokens."""
    return reviews.review_token_preview(_reviews(spark, tables_dir))


def review_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, containing reviews and idf per review word."""
    return reviews.review_word_frequencies(_reviews(spark, tables_dir))


def top_review_words_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words of positive and other reviews."""
    return reviews.top_review_words_by_label(_reviews(spark, tables_dir))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count statistics per feed day."""
    return reviews.review_length_stats(_reviews(spark, tables_dir))


def reviews_per_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, positive reviews and reviewers per feed day."""
    return reviews.reviews_per_feed_day(_reviews(spark, tables_dir))


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data quality of the vendor review feed."""
    return reviews.review_quality_report(_reviews(spark, tables_dir))


def review_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent two-word phrases in reviews."""
    return reviews.review_bigram_counts(_reviews(spark, tables_dir))


def keyword_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and reviewers using each listed keyword."""
    return reviews.keyword_review_counts(_reviews(spark, tables_dir))


def dedupe_movie_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each vendor review."""
    return reviews.dedupe_movie_review(_reviews(spark, tables_dir))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviews with nearly the same word sets."""
    return reviews.near_duplicate_reviews(_reviews(spark, tables_dir))


def reviewers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with no purchase row."""
    return reviews.reviewers_without_purchases(_reviews(spark, tables_dir), _purchases(spark, tables_dir))


def buyers_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers who never reviewed, with their spend."""
    return reviews.buyers_without_reviews(_purchases(spark, tables_dir), _reviews(spark, tables_dir))


def positive_review_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive reviews by the reviewers' home country."""
    return reviews.positive_review_share_by_country(_reviews(spark, tables_dir),
                                                    _purchases(spark, tables_dir))


# --- delivered files --------------------------------------------------------

def load_user_purchase_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase load's quarantine: every refused line with the rule it breaks."""
    parsed = warehouse.stage_purchase_lines(
        spark, read_table(spark, tables_dir, "purchase_file_lines"),
        job_dir(spark, tables_dir, "purchase_rejects") + "/parsed", "text")
    return rejected_rows(parsed)


def load_user_purchase_csv_dialect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed load of CSV-dialect files: table replaced after validation, rejects quarantined."""
    return _load(spark, tables_dir, "csv", "user_purchase_csv")


def load_user_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed full-refresh load of the delivered purchase files; rejects quarantined."""
    return _load(spark, tables_dir, "text", "user_purchase")


def _namespace(spark, tables_dir):
    """The warehouse namespace of these tables, kept from run to run by the catalog."""
    name = "custpulse_" + job_dir(spark, tables_dir, "").split("/")[-2]
    # A catalog that has forgotten the namespace gets a new folder for it.
    warehouse.create_namespace(spark, name, work_dir(spark, "warehouse"))
    return name


def _load(spark, tables_dir, dialect, table_name):
    work = job_dir(spark, tables_dir, "load_" + table_name)
    namespace = _namespace(spark, tables_dir)
    return warehouse.replace_purchase_table(
        spark, read_table(spark, tables_dir, "purchase_file_lines"), f"{namespace}.{table_name}",
        f"{work}/parsed", f"{work}/quarantine", on_error="quarantine", dialect=dialect)


def read_staged_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the staged JSON purchase export."""
    work = job_dir(spark, tables_dir, "read_staged_purchases")
    return flows.read_staged_purchases(spark, read_table(spark, tables_dir, "purchase_staged_json"),
                                       f"{work}/parsed", f"{work}/quarantine")


def user_behavior_metric_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier output and staged purchases, wired as the metric job reads them."""
    work = job_dir(spark, tables_dir, "metric_from_staging")
    flows.classify_movie_reviews(_reviews(spark, tables_dir), f"{work}/classified")
    return flows.metric_from_staging(spark, read_table(spark, tables_dir, "purchase_staged_json"),
                                     f"{work}/classified", RUN_DATE, work)


def export_purchases_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the purchases to staging as JSON lines and read them back."""
    return sinks.export_purchases_json(_purchases(spark, tables_dir),
                                       job_dir(spark, tables_dir, "export_json") + "/user_purchase")


def export_purchases_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the purchases to staging as Parquet and read them back."""
    return sinks.export_purchases_parquet(_purchases(spark, tables_dir),
                                          job_dir(spark, tables_dir, "export_parquet") + "/user_purchase")


def land_review_files_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each vendor review file in the raw zone and read it back."""
    files = read_table(spark, tables_dir, "review_csv_files")
    records = parse_review_records(latest_delivery(files).select("file_name", "content"))
    return sinks.land_review_records_raw(records, files, job_dir(spark, tables_dir, "raw_reviews") + "/movie_review")


def review_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor review files as typed Parquet rows."""
    typed = flows.typed_review_files(read_table(spark, tables_dir, "review_csv_files"))
    return sinks.write_parquet(typed, job_dir(spark, tables_dir, "review_parquet") + "/movie_review")


def review_file_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, lateness and record counts per vendor review file."""
    return review_file_report(read_table(spark, tables_dir, "review_csv_files"))


# --- publishing into the warehouse ------------------------------------------

def publish_user_behavior_metric(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish the run date's metric into the warehouse table; other days stay."""
    return flows.publish_user_behavior_metric(
        spark, _purchases(spark, tables_dir), _reviews(spark, tables_dir), namespace or _namespace(spark, tables_dir),
        RUN_DATE, job_dir(spark, tables_dir, "publish_metric") + "/metric_stage")


def backfill_metric_snapshots(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                              first_day: dt.date = dt.date(2021, 10, 1), last_day: dt.date = dt.date(2021, 10, 25)) -> DataFrame:
    """Compute the metric anew for each day of a range and replace those days' snapshots."""
    return flows.backfill_metric_snapshots(
        spark, _purchases(spark, tables_dir), _reviews(spark, tables_dir), namespace or _namespace(spark, tables_dir),
        first_day, last_day, job_dir(spark, tables_dir, "backfill_metric") + "/metric_stage")


def daily_behavior_refresh(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Load purchases, land and classify delivered reviews, publish the run date's metric."""
    work = job_dir(spark, tables_dir, "daily_refresh")
    paths = flows.RefreshPaths(
        purchase_stage=f"{work}/purchase_parsed", purchase_quarantine=f"{work}/purchase_quarantine",
        review_records=f"{work}/review_records", raw_reviews=f"{work}/raw/movie_review",
        typed_reviews=f"{work}/raw_parquet/movie_review", classified=f"{work}/staging/classified_movie_review",
        metric_stage=f"{work}/metric_stage")
    return flows.daily_behavior_refresh(
        spark, read_table(spark, tables_dir, "purchase_file_lines"), read_table(spark, tables_dir, "review_csv_files"),
        namespace or _namespace(spark, tables_dir), RUN_DATE, paths)


# --- warehouse snapshots ----------------------------------------------------

def _metric_table(spark, tables_dir):
    return read_table(spark, tables_dir, "user_behavior_metric")


def latest_metric_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent behaviour snapshot."""
    return snapshots.latest_metric_snapshot(_metric_table(spark, tables_dir))


def metric_day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between a customer's consecutive snapshots."""
    return snapshots.metric_day_over_day_change(_metric_table(spark, tables_dir))


def metric_snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots loaded more than once."""
    return snapshots.metric_snapshot_duplicates(_metric_table(spark, tables_dir))


def behavior_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, newcomers, spend and reviews per snapshot day and home country."""
    return snapshots.behavior_dashboard(_metric_table(spark, tables_dir), _purchases(spark, tables_dir))


def metric_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh metric compared with each customer's latest snapshot."""
    fresh = user_behavior_metric(spark, tables_dir)
    return snapshots.metric_reconciliation(fresh, _metric_table(spark, tables_dir))


# --- streams: each reads its table folder as a file stream, processes what is
# available, stops, and returns the sink's final content.  After a full refresh
# of its table a stream begins again -----------------------------------------

def _follow(spark, tables_dir, name, table, schema, job):
    def run(folder):
        return job(read_stream_table(spark, tables_dir, table, schema), folder, f"{folder}/_checkpoint")
    return follow_table(spark, table_path(tables_dir, table), job_dir(spark, tables_dir, name), run)


def streaming_purchase_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: load each landed purchase file once, quarantining bad lines."""
    return _follow(spark, tables_dir, "stream_purchase_files", "purchase_file_lines", FILE_LINES,
                   stream_jobs.load_purchase_file_stream)


def daily_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: classify each newly delivered review file once."""
    return _follow(spark, tables_dir, "stream_review_ingest", "review_csv_files", REVIEW_FILES,
                   stream_jobs.ingest_review_file_stream)


def streaming_review_daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per feed day, on-time files, reviews, positives and late files."""
    return _follow(spark, tables_dir, "stream_review_label_counts", "review_csv_files", REVIEW_FILES,
                   stream_jobs.review_label_count_stream)


def streaming_review_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: the first appearance of each review id."""
    return _follow(spark, tables_dir, "stream_review_dedupe", "movie_review", MOVIE_REVIEW,
                   stream_jobs.dedupe_review_stream)


def streaming_metric_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per-customer review tallies merged batch by batch."""
    return _follow(spark, tables_dir, "stream_review_tally", "movie_review", MOVIE_REVIEW,
                   stream_jobs.review_tally_upsert_stream)


def streaming_purchase_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: net revenue, lines and invoices per clock hour."""
    return _follow(spark, tables_dir, "stream_hourly_revenue", "user_purchase", USER_PURCHASE,
                   stream_jobs.hourly_revenue_stream)


def streaming_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: shopping sessions per customer."""
    return _follow(spark, tables_dir, "stream_customer_sessions", "user_purchase", USER_PURCHASE,
                   stream_jobs.customer_session_stream)
