"""Physical plans: the shapes the jobs rely on for scale."""

from __future__ import annotations

from custpulse import jobs


def executed_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_two_shuffles_no_python_pruned_scan(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.user_behavior_metric(spark, f"{data_root}/sf0.01")
        plan = executed_plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Python" not in plan
    # One shuffle per side; the join reuses the aggregates' hash partitioning.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan and "partial_count" in plan
    assert "struct<quantity:int,unit_price:decimal(8,3),customer_id:int>" in plan
    assert "IsNotNull(customer_id)" in plan


def test_classifier_is_one_stage(spark, data_root):
    from custpulse.operators.metrics import classify_reviews
    df = classify_reviews(spark.read.parquet(f"{data_root}/sf0.01/movie_review.parquet"))
    plan = executed_plan(df)
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<cid:int,review_str:string>" in df._jdf.queryExecution().toString() or \
        "struct<cid:int,review_str:string>" in plan


def test_top_customers_uses_distributed_top_k(spark, data_root):
    df = jobs.top_customers_by_spend(spark, f"{data_root}/sf0.01")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit" in text or "Subquery" in text or "subquery" in text.lower()
