"""Plan shape: built-in expressions only, pruned scans, and skew-safe first-row limits."""

from __future__ import annotations

from salesmart.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_and_prunes_columns(spark, data_dir):
    mart = jobs.build_customer_mart_all_ids(spark, f"{data_dir}/sf0.001")
    text = plan_text(mart)
    assert "Python" not in text and "ArrowEval" not in text and "BatchEvalPython" not in text
    # The reviews, payments and geolocation exports are never read by the mart.
    assert "shop_reviews" not in text and "shop_payments" not in text
    # Products are read for the id and category only.
    products = [line for line in text.splitlines() if "shop_products" in line]
    assert products and all("product_weight_g" not in line for line in products)


def test_first_row_limit_runs_before_the_shuffle(spark, data_dir):
    silver = jobs.silver_tables(spark, f"{data_dir}/sf0.001")
    text = plan_text(silver["shop_orders"])
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_is_a_per_task_top_k(spark, data_dir):
    text = plan_text(jobs.top_spenders_sp(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.delivery_days(spark, f"{data_dir}/sf0.001")
    scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert scans
    for unused in ("order_status", "order_approved_at", "order_estimated_delivery_date"):
        assert all(unused not in line for line in scans)
