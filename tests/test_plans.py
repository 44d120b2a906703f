"""Results of plans that have to stay small on large tables, on made-up sale lines."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_units import SALE_SCHEMA
from tillroll.operators import dedupe, models, sketches

CUSTOMERS = "customer_id string, customer_type string, birth_date date"


def line(store, customer, sale, product, day, processed=None, price=1.0):
    return (store, customer, None, None, sale, product, price, 0.0, price, 2.0, day and dt.date.fromisoformat(day), processed)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_latest_versions_sort_no_rows_before_the_shuffle(spark, capsys):
    rows = [line("1", "a", "s", "p", "2024-01-01", dt.date(2024, 1, day)) for day in (1, 3, 2)] + [line(None, "a", None, "p", None)] * 2
    latest = dedupe.latest_versions(spark.createDataFrame(rows, SALE_SCHEMA))
    assert plan(latest, capsys).count("Sort [") == 1
    assert sorted(str(r.processing_date) for r in latest.collect()) == ["2024-01-03", "None"]


def test_sketch_of_few_buyers(spark, capsys):
    rows = [line("1", c, "s", "p", "2024-01-01") for c in ("a", "b", "b", "", None)] + [line("1", None, "s", None, None)]
    found = sketches.approx_distinct_customers(spark.createDataFrame(rows, SALE_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {("1", "p", 3, 5), ("1", None, 0, 1)}
    # Sketches of a fixed full size for each product don't fit into memory.
    assert "approx_count_distinct" not in plan(found, capsys)


def churn_lines(spark):
    rows = [line("1", f"c{i}", f"s{i}-{n}", f"p{n % 2}", f"2024-0{1 + n}-01") for i in range(30) for n in range(1 + i % 3)]
    rows += [line("1", f"c{i}", "later", "p9", "2024-08-01") for i in range(0, 30, 2)] + [line("1", "new", "s", "p", "2024-09-01")]
    return spark.createDataFrame(rows, SALE_SCHEMA), spark.createDataFrame([("c1", "PJ", None)], CUSTOMERS)


def test_churn_features_read_the_sales_once(spark, capsys):
    latest, customers = churn_lines(spark)
    found = models.churn_features(latest, customers, "2024-07-01")
    assert plan(found, capsys).count("Scan ExistingRDD") == 2
    by_id = {r.customer_id: r for r in found.collect()}
    assert len(by_id) == 30
    c2 = by_id["c2"]
    assert (c2.receipts, c2.lines, c2.products, c2.active_months, c2.spend, c2.label) == (3, 3, 2, 3, 6, 0)
    assert (by_id["c1"].is_company, by_id["c1"].label, by_id["c1"].recency_days) == (1, 1, 151)


def test_churn_scores_need_no_model_object(spark, capsys):
    scored = models.churn_model(*churn_lines(spark))
    assert scored.where(F.col("churn_probability").between(0, 1)).count() == 30
    assert "UDF" not in plan(scored, capsys)
