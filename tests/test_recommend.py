"""Candidates are bestsellers that a customer hasn't bought in that store."""

from tillroll.operators.recommend import candidate_products


def test_candidates_multiply_only_after_all_shuffles(spark):
    favourites = spark.createDataFrame(
        [("1", "a", "x", 1), ("1", "a", "y", 2), ("1", "b", "x", 1), ("2", "a", "x", 1)],
        "store_id string, customer_id string, category_id string, category_rank int",
    )
    # p2 is in two categories.
    ranks = [("1", "x", f"p{i}", i) for i in range(1, 6)] + [("1", "y", "p2", 1), ("1", "y", "q", 2), ("2", "x", "p1", 1)]
    best = spark.createDataFrame(ranks, "store_id string, category_id string, product_id string, product_rank int")
    bought = spark.createDataFrame([("1", "a", "p2"), ("1", "a", "p9"), ("2", "a", "p1"), ("1", "b", None)], "store_id string, customer_id string, product_id string")
    found = candidate_products(favourites, best, bought)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", "a", 1, 0, "p1"), ("1", "a", 1, 1, "p3"), ("1", "a", 1, 2, "p4"), ("1", "a", 2, 0, "q"),
        ("1", "b", 1, 0, "p1"), ("1", "b", 1, 1, "p2"), ("1", "b", 1, 2, "p3"),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.find("Generate posexplode") < plan.find("Exchange")
