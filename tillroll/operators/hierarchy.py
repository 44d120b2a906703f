"""The category tree: paths to the root department and rollups along it.

The tree is walked by repeated joins: every category climbs one level per
step until it reaches a root, a parent missing from the table, or a category
already on its own path (a cycle). The number of steps is the depth of the
tree, not the number of categories, and each step is an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.sources.workspace import materialize


def category_parents(categories: DataFrame) -> DataFrame:
    """One parent per category id: the smallest non-NULL parent text."""
    return categories.groupBy("category_id").agg(F.min("parent_category_id").alias("parent_id"))


def category_paths(categories: DataFrame, max_depth: int | None = None) -> DataFrame:
    """For every category: root id, depth, path from the root, whether its
    parent is missing (``broken``) and whether it is on or below a cycle."""
    parents = category_parents(categories)
    known = parents.select(F.col("category_id").alias("known_id"))
    nodes = parents.join(known, F.col("parent_id") == F.col("known_id"), "left").select(
        "category_id",
        "parent_id",
        (F.col("parent_id").isNotNull() & F.col("known_id").isNull()).alias("broken"),
    )
    # State: the category, the topmost ancestor reached, its path and status.
    state = nodes.select(
        "category_id",
        "broken",
        F.col("category_id").alias("head"),
        F.array("category_id").alias("path"),
        F.lit(False).alias("in_cycle"),
        F.lit(False).alias("done"),
    )
    step_parents = nodes.select(
        F.col("category_id").alias("head"),
        F.col("parent_id").alias("next"),
        F.col("broken").alias("head_broken"),
    )
    limit = max_depth if max_depth is not None else parents.count() + 1
    for _ in range(limit):
        climbing = state.where(~F.col("done"))
        if climbing.isEmpty():
            break
        moved = climbing.join(step_parents, "head", "left")
        at_root = F.col("next").isNull() | F.col("head_broken")
        loops = ~at_root & F.array_contains("path", F.col("next"))
        advanced = moved.select(
            "category_id",
            "broken",
            F.when(at_root | loops, F.col("head")).otherwise(F.col("next")).alias("head"),
            F.when(at_root | loops, F.col("path"))
            .otherwise(F.concat(F.array("next"), F.col("path")))
            .alias("path"),
            loops.alias("in_cycle"),
            (at_root | loops).alias("done"),
        )
        # Each step is stored in shared storage so the plan stays one join deep.
        state = materialize(state.where(F.col("done")).unionByName(advanced))
    cyc = F.col("in_cycle")
    return state.select(
        "category_id",
        F.when(~cyc, F.col("path")[0]).alias("root_id"),
        F.when(~cyc, F.size("path")).alias("depth"),
        F.when(~cyc, F.col("path")).alias("path"),
        "broken",
        "in_cycle",
    )


def product_departments(categories_of_products: DataFrame, paths: DataFrame) -> DataFrame:
    """Distinct (product_id, department_id) pairs: the root of each category a
    product is listed under; unknown categories and cycles give NULL."""
    roots = paths.select("category_id", F.col("root_id").alias("department_id"))
    return (
        categories_of_products.join(roots, "category_id", "left")
        .select("product_id", "department_id")
        .distinct()
    )


def with_departments(latest: DataFrame, departments: DataFrame) -> DataFrame:
    """Dated sale lines paired with each of their departments (NULL when the
    product is uncatalogued)."""
    return latest.where(F.col("purchase_date").isNotNull()).join(departments, "product_id", "left")


def department_sales(latest: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly lines, kg and revenue per store and top-level department."""
    return (
        with_departments(latest, departments)
        .groupBy("store_id", "department_id", F.trunc("purchase_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity_kg").alias("kg"),
            F.sum(line_value("net_price", "quantity_kg")).alias("revenue"),
        )
    )


def sales_cube(latest: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines and revenue by store, department and year with every subtotal.

    Levels that include the department count a line once per department;
    the others count it once, so they are aggregated from the lines
    themselves rather than from the department pairs."""
    revenue = line_value("net_price", "quantity_kg")
    year = F.year("purchase_date").alias("year")
    paired = with_departments(latest, departments).select("store_id", "department_id", year, revenue.alias("v"))
    plain = latest.where(F.col("purchase_date").isNotNull()).select(
        "store_id", F.lit(None).cast("string").alias("department_id"), year, revenue.alias("v")
    )
    measures = [F.count(F.lit(1)).alias("lines"), F.sum("v").alias("revenue")]
    with_dept = paired.groupingSets(
        [["store_id", "department_id", "year"], ["department_id", "year"]],
        "store_id",
        "department_id",
        "year",
    ).agg(*measures, F.grouping_id().alias("gid"))
    without_dept = plain.groupingSets(
        [["store_id", "year"], ["year"], []], "store_id", "year"
    ).agg(*measures, F.grouping_id().alias("gid"))
    level_a = F.when(F.col("gid") == 0, "store_department_year").otherwise("department_year")
    level_b = (
        F.when(F.col("gid") == 0, "store_year").when(F.col("gid") == 2, "year").otherwise("all")
    )
    cols = ["store_id", "department_id", "year", "lines", "revenue"]
    return with_dept.select(level_a.alias("level"), *cols).unionByName(
        without_dept.select(
            level_b.alias("level"), "store_id", F.lit(None).cast("string").alias("department_id"),
            "year", "lines", "revenue",
        )
    )
