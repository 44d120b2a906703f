"""Customer models trained with Spark ML on features built by DataFrame
aggregation: behavioural segments and churn probabilities.

Training data is one row per (store, customer), so models see customers,
never raw sale lines; the feature aggregation does the heavy lifting with
partial aggregation, and only a handful of model parameters (centres,
coefficients, feature means) reach the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.sources.workspace import materialize

SEGMENT_FEATURES = ["f_recency", "f_receipts", "f_monetary"]


def _standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns rescaled to mean 0 and population standard deviation 1."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = df
    for c in cols:
        sd = stats[f"s_{c}"] or 1.0
        out = out.withColumn(c, (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd))
    return out


def segment_features(rfm: DataFrame) -> DataFrame:
    """Log-scaled, standardised recency, frequency and spend per customer."""
    base = rfm.where(F.col("monetary").isNotNull()).select(
        "store_id",
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("receipts").cast("double")).alias("f_receipts"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_monetary"),
    )
    return _standardized(base, SEGMENT_FEATURES)


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (smallest index on ties)."""
    dists = [
        sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(SEGMENT_FEATURES, centre)) for centre in centres
    ]
    best = F.least(*dists)
    choice = F.lit(None).cast("int")
    for i in reversed(range(len(centres))):
        choice = F.when(dists[i] == best, F.lit(i)).otherwise(choice)
    return choice


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Five behavioural segments by recency, frequency and spend.

    KMeans gives the starting centres; Lloyd steps then repeat (assign to the
    nearest segment mean, recompute the means) until no customer moves, so
    every customer ends nearest to its own segment's mean. Each step brings
    customers closer to their means, so the steps end."""
    feats = materialize(segment_features(rfm))
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = feats.withColumn("segment", _nearest(centres))
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
        by_segment = {r["segment"]: [r[c] for c in SEGMENT_FEATURES] for r in means}
        new_centres = [by_segment.get(i, centres[i]) for i in range(k)]
        moved = assigned.withColumn("next", _nearest(new_centres)).where(F.col("next") != F.col("segment"))
        centres = new_centres
        if moved.isEmpty():
            break
        assigned = feats.withColumn("segment", _nearest(centres))
    return assigned.select("store_id", "customer_id", F.col("segment").cast("int").alias("segment"))


CHURN_FEATURES = [
    "recency_days",
    "tenure_days",
    "receipts",
    "lines",
    "spend",
    "products",
    "recent_receipts",
    "active_months",
    "is_company",
    "age_known",
]


def churn_features(latest: DataFrame, customers: DataFrame, cut: _dt.date | str) -> DataFrame:
    """Per (store, customer) bought before ``cut``: behaviour before the cut,
    register attributes, and the label (no purchase from the cut to the end
    of that year)."""
    cut_day = F.lit(cut).cast("date")
    end_day = F.make_date(F.year(cut_day), F.lit(12), F.lit(31))
    known = latest.where(F.col("customer_id").isNotNull() & (F.col("purchase_date") <= end_day)).select(
        "store_id", "customer_id", "sale_id", "product_id", "purchase_date",
        line_value("net_price", "quantity_kg").alias("value"),
    )
    before, recent = F.col("purchase_date") < cut_day, F.col("purchase_date") >= F.date_sub(cut_day, 90)

    def early(c: str | Column) -> Column:
        return F.when(before, F.col(c) if isinstance(c, str) else c)

    behaviour = known.groupBy("store_id", "customer_id").agg(
        F.datediff(cut_day, F.max(early("purchase_date"))).alias("recency_days"),
        F.datediff(cut_day, F.min(early("purchase_date"))).alias("tenure_days"),
        F.count_distinct(early("sale_id")).alias("receipts"),
        F.count_if(before).alias("lines"),
        F.coalesce(F.sum(early("value")), F.lit(0.0)).alias("spend"),
        F.count_distinct(early("product_id")).alias("products"),
        F.count_distinct(F.when(before & recent, F.col("sale_id"))).alias("recent_receipts"),
        F.count_distinct(early(F.trunc("purchase_date", "month"))).alias("active_months"),
        F.count_if(~before).alias("later_lines"),
    ).where(F.col("lines") > 0)
    register = customers.groupBy("customer_id").agg(
        F.max(F.when(F.upper(F.trim("customer_type")) == "PJ", 1).otherwise(0)).alias("is_company"),
        F.max(F.when(F.col("birth_date").isNotNull(), 1).otherwise(0)).alias("age_known"),
    )
    return (
        behaviour.join(register, "customer_id", "left")
        .select(
            "store_id",
            "customer_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in CHURN_FEATURES],
            F.when(F.col("later_lines") == 0, 1).otherwise(0).alias("label"),
        )
    )


def held_out(customer_id: Column) -> Column:
    """Customers kept out of training: ids whose text ends in 0 or 1."""
    return F.substring(customer_id, -1, 1).isin("0", "1")


def churn_model(latest: DataFrame, customers: DataFrame, cut: _dt.date | str = "2024-07-01") -> DataFrame:
    """Churn probability per (store, customer) from a logistic regression
    trained on all customers except the held-out ones.

    The result is computed from the fitted numbers alone, so its plan holds
    no model object that would have to be sent to the executors."""
    feats = churn_features(latest, customers, cut)
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in CHURN_FEATURES]
    logged = materialize(feats.select("store_id", "customer_id", "label", *logs))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    _, scaler, regression = pipeline.fit(logged.where(~held_out(F.col("customer_id")))).stages
    margin = F.lit(float(regression.intercept))
    for name, mean, deviation, weight in zip(CHURN_FEATURES, scaler.mean, scaler.std, regression.coefficients):
        if deviation > 0:
            margin = margin + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / deviation))
    return logged.select(
        "store_id",
        "customer_id",
        F.col("label").cast("int").alias("label"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("churn_probability"),
    )
