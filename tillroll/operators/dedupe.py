"""Latest version of every sale line.

A sale line is identified by (store_id, sale_id, product_id); NULL key parts
group together. Among its versions the winner is, in order: the latest
processing date, the latest purchase date (NULL dates lose), the largest
quantity, net, gross and discount (NULLs lose), then the smallest customer
id, type and sex as text (NULLs lose). The order covers every column, so
versions still tied are identical and the result is deterministic.

Two forms of the same order are provided: a window ranking for batch jobs,
and a struct whose minimum is the winner, for streaming aggregation where
windows are not available.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import first_per_group
from tillroll.sources.feeds import SALE_COLUMNS, SALE_KEY

# Winner order among versions of one sale line: (column, direction), NULLs last.
VERSION_ORDER = [
    ("processing_date", "desc"),
    ("purchase_date", "desc"),
    ("quantity_kg", "desc"),
    ("net_price", "desc"),
    ("gross_price", "desc"),
    ("discount", "desc"),
    ("customer_id", "asc"),
    ("customer_type", "asc"),
    ("customer_sex", "asc"),
]


def latest_versions(sales: DataFrame) -> DataFrame:
    """One whole, unchanged row per sale line: its latest version.

    Lines are dealt by key first. Few have more than one version, so sorting the
    large parts that the input is read in would only take memory."""
    return first_per_group(sales.repartition(*SALE_KEY), SALE_KEY, VERSION_ORDER).select(*SALE_COLUMNS)


def latest_versions_as_of(sales: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Latest versions as they were known on processing date ``as_of``."""
    known = sales.where(
        F.col("processing_date").isNotNull()
        & (F.col("processing_date") <= F.lit(as_of).cast("date"))
    )
    return latest_versions(known)


def _min_wins(name: str, direction: str, dtype: str) -> list[Column]:
    """Struct fields under which the smaller value wins, NULLs last."""
    c = F.col(name)
    fields = [c.isNull().alias(f"{name}_missing")]
    if direction == "asc":
        fields.append(c.alias(f"{name}_key"))
    elif dtype == "date":
        fields.append((-F.unix_date(c)).alias(f"{name}_key"))
    else:
        # NaN sorts above every number, so in a descending order it comes first.
        fields.append((~F.isnan(c)).alias(f"{name}_not_nan"))
        fields.append((-c).alias(f"{name}_key"))
    return fields


def version_rank_key(dtypes: dict[str, str]) -> Column:
    """Struct whose minimum over a sale line's versions is the latest
    version, carrying the whole row in its ``row`` field."""
    fields: list[Column] = []
    for name, direction in VERSION_ORDER:
        fields.extend(_min_wins(name, direction, dtypes[name]))
    fields.append(F.struct(*[F.col(c) for c in SALE_COLUMNS]).alias("row"))
    return F.struct(*fields)


def latest_versions_by_aggregate(sales: DataFrame) -> DataFrame:
    """Same result as :func:`latest_versions`, as a grouped minimum. Usable
    on streaming DataFrames, where the aggregate keeps one row per sale line
    in the state store."""
    dtypes = dict(sales.dtypes)
    return (
        sales.groupBy(*SALE_KEY)
        .agg(F.min(version_rank_key(dtypes)).alias("winner"))
        .select(*[F.col(f"winner.row.{c}").alias(c) for c in SALE_COLUMNS])
    )
