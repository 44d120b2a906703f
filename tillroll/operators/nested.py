"""Keep or remove dotted paths in nested records.

Paths walk structs and arrays of structs (``dates.day`` reaches ``day`` in
every element of ``dates``). The result keeps the input's field order and
nesting, NULL parents stay NULL, and values are unchanged. Both operations
are plain column expressions, so they stay inside code generation and
prune nested columns at the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = object()


def sale_records(latest: DataFrame) -> DataFrame:
    """Nested form of sale lines: ``sale``, ``line`` and ``dates``."""
    customer = F.when(
        F.col("customer_id").isNotNull(),
        F.struct(
            F.col("customer_id").alias("id"),
            F.col("customer_type").alias("type"),
            F.col("customer_sex").alias("sex"),
        ),
    )
    return latest.select(
        F.struct("store_id", "sale_id", customer.alias("customer")).alias("sale"),
        F.struct(
            "product_id",
            F.struct(
                F.col("gross_price").alias("gross"),
                F.col("discount").alias("discount"),
                F.col("net_price").alias("net"),
            ).alias("prices"),
            "quantity_kg",
        ).alias("line"),
        F.array(
            F.struct(F.lit("purchase").alias("kind"), F.col("purchase_date").alias("day")),
            F.struct(F.lit("processing").alias("kind"), F.col("processing_date").alias("day")),
        ).alias("dates"),
    )


def _path_tree(paths: Sequence[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    return tree


def _struct_of(dtype: T.DataType) -> T.StructType | None:
    if isinstance(dtype, T.StructType):
        return dtype
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return dtype.elementType
    return None


def _rebuild(value: Column, dtype: T.DataType, keep) -> Column:
    """Rebuild ``value`` keeping, for each struct field, ``keep(field)``: None
    to drop it, or a callable giving the kept child expression builder."""
    struct = _struct_of(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda e: _rebuild(e, struct, keep))
    parts = []
    for f in struct.fields:
        child = keep(f)
        if child is not None:
            parts.append(child(value[f.name], f.dataType).alias(f.name))
    return F.when(value.isNotNull(), F.struct(*parts))


def _select_child(tree: dict):
    def keep(field: T.StructField):
        node = tree.get(field.name)
        if node is None:
            return None
        if not node or _struct_of(field.dataType) is None:
            return lambda v, _t: v
        if not any(_resolves(field.dataType, node)):
            return None
        return lambda v, t: _rebuild(v, t, _select_child(node))

    return keep


def _resolves(dtype: T.DataType, node: dict):
    """Yield True for each path under ``node`` that names a real field."""
    struct = _struct_of(dtype)
    for name, child in node.items():
        match = next((f for f in struct.fields if f.name == name), None) if struct else None
        if match is None:
            continue
        if not child or _struct_of(match.dataType) is None:
            yield True
        else:
            yield from _resolves(match.dataType, child)


def select_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep only the given dotted paths; unknown paths are ignored, a field
    named together with one of its children keeps only the child, and an
    empty list keeps everything."""
    if not paths:
        return df
    tree = _path_tree(paths)
    cols = []
    for f in df.schema.fields:
        node = tree.get(f.name)
        if node is None:
            continue
        if not node or _struct_of(f.dataType) is None:
            cols.append(F.col(f.name))
        elif any(_resolves(f.dataType, node)):
            cols.append(_rebuild(F.col(f.name), f.dataType, _select_child(node)).alias(f.name))
    return df.select(*cols)


def _drop_child(tree: dict, where: str):
    def keep(field: T.StructField):
        node = tree.get(field.name)
        if node is None:
            return lambda v, _t: v
        if not node:
            return None
        if _struct_of(field.dataType) is None:
            raise ValueError(f"{where}.{field.name} has no fields to drop from")
        return lambda v, t: _rebuild(v, t, _drop_child(node, f"{where}.{field.name}"))

    return keep


def _check_parents(dtype: T.DataType, tree: dict, where: str) -> None:
    struct = _struct_of(dtype)
    for name, child in tree.items():
        if not child:
            continue
        match = next((f for f in struct.fields if f.name == name), None)
        if match is None or _struct_of(match.dataType) is None:
            raise ValueError(f"unknown parent {where}.{name}" if where else f"unknown parent {name}")
        _check_parents(match.dataType, child, f"{where}.{name}" if where else name)


def drop_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Remove the given dotted paths. An unknown leaf under a known parent is
    ignored; a path through an unknown parent is an error. A field named
    together with one of its children goes as a whole."""
    inside = lambda path: any(path.startswith(f"{other}.") for other in paths)
    tree = _path_tree([path for path in paths if not inside(path)])
    _check_parents(df.schema, tree, "")
    cols = []
    for f in df.schema.fields:
        node = tree.get(f.name)
        if node is None:
            cols.append(F.col(f.name))
        elif node:
            cols.append(_rebuild(F.col(f.name), f.dataType, _drop_child(node, f.name)).alias(f.name))
    return df.select(*cols)
