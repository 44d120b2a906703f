"""Hand-built cases for operators whose rules are easy to get wrong."""

import hashlib
import itertools
import math
import os
import time

from pyspark.sql import functions as F

from tillroll.functions.columns import canonical_id, parse_iso_date, parse_list_text
from tillroll.operators import baskets, hierarchy, nested, recommend, skew, sketches

SALE_SCHEMA = (
    "store_id string, customer_id string, customer_type string, customer_sex string, sale_id string, "
    "product_id string, gross_price double, discount double, net_price double, quantity_kg double, "
    "purchase_date date, processing_date date"
)


def test_edge_values(spark):
    ids = spark.createDataFrame([("1001.0",), ("007",), (" 12 ",), ("-1.7",), ("3000000000",), ("abc",), ("NaN",)], "v string")
    got = [r[0] for r in ids.select(canonical_id("v")).collect()]
    assert got == ["1001", "7", "12", "-1", "3000000000", None, None]
    lists = spark.createDataFrame([("['1']",), ("[]",), ("['1', '2']",), ("[1,2]",), ("[0105,22]",), ("",), (None,)], "v string")
    got = [r[0] for r in lists.select(parse_list_text("v")).collect()]
    assert got == [["1"], [], ["1", "2"], ["1", "2"], ["0105", "22"], None, None]
    dates = spark.createDataFrame([("2024-01-02",), ("2024-02-30",), ("2024-1-2",), ("2024-01-02 10:00:00",), ("2024-01-02\n",), ("",)], "v string")
    got = [r[0] for r in dates.select(parse_iso_date("v")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-01-02", None, None, None, None, None]


def test_recommender_rules(spark):
    products = spark.createDataFrame(
        [(f"a{i}", "A") for i in range(1, 6)] + [(f"b{i}", "B") for i in range(1, 5)] + [("c1", "C")],
        "product_id string, category_id string",
    )
    measures = {"a1": 9, "a2": 8, "a3": 7, "a4": 6, "a5": 5, "b1": 9, "b2": 8, "b3": 7, "b4": 6, "c1": 9, "zz": 9}
    store_products = spark.createDataFrame(
        [("S1", p, v, v, float(v)) for p, v in measures.items()] + [("S2", "a1", 1, 1, 1.0), ("S2", "a2", 2, 2, 2.0)],
        "store_id string, product_id string, line_count long, distinct_customers long, total_kg double",
    )
    history = spark.createDataFrame(
        [
            ("S1", "u1", "a1", 3, 3.0),
            ("S1", "u1", "b2", 1, 1.0),
            ("S1", "u2", "a2", 1, 1.0),
            ("S1", "u3", "c1", 1, 1.0),
            ("S1", "u4", "zz", 1, 1.0),
            ("S2", "u1", "a2", 1, 1.0),
        ],
        "store_id string, customer_id string, product_id string, line_count long, total_kg double",
    )
    got = {(r[0], r[1]): r[2] for r in recommend.recommend(history, store_products, products).collect()}
    assert got == {
        ("S1", "u1"): ["a2", "b1", "a3", "b3", "a4"],
        ("S1", "u2"): ["a1", "a3", "a4"],
        ("S2", "u1"): ["a1"],
    }


def test_category_paths_with_broken_parent_and_cycle(spark):
    # Made-up tree: 1 <- 2 <- 3; 4's parent 99 does not exist; 5 <-> 6 loop; 7 hangs below 6.
    rows = [("1", None), ("2", "1"), ("3", "2"), ("4", "99"), ("5", "6"), ("6", "5"), ("7", "6"), ("2", "8")]
    cats = spark.createDataFrame(rows, "category_id string, parent_category_id string")
    got = {r[0]: tuple(r[1:]) for r in hierarchy.category_paths(cats).collect()}
    assert got["3"] == ("1", 3, ["1", "2", "3"], False, False)
    assert got["4"] == ("4", 1, ["4"], True, False)
    assert got["5"][3:] == (False, True) and got["7"] == (None, None, None, False, True)


def test_nested_select_and_drop(spark):
    latest = spark.createDataFrame(
        [("S1", None, None, None, "V1", "P1", 2.0, 0.5, 1.5, 1.0, None, None)], SALE_SCHEMA
    )
    records = nested.sale_records(latest)
    picked = nested.select_paths(records, ["sale.customer.id", "line.prices.net", "dates.day", "sale"])
    assert picked.schema.simpleString().startswith("struct<sale:struct<customer:struct<id:string>>")
    row = picked.first()
    assert row.sale.customer is None and row.line.prices.net == 1.5
    dropped = nested.drop_paths(records, ["sale.sale_id", "dates.kind", "line.nope"])
    kept = nested.select_paths(
        records,
        ["sale.store_id", "sale.customer.id", "sale.customer.type", "sale.customer.sex", "line", "dates.day"],
    )
    assert dropped.schema.simpleString() == kept.schema.simpleString()
    assert dropped.collect() == kept.collect()
    assert nested.drop_paths(records, ["sale", "sale.sale_id"]).columns == ["line", "dates"]
    try:
        nested.drop_paths(records, ["nope.x"])
        raise AssertionError("an unknown parent must fail")
    except ValueError:
        pass


def test_skew_buckets_match_brute_force(spark):
    rows = [("017", f"{i:012d}", str(i % 7)) for i in range(2500)] + [("002", "000000000001", None), (None, "1", "1")]
    df = spark.createDataFrame(rows, "store_id string, sale_id string, product_id string")
    got = {(r[0], r[1]): r[2] for r in skew.skew_buckets(df, 1000).collect()}
    expected: dict = {}
    sizes = {"017": 2500, "002": 1, None: 1}
    for s, sale, p in rows:
        u = int(hashlib.md5(f"{s or ''}|{sale}|{p or ''}".encode()).hexdigest()[:8], 16) / 2**32
        b = math.floor(u * sizes[s] / 1000)
        expected[(s, b)] = expected.get((s, b), 0) + 1
    assert got == expected


def test_itemsets_and_pairs_match_brute_force(spark):
    receipts = {f"{i:03d}": items for i, items in enumerate(
        [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"], ["d"], ["a"], []] * 3)}
    rows = [("S", sale, p) for sale, items in receipts.items() for p in items] + [("S", "999", None)]
    latest = spark.createDataFrame(rows, "store_id string, sale_id string, product_id string")
    n = len(receipts) + 1
    counts = {}
    for items in receipts.values():
        for k in (1, 2, 3):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] = counts.get(combo, 0) + 1
    got = {tuple(r[0]): r[2] for r in baskets.frequent_itemsets(latest, 0.3).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.3 * n}
    pairs = {(r[0], r[1]): r[2] for r in baskets.co_purchase_pairs(latest, 6).collect()}
    assert pairs == {k: v for k, v in counts.items() if len(k) == 2 and v >= 6}


def test_sample_is_reproducible_and_near_fraction(spark):
    rows = [("S", f"{i}", "P") for i in range(20000)]
    df = spark.createDataFrame(rows, "store_id string, sale_id string, product_id string")
    a = sketches.stratified_sample(df, 0.01, 7).collect()
    b = sketches.stratified_sample(df, 0.01, 7).collect()
    assert sorted(a) == sorted(b)
    assert abs(len(a) - 200) <= 4 * math.sqrt(200) + 2


def test_approx_distinct_within_bound(spark):
    rows = [("S", "P", str(i % 900)) for i in range(5000)] + [("S", "Q", None)]
    df = spark.createDataFrame(rows, "store_id string, product_id string, customer_id string")
    got = {r[1]: r[2] for r in sketches.approx_distinct_customers(df).collect()}
    assert abs(got["P"] - 900) <= 45 and got["Q"] == 0


def test_minhash_pairs_are_exact_and_find_close_pairs(spark):
    from tillroll.operators import similarity

    # Made-up buyer sets: p0..p9 share most buyers in pairs, q-products are unrelated.
    rows = []
    for i in range(10):
        base = set(range(i * 100, i * 100 + 40))
        for b in base:
            rows.append(("S", f"c{b}", f"p{i}"))
        for b in list(base)[:30] + [5000 + i]:
            rows.append(("S", f"c{b}", f"p{i}x"))
    for i in range(20):
        rows.append(("S", f"c{9000 + i}", f"q{i}"))
    df = spark.createDataFrame(rows, "store_id string, customer_id string, product_id string")
    got = {(r[0], r[1]): r[2] for r in similarity.approx_similar_products(df).collect()}
    sets: dict = {}
    for _, c, p in rows:
        sets.setdefault(p, set()).add(c)
    close = [(f"p{i}", f"p{i}x") for i in range(10)]
    assert sum(1 for k in close if k in got) >= 9
    for (a, b), est in got.items():
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert true >= 0.2 and abs(est - true) <= 0.1


def test_dedupe_order_and_ties(spark):
    import datetime as dt

    from tillroll.operators import dedupe

    d = dt.date
    rows = [
        # Processing date wins over purchase date.
        ("S", "C1", None, None, "V1", "P1", 1.0, 0.0, 1.0, 1.0, d(2024, 1, 2), d(2024, 1, 3)),
        ("S", "C1", None, None, "V1", "P1", 1.0, 0.0, 1.0, 2.0, d(2024, 1, 5), d(2024, 1, 2)),
        # Same dates: the larger quantity wins; a NULL date loses.
        ("S", "C1", None, None, "V2", "P1", 1.0, 0.0, 1.0, 3.0, d(2024, 1, 2), d(2024, 1, 3)),
        ("S", "C1", None, None, "V2", "P1", 1.0, 0.0, 1.0, 4.0, d(2024, 1, 2), d(2024, 1, 3)),
        ("S", "C1", None, None, "V2", "P1", 9.0, 0.0, 9.0, 9.0, d(2024, 1, 2), None),
        # Full tie apart from the customer: the smaller id wins, NULL loses.
        ("S", None, None, None, "V3", "P1", 1.0, 0.0, 1.0, 1.0, None, None),
        ("S", "C9", None, None, "V3", "P1", 1.0, 0.0, 1.0, 1.0, None, None),
        ("S", "C2", None, None, "V3", "P1", 1.0, 0.0, 1.0, 1.0, None, None),
        # NULL key parts group together; exact copies collapse to one row.
        ("S", "C1", None, None, None, None, 1.0, 0.0, 1.0, 1.0, None, None),
        ("S", "C1", None, None, None, None, 1.0, 0.0, 1.0, 1.0, None, None),
    ]
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    got = {(r.sale_id, r.product_id): r for r in dedupe.latest_versions(df).collect()}
    assert len(got) == 4
    assert got[("V1", "P1")].quantity_kg == 1.0
    assert got[("V2", "P1")].quantity_kg == 4.0
    assert got[("V3", "P1")].customer_id == "C2"
    by_aggregate = sorted(dedupe.latest_versions_by_aggregate(df).collect(), key=str)
    assert by_aggregate == sorted(dedupe.latest_versions(df).collect(), key=str)
    assert sorted(dedupe.latest_versions(dedupe.latest_versions(df)).collect(), key=str) == by_aggregate


def test_capped_write_spreads_hot_store(spark, scratch):
    from tillroll.sources import lake

    rows = [("001", str(i)) for i in range(9500)] + [("002", str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "store_id string, sale_id string")
    path = f"{scratch}/capped"
    lake.write_capped(df, path, ["store_id"], 1000)
    written = lake.read_table(spark, path, df.schema)
    stats = {r.store_id: r for r in skew.file_statistics(written, "store_id").collect()}
    assert stats["001"].rows == 9500 and stats["001"].max_file_rows <= 1000 and stats["001"].files >= 10
    assert stats["002"].rows == 500 and stats["002"].files == 1


def test_small_folders_hold_one_file_each(spark, scratch):
    from pathlib import Path

    from tillroll.sources import lake

    keys, path = ["store_id", "day"], f"{scratch}/by_day"
    old = spark.createDataFrame([(s, d, 1) for s in ("001", "002") for d in range(9)], "store_id string, day int, line int")
    lake.overwrite_partitioned(old, path, keys, many_folders=True)
    lake.overwrite_partitions(old.where("day < 3").withColumn("line", old["line"] + 1), path, keys)
    files = [f for f in Path(path).rglob("*") if f.is_file() and "day=" in str(f)]
    assert len(files) == 18 and all(f.suffix == ".parquet" for f in files)
    found = {(r.store_id, r.day): r.line for r in lake.read_table(spark, path, old.schema).collect()}
    assert found == {(s, d): 2 if d < 3 else 1 for s in ("001", "002") for d in range(9)}


def test_small_folders_take_any_partition_value(spark, scratch, monkeypatch):
    from tillroll.sources import lake

    monkeypatch.setattr(lake, "GROUP_ROWS", 3)
    keys, path = ["store_id", "day"], f"{scratch}/by_day"
    stores = [None, "007", "a/b=c%", "é 1", "x:{y}"]
    rows = [(s, d, i) for s in stores for d in (None, "2024-01-02") for i in range(8)]
    df = spark.createDataFrame(rows, "store_id string, day string, line int").withColumn("day", F.col("day").cast("date"))
    lake.overwrite_partitioned(df.withColumn("line", F.lit(-1)), path, keys, many_folders=True)
    lake.overwrite_partitioned(df, path, keys, many_folders=True)
    assert lake.is_complete(spark, path)
    df.write.partitionBy(*keys).parquet(f"{scratch}/plain")
    folders = [{os.path.relpath(d, p) for d, _, files in os.walk(p) if any(f.endswith(".parquet") for f in files)} for p in (path, f"{scratch}/plain")]
    assert folders[0] == folders[1] and len(folders[0]) == 10
    assert sorted(map(str, lake.read_table(spark, path, df.schema).select(*df.columns).collect())) == sorted(map(str, df.collect()))


def test_small_folders_are_written_quickly(spark, scratch):
    from tillroll.sources import lake

    def written(many_folders):
        begin = time.monotonic()
        lake.overwrite_partitioned(days, f"{scratch}/{many_folders}", ["day"], many_folders=many_folders)
        return time.monotonic() - begin

    days = spark.range(2000).withColumnRenamed("id", "day").withColumn("line", F.lit(1))
    written(True)
    assert 2 * written(True) < written(False)


def test_single_refresh_step_reads_only_finished_tables(spark, small, scratch):
    import pytest

    from tillroll.plans import refresh

    lake_root = f"{scratch}/lake"
    refresh.run_layered_refresh(spark, small, lake_root, {}, steps=["products"])
    lk = refresh.Lake(lake_root)
    assert lk.read(spark, "products").count() > 0
    with pytest.raises(FileNotFoundError):
        refresh.refresh_customer_products(spark, lk)
    with pytest.raises(ValueError):
        refresh.run_layered_refresh(spark, small, lake_root, {}, steps=["nope"])
