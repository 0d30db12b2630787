"""Golden records, erasure, recommendations and report refreshes against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlake.operators import products, sales
from custlake.plans import daily, erasure
from custlake.sources import inputs
from custlake.sources.tables import read_path, write_path
from oracle import data_root


def test_erasure_keeps_all_other_values_and_finds_nobody_twice(spark, scratch):
    source = os.path.join(data_root(), "odd")
    tables = {name: inputs.read_input(spark, source, name) for name in erasure.PERSONAL_DATA}
    erased = {r.customer_id for r in erasure.erase_deleted_customers(spark, tables, scratch).collect()}
    assert erased
    new = {name: read_path(spark, erasure.erased_table(scratch, name)) for name in tables}
    for name, (key, cleared) in erasure.PERSONAL_DATA.items():
        named = F.coalesce(F.col(key).isin(*erased), F.lit(False))
        expected = tables[name].where(~named) if not cleared else tables[name].select(
            *[F.when(~named, F.col(c)).alias(c) if c in cleared else F.col(c) for c in tables[name].columns])
        assert new[name].columns == tables[name].columns
        assert expected.exceptAll(new[name]).count() == 0 == new[name].exceptAll(expected).count()
    assert erasure.erase_deleted_customers(spark, new, f"{scratch}/again").count() == 0


def test_recommendations_are_new_and_hit_later_purchases(spark, sf001):
    got = products.product_recommendations_from_tables(spark, sf001).cache()
    bought = products.purchases(inputs.order_lines(spark, sf001), inputs.orders(spark, sf001))
    before = F.col("bought_at") < F.lit(products.RECOMMENDATION_CUTOFF).cast("timestamp_ntz")
    buyers = bought.where(before).select("customer_id").distinct()
    ranks = got.groupBy("customer_id").agg(F.sort_array(F.collect_list("rank")).alias("r"), F.count_distinct("product_id").alias("n"))
    assert ranks.where((F.col("n") == 10) & (F.col("r") == F.sequence(F.lit(1), F.lit(10)))).count() == buyers.count()
    assert got.join(bought.where(before), ["customer_id", "product_id"]).count() == 0
    later = bought.where(~before).join(buyers, "customer_id")
    assert later.join(got, ["customer_id", "product_id"]).count() >= 0.1 * later.count()


def test_a_buyer_of_nearly_everything_gets_what_is_left(spark):
    rows = [(1, p, None) for p in range(12)] + [(2, 0, None), (2, 1, None), (3, 20, None)]
    got = products.recommend_products(spark.createDataFrame(rows, "customer_id long, product_id long, bought_at timestamp"))
    offered = defaultdict(list)
    for r in got.orderBy("customer_id", "rank").collect():
        offered[r.customer_id].append(r.product_id)
    assert offered[1] == [20] and offered[2] == list(range(2, 12)) and offered[3] == list(range(10))


def test_tasks_that_score_offers_grow_with_the_purchases(spark, monkeypatch):
    monkeypatch.setattr(products, "PURCHASES_PER_TASK", 10)
    rows = [(c, (c + k) % 30) for c in range(40) for k in range(3)]
    got = products.recommend_products(spark.createDataFrame(rows, "customer_id long, product_id long"))
    assert got.rdd.getNumPartitions() == 13
    assert got.groupBy("customer_id").count().where("count = 10").count() == 40


def test_only_stale_months_are_replaced(spark, scratch):
    schema = "segment string, order_count long, total_value decimal(28,2), yyyymm string"
    frame = lambda rows: spark.createDataFrame([(s, n, Decimal(v), m) for s, n, v, m in rows], schema)
    table = f"{scratch}/report"
    write_path(frame([("A", 1, 5, "202401"), (None, 2, 6, "202401"), ("A", 1, 1, "202402"), ("B", 1, 1, "202403")]),
               table, partition_by=["yyyymm"])
    kept = sorted(os.listdir(f"{table}/yyyymm=202401"))
    new = frame([(None, 2, 6, "202401"), ("A", 1, 5, "202401"), ("B", 1, 2, "202403"), ("C", 1, 1, "202404")])
    assert daily.refresh_stale_months(new, table) == ["202402", "202403", "202404"]
    assert sorted(os.listdir(f"{table}/yyyymm=202401")) == kept
    stored = daily.read_report(spark, table)
    assert stored.exceptAll(new.select(stored.columns)).count() == 0 and stored.count() == 4
    assert daily.refresh_stale_months(new, table) == []
    assert [n for n in os.listdir(scratch) if n.startswith("_")] == [n for n in os.listdir(table) if "staging" in n] == []


def test_buyers_are_looked_up_as_of_the_order(spark):
    # Made-up versions: deleted on the 3rd, back on the 5th.
    t = lambda day: dt.datetime(2024, 1, day)
    history = spark.createDataFrame(
        [(1, 1, t(2), t(2), "old", "x"), (1, 2, t(2), t(3), "a", "x"), (1, 3, t(5), None, "b", None)],
        "customer_id long, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, segment string, city string")
    placed = spark.createDataFrame(
        [(day, customer, t(day)) for day, customer in ((1, 1), (2, 1), (3, 1), (5, 1), (9, 1), (10, 2), (11, None))],
        "order_id long, customer_id long, placed_at timestamp_ntz")
    got = {r.order_id: (r.version_no, r.segment, r.city) for r in sales.buyers_as_of(placed, history).collect()}
    none = (None, None, None)
    assert got == {1: none, 2: (2, "a", "x"), 3: none, 5: (3, "b", None), 9: (3, "b", None), 10: none, 11: none}
