"""Approximate queries against exact brute-force answers; the stratified sample."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import functions as F

from oracle import data_root
from custlake.operators import marketing, sketches
from custlake.operators.ranking import sample_bounds, stratified_sample

FOLDERS = ("sf0.01", "odd")


def _first_clicks_sql(folder):
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY click_id
               ORDER BY ingested_at) rn FROM '{folder}/ad_clicks.parquet') WHERE rn = 1"""


def test_distinct_clickers_within_error_bound(spark):
    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        got = {(r.campaign_id, r.click_date): (r.clicks, r.clickers_estimate) for r in
               sketches.approx_distinct_clickers_from_tables(spark, folder).collect()}
        exact = duckdb.sql(f"""SELECT campaign_id, CAST(clicked_at AS DATE) d,
            COUNT(DISTINCT click_id), COUNT(DISTINCT customer_id)
            FROM '{folder}/ad_clicks.parquet' WHERE customer_id IS NOT NULL
            GROUP BY 1, 2""").fetchall()
        assert len(got) == len(exact)
        for campaign, day, clicks, clickers in exact:
            est_clicks, estimate = got[(campaign, day)]
            assert est_clicks == clicks
            assert abs(estimate - clickers) <= max(2, 0.05 * clickers)


def test_distinct_customers_total_merges_sketches(spark):
    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        got = dict(tuple(r) for r in
                   sketches.approx_distinct_customers_total_from_tables(spark, folder).collect())
        exact = dict(duckdb.sql(f"""
            WITH s AS (SELECT 'clicks' src, customer_id c FROM '{folder}/ad_clicks.parquet'
                       UNION ALL SELECT 'orders', customer_id FROM '{folder}/shop_orders.parquet'
                       UNION ALL SELECT 'crm', id FROM '{folder}/crm_customers.parquet')
            SELECT src, COUNT(DISTINCT c) FROM s GROUP BY src
            UNION ALL SELECT 'all', COUNT(DISTINCT c) FROM s""").fetchall())
        assert set(got) == set(exact)
        for source, count in exact.items():
            assert abs(got[source] - count) <= max(2, 0.03 * count)


def test_amount_quantiles_are_within_rank_tolerance(spark):
    from custlake.operators.profiles import TRANSFORM_CUSTOMERS_SQL, TRANSFORM_ORDERS_SQL
    from oracle import duck_rows

    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        got = {r.segment: r for r in
               sketches.approx_order_amount_quantiles_from_tables(spark, folder).collect()}
        _, rows = duck_rows(folder, f"""
            SELECT t.segment, CAST(o.amount AS DOUBLE) FROM ({TRANSFORM_ORDERS_SQL}) o
            LEFT JOIN ({TRANSFORM_CUSTOMERS_SQL}) t USING (customer_id)
            WHERE o.amount IS NOT NULL""")
        groups: dict = {}
        for segment, amount in rows:
            groups.setdefault(segment, []).append(amount)
        assert set(groups) == set(got)
        for segment, amounts in groups.items():
            amounts.sort()
            n = len(amounts)
            row = got[segment]
            assert row.orders == n
            for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
                assert ranks, "the quantile must be an amount of the group"
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark):
    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        got = [tuple(r) for r in sketches.click_heavy_hitters_from_tables(spark, folder).collect()]
        exact = dict(duckdb.sql(f"""SELECT customer_id, COUNT(*) FROM ({_first_clicks_sql(folder)})
            WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall())
        n = sum(exact.values())
        assert len(got) == min(20, len(exact))
        for customer, estimate, rank in got:
            assert exact[customer] <= estimate <= exact[customer] + 0.001 * n
            assert rank == 1 + sum(1 for _, e, _ in got if e > estimate)
        twentieth = sorted(exact.values(), reverse=True)[19]
        must = {c for c, v in exact.items() if v > twentieth + 0.001 * n}
        assert must <= {c for c, _, _ in got}


def test_stratified_sample_sizes_and_reproducibility(spark):
    for name in FOLDERS:
        folder = os.path.join(data_root(), name)
        first = marketing.campaign_click_sample_from_tables(spark, folder)
        again = marketing.campaign_click_sample_from_tables(spark, folder)
        a = sorted(r.click_id for r in first.select("click_id").collect())
        assert a == sorted(r.click_id for r in again.select("click_id").collect())
        assert len(a) == len(set(a))
        sizes = dict(duckdb.sql(f"""SELECT campaign_id, COUNT(*) FROM ({_first_clicks_sql(folder)})
                                  GROUP BY 1""").fetchall())
        taken = {r[0]: r[1] for r in first.groupBy("campaign_id").count().collect()}
        for campaign, n in sizes.items():
            low, high = sample_bounds(n, 0.01)
            assert low <= taken.get(campaign, 0) <= high


def test_stratified_sample_on_a_hot_stratum(spark):
    # Made-up rows: one stratum holds most rows, one has NULL as its stratum.
    rows = spark.range(20000).select(
        F.col("id").alias("click_id"),
        F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.lit(None))
        .otherwise(F.lit(2)).cast("bigint").alias("campaign_id"))
    sample = stratified_sample(rows, "campaign_id", 0.05, 7, "click_id")
    counts = {r[0]: r[1] for r in sample.groupBy("campaign_id").count().collect()}
    assert counts == {1: 800, None: 100, 2: 100}
