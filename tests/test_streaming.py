"""Streaming jobs on small made-up click and change files, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from custlake.operators.current import pick_per_key
from custlake.sources.inputs import AD_CLICKS_SCHEMA, CRM_CHANGES_SCHEMA, SHOP_ORDERS_SCHEMA
from custlake.streaming import changes, clicks


def _t(text):
    return dt.datetime.fromisoformat(text)


def _land(spark, rows, schema, folder, name, mtime):
    path = f"{folder}_staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{name}.parquet"
    os.rename(f"{path}/{part}", target)
    os.utime(target, (mtime, mtime))


def _click(cid, campaign, clicked, ingested, cost=1.0):
    # Made-up click rows for the test.
    return (cid, 5, campaign, _t(clicked), _t(ingested), "search", "mobile", cost, "u", "a")


def test_click_ingest_and_hourly_counts_survive_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    first = [_click(1, 10, "2024-01-01 10:05:00", "2024-01-01 10:05:10"),
             _click(2, 10, "2024-01-01 10:30:00", "2024-01-01 10:31:00"),
             _click(2, 10, "2024-01-01 10:30:00", "2024-01-01 10:31:00")]
    second = [_click(2, 10, "2024-01-01 10:30:00", "2024-01-01 15:00:00"),  # redelivery
              _click(3, None, "2024-01-01 11:10:00", "2024-01-01 11:10:05", None),
              _click(4, 10, "2024-01-01 09:59:00", "2024-01-01 13:30:00"),  # too late
              _click(5, 11, "2024-01-01 12:00:00", "2024-01-01 12:00:01")]
    end = [(None, None, None, _t("9999-12-31 00:00:00"), _t("9999-12-31 00:00:00"),
            None, None, None, None, None)]
    _land(spark, first, AD_CLICKS_SCHEMA, landing, "a", 1_700_000_000)
    table, hourly = f"{scratch}/clicks", f"{scratch}/hourly"

    def run():
        stream = clicks.click_stream(spark, landing)
        clicks.start_click_ingest(stream.where(F.col("click_id").isNotNull()), table,
                                  f"{scratch}/cp1").awaitTermination()
        clicks.start_hourly_campaign_clicks(clicks.click_stream(spark, landing), hourly,
                                            f"{scratch}/cp2").awaitTermination()

    run()
    _land(spark, second, AD_CLICKS_SCHEMA, landing, "b", 1_700_000_100)
    _land(spark, end, AD_CLICKS_SCHEMA, landing, "c", 1_700_000_200)
    run()
    stored = clicks.read_clicks_table(spark, table)
    assert sorted((r.click_id, r.ingested_at.hour) for r in stored.collect()) == [
        (1, 10), (2, 10), (3, 11), (4, 13), (5, 12)]
    got = sorted((r.campaign_id or 0, r.window_start.hour, r.clicks, r.cost)
                 for r in clicks.read_hourly_campaign_clicks(spark, hourly).collect())
    assert got == [(0, 11, 1, None), (10, 10, 2, 2.0), (11, 12, 1, 1.0)]


def test_a_batch_is_not_shuffled_again_to_find_stored_clicks(spark):
    # Made-up clicks, some without an id or a time.
    at = "2024-01-02 10:00:00"
    rows = [_click(1, 10, at, at), _click(2, 10, at, at), _click(3, 10, "2024-01-03 10:00:00", at), _click(None, 10, at, at),
            (5, 5, 10, None, _t(at), "search", "mobile", 1.0, "u", "a")]
    dated = lambda df: df.withColumn(clicks.CLICK_DATE, F.to_date("clicked_at"))
    batch = dated(pick_per_key(spark.createDataFrame(rows, AD_CLICKS_SCHEMA), "click_id", ["ingested_at"], latest=False)).persist()
    batch.count()
    # Stored: click 1 twice, click 3 on another date, and rows without an id or a date.
    stored = dated(spark.createDataFrame([rows[0], rows[0], _click(3, 10, at, at), *rows[3:]], AD_CLICKS_SCHEMA))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = clicks.not_stored(batch, stored)
        # The plan lists the persisted batch first: no shuffle stands between it and the join.
        assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert sorted(r.click_id or 0 for r in new.collect()) == [0, 2, 3, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        batch.unpersist()


def test_change_stream_upsert_handles_order_and_copies(spark, scratch):
    landing = f"{scratch}/changes"

    def change(cid, customer, op, name, at):
        # Made-up change events for the test.
        return (cid, customer, op, name, "c", "s", "e", 1.0, _t(at), "crm_web")

    late_first = [change(3, 1, "D", None, "2024-01-03 00:00:00"),
                  change(5, 2, "U", "B2", "2024-01-05 00:00:00")]
    older = [change(1, 1, "I", "A", "2024-01-01 00:00:00"),
             change(2, 1, "U", "A2", "2024-01-02 00:00:00"),
             change(4, 2, "I", "B", "2024-01-05 00:00:00"),
             change(5, 2, "U", "B2", "2024-01-05 00:00:00")]
    _land(spark, late_first, CRM_CHANGES_SCHEMA, landing, "a", 1_700_000_000)
    table = f"{scratch}/customers"

    def run():
        changes.start_customer_upsert(changes.change_stream(spark, landing), table,
                                      f"{scratch}/cp").awaitTermination()

    run()
    _land(spark, older, CRM_CHANGES_SCHEMA, landing, "b", 1_700_000_100)
    run()
    run()
    got = [(r.customer_id, r.name, r.change_id)
           for r in changes.read_customer_table(spark, table).collect()]
    assert got == [(2, "B2", 5)]
