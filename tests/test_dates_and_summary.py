"""Date-text parsing and the customer summary on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlake.functions import dates
from custlake.functions.dates import check_month, month_bounds, parse_date_sql, parse_date_text
from custlake.operators import summary

DATE_CASES = [
    ("2024-03-05", dt.date(2024, 3, 5)),
    ("2024-3-5", dt.date(2024, 3, 5)),
    (" 2024-03-05 ", dt.date(2024, 3, 5)),
    ("2024-03-05 10:11:12", dt.date(2024, 3, 5)),
    ("2024-03-05T10:11:12", dt.date(2024, 3, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024/03/05", None),
    ("20240305", None),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("N/A", None),
    ("", None),
    ("2023-07", None),
    ("2023", None),
    ("03-05-2024", None),
    ("2024-03-05 junk", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_text_rule_is_independent_of_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
        got = [r[0] for r in df.select(parse_date_text("t")).collect()]
        sql = [r[0] for r in df.selectExpr(parse_date_sql("t")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == [want for _, want in DATE_CASES]
    assert sql == got


def test_month_parameter_checks():
    assert month_bounds("202412") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    for bad in ["2024", "202413", "2024-01", "abcdef", None]:
        with pytest.raises(ValueError):
            check_month(bad)


def _edge_tables(spark):
    # Made-up customers and orders covering duplicates, NULLs and unparseable dates.
    customers = spark.createDataFrame([
        (1, "Ann"), (1, "Ann"), (2, "Ben"), (2, "Benny"), (3, None), (4, "Dee"),
        (5, "王小明"), (None, "Eve"),
    ], "id bigint, name string")
    orders = spark.createDataFrame([
        (10, 1, "2024-03-01"), (11, 1, "2023-12-31"), (12, 2, "2024-2-9"),
        (13, 2, "2024-10-01"), (None, 3, "2024-01-05"), (14, 5, "junk"), (15, 5, None),
        (16, 99, "2024-01-01"), (17, None, "2024-01-01"),
    ], "order_id bigint, customer_id bigint, order_date string")
    return customers, orders


def test_summary_on_edge_rows(spark):
    customers, orders = _edge_tables(spark)
    got = sorted(tuple(r) for r in summary.customer_summary(customers, orders).collect())
    assert got == [
        (1, "Ann", 4, dt.date(2023, 12, 31)),
        (2, "Ben", 2, dt.date(2024, 2, 9)),
        (2, "Benny", 2, dt.date(2024, 2, 9)),
        (3, None, 0, dt.date(2024, 1, 5)),
        (5, "王小明", 2, None),
    ]
    joined = summary.customer_orders(customers, orders)
    assert joined.count() == 11
    assert sorted(tuple(r) for r in summary.summarize_joined(joined).collect()) == got


def test_summary_count_equals_joined_rows_with_order_id(spark):
    customers, orders = _edge_tables(spark)
    total = summary.customer_summary(customers, orders).agg(F.sum("order_count")).first()[0]
    joined = summary.join_customer_orders(customers, orders)
    assert total == joined.where(F.col("order_id").isNotNull()).count()


def test_summary_plan_prunes_columns_and_runs_no_python(spark, sf001):
    plan = summary.customer_summary_from_tables(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:string>" in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_summary_only_counts_orders_of_that_month(spark):
    customers, orders = _edge_tables(spark)
    got = sorted(tuple(r) for r in
                 summary.customer_summary_for_month(customers, orders, "202402").collect())
    assert got == [(2, "Ben", 1, dt.date(2024, 2, 9)), (2, "Benny", 1, dt.date(2024, 2, 9))]
    assert summary.customer_summary_for_month(customers, orders, "199901").count() == 0
    with pytest.raises(ValueError):
        summary.customer_summary_for_month(customers, orders, "2024-02")


def test_preview_order_puts_null_names_first(spark):
    rows = spark.createDataFrame([(2, "b", 1, None), (1, "b", 1, None), (1, None, 1, None)],
                                 "customer_id bigint, name string, order_count bigint, "
                                 "first_order date")
    got = [tuple(r)[:2] for r in summary.preview(rows, 2).collect()]
    assert got == [(1, None), (1, "b")]


def _python_rule(text):
    """Plain-Python statement of the date rule, for comparison."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
                     r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_date_rule_matches_a_plain_python_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    parts = st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                      st.sampled_from(["", " 10:11:12", "T10:11", "T1:02:03.5", " x"]),
                      st.sampled_from(["", " ", "  "]), st.booleans())

    def render(p):
        year, month, day, tail, pad, short = p
        body = (f"{year:04d}-{month}-{day}" if short
                else f"{year:04d}-{month:02d}-{day:02d}") + tail
        return pad + body + pad

    @settings(max_examples=5, deadline=None)
    @given(st.lists(parts.map(render) | st.text(max_size=12), min_size=50, max_size=200))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(parse_date_text("t")).collect()]
        assert got == [_python_rule(t) for t in texts]

    check()


def test_date_text_ends_at_its_end_and_ignores_the_time_zone(spark):
    texts = ["2024-03-05\n", "2024-03-05 99:99", "2011-12-30", "2024-03-05 23:59:59"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        got = [r[0] for r in rows.select(dates.parse_date_text("t").cast("string")).collect()]
        sql = [r[0] for r in rows.selectExpr(f"string({dates.parse_date_sql('t')})").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == sql == [None, None, "2011-12-30", "2024-03-05"]
    with pytest.raises(ValueError):
        dates.check_month("202506\n")
