"""Session views, scopes, and the three ways to run the summary job."""

from __future__ import annotations

import pytest

from custlake.plans import jobs
from custlake.plans.summary_job import (
    JOB_VIEWS,
    SUMMARY_JOB,
    bind_extracts,
    run_summary_steps,
)
from custlake.plans.views import ViewScope, drop_views, session_view_names, sql_view


def _bound_session(spark, scratch):
    session = spark.newSession()
    path = f"{scratch}/customers"
    # Made-up seed rows, as in the original demo job.
    session.createDataFrame([(1, "Alice", "Taipei"), (2, "Bob", "Kaohsiung"),
                             (3, "Carol", "Taichung")], "id bigint, name string, city string") \
        .write.parquet(path)
    orders = session.createDataFrame(
        [(101, 1, "2024-01-01"), (102, 2, "2024-02-01"), (103, 1, "2024-03-15")],
        "order_id bigint, customer_id bigint, order_date string")
    bind_extracts(session, session.read.parquet(path), orders)
    return session


PARAMS = {"insert_id": 1, "insert_name": "Alice", "yyyymm": "202506", "with_view": True}


def _summary(session):
    return sorted((r.customer_id, r.name, r.order_count)
                  for r in session.table("vw_customer_summary").collect())


def test_run_all_reads_summary_after_the_append(spark, scratch):
    session = _bound_session(spark, scratch)
    results = jobs.run_all(session, SUMMARY_JOB, PARAMS)
    assert all(r.ok for r in results)
    assert _summary(session) == [(1, "Alice", 4), (2, "Bob", 1)]
    assert session.table("customers").count() == 4


def test_run_all_continues_past_a_failed_step(spark, scratch):
    session = _bound_session(spark, scratch)
    session.catalog.dropTempView("orders")
    results = jobs.run_all(session, SUMMARY_JOB, PARAMS)
    failed = [r.step for r in results if not r.ok]
    assert "LOAD_ORDERS" in failed
    assert results[-1].step == "INSERT_INTO" and results[-1].ok
    lines = jobs.report_lines(results)
    assert "LOAD_CUSTOMERS: ok vw_customers <- customers" in lines
    assert any(line.startswith("LOAD_ORDERS: failed") for line in lines)


def test_run_steps_by_name_caches_and_snapshots_before_the_append(spark, scratch):
    session = _bound_session(spark, scratch)
    names = (" load_customers", "LOAD_ORDERS", "Transform_Customer_Orders",
             "SUMMARIZE_CUSTOMERS", "INSERT_INTO")
    results, snapshot = run_summary_steps(session, PARAMS, names)
    assert all(r.ok for r in results)
    assert sorted((r.customer_id, r.order_count) for r in snapshot.collect()) == [(1, 2), (2, 1)]
    assert not session.catalog.isCached("vw_customers")
    with pytest.raises(ValueError):
        run_summary_steps(session, PARAMS, ("LOAD_CUSTOMERS", "NO_SUCH_STEP"))


def test_repeated_step_name_runs_every_step(spark, scratch):
    session = _bound_session(spark, scratch)
    sql_view(session, "vw_customers", "SELECT 1 AS x")
    sql_view(session, "vw_orders", "SELECT 1 AS x")
    results = jobs.run_steps(session, SUMMARY_JOB, ["drop_temp_views"])
    assert len(results) == 4 and all(r.ok for r in results)
    assert not session.catalog.tableExists("vw_customers")


def test_run_script_stops_at_the_failing_statement(spark, scratch):
    session = _bound_session(spark, scratch)
    jobs.run_script(session, SUMMARY_JOB, PARAMS)
    assert _summary(session) == [(1, "Alice", 4), (2, "Bob", 1)]
    broken = jobs.Job("broken", (
        jobs.Step("ONE", "SELECT id FROM {customers}", output="vw_one"),
        jobs.Step("TWO", "SELECT * FROM {missing_table}", output="vw_two"),
        jobs.Step("THREE", "SELECT 1 AS x", output="vw_three"),
    ))
    with pytest.raises(jobs.ScriptError) as err:
        jobs.run_script(session, broken, {"with_view": True})
    assert err.value.index == 2 and err.value.step == "TWO"
    assert session.catalog.tableExists("vw_one")
    assert not session.catalog.tableExists("vw_three")
    with pytest.raises(ValueError):
        jobs.run_script(session, jobs.Job("empty", ()))
    with pytest.raises(ValueError):
        jobs.run_script_text(session, "   ;  ")


def test_missing_parameter_fails_the_step(spark, scratch):
    session = _bound_session(spark, scratch)
    result = jobs.run_step(session, SUMMARY_JOB.find("INSERT_INTO")[0], {})
    assert not result.ok


def test_view_toggle_off_publishes_nothing(spark, scratch):
    session = _bound_session(spark, scratch)
    results = jobs.run_all(session, SUMMARY_JOB.without("INSERT_INTO"))
    assert all(r.ok for r in results)
    summary = [r for r in results if r.step == "SUMMARIZE_CUSTOMERS"][0].frame
    assert sorted((r.customer_id, r.order_count) for r in summary.collect()) == [(1, 2), (2, 1)]
    assert not any(session.catalog.tableExists(v) for v in JOB_VIEWS)


def test_lineage_audit_counts_each_relation(spark, scratch):
    session = _bound_session(spark, scratch)
    results = jobs.run_all(session, SUMMARY_JOB.without("INSERT_INTO"), {"with_view": True})
    rows = sorted(tuple(r) for r in jobs.lineage_audit(session, results).collect())
    assert rows == [
        ("LOAD_CUSTOMERS", "vw_customers", "customers", 3, 3),
        ("LOAD_ORDERS", "vw_orders", "orders", 3, 3),
        ("SUMMARIZE_CUSTOMERS", "vw_customer_summary", "vw_customer_orders", 3, 2),
        ("TRANSFORM_CUSTOMER_ORDERS", "vw_customer_orders", "vw_customers", 3, 3),
        ("TRANSFORM_CUSTOMER_ORDERS", "vw_customer_orders", "vw_orders", 3, 3),
    ]


def test_step_names_hold_no_spaces():
    with pytest.raises(ValueError):
        jobs.Step("BAD NAME", "SELECT 1")


def test_scope_drops_views_even_after_an_error(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError):
        with ViewScope(session) as scope:
            scope.register_temp_view(lambda: "SELECT 1 AS x", "vw_x")
            scope.register_temp_view(lambda: "SELECT 2 AS y", "vw_y")
            session.catalog.dropTempView("vw_y")  # dropped by hand: closing must not fail
            raise RuntimeError("inside the scope")
    assert session_view_names(session) == []
    assert scope.registered_views() == []


def test_view_decorator_records_and_rejects_non_frames(spark):
    session = spark.newSession()
    with ViewScope(session) as scope:
        @scope.view("vw_numbers")
        def numbers():
            return session.range(3)

        @scope.view("vw_bad")
        def not_a_frame():
            return [1, 2, 3]

        assert numbers().count() == 3
        assert scope.registered_views() == [("vw_numbers", "numbers")]
        with pytest.raises(ValueError):
            not_a_frame()
        assert not session.catalog.tableExists("vw_bad")
    assert not session.catalog.tableExists("vw_numbers")


def test_sql_views_bind_late_and_drops_tolerate_missing(spark):
    session = spark.newSession()
    sql_view(session, "vw_a", "SELECT 1 AS v")
    sql_view(session, "vw_b", "SELECT count(*) AS n FROM vw_a")
    sql_view(session, "vw_a", "SELECT 1 AS v UNION ALL SELECT 2")
    assert session.table("vw_b").first().n == 2
    assert drop_views(session, ["vw_b", "vw_missing", "vw_a"]) == ["vw_b", "vw_a"]


def test_cached_view_sees_appended_rows(spark, scratch):
    from custlake.sources import tables

    session = _bound_session(spark, scratch)
    with ViewScope(session) as scope:
        scope.register_temp_view(lambda: "SELECT id, name FROM customers", "vw_c")
        scope.cache("vw_c")
        assert session.table("vw_c").count() == 3
        tables.insert_rows(session, "customers", ["id", "name"], [(9, "Zed")])
        assert session.table("vw_c").count() == 4
    assert not session.catalog.tableExists("vw_c")


def test_two_statements_in_one_step_fail_that_step_only(spark, scratch):
    session = _bound_session(spark, scratch)
    bad = jobs.Step("TWO_IN_ONE", "SELECT 1 AS x; SELECT 2 AS y", output="vw_two")
    good = jobs.Step("AFTER", "SELECT 3 AS z", output="vw_after")
    results = jobs.run_all(session, jobs.Job("mixed", (bad, good)), {"with_view": True})
    assert [r.ok for r in results] == [False, True]


def test_semicolon_inside_a_literal_is_not_a_statement_break(spark, scratch):
    session = _bound_session(spark, scratch)
    job = jobs.Job("literal", (jobs.Step("SEMI", "SELECT 'a;b' AS x", output="vw_semi"),))
    jobs.run_script(session, job, {"with_view": True})
    assert session.table("vw_semi").first().x == "a;b"


def test_the_three_job_modes_and_the_dataframe_api_agree(spark, tmp_path):
    from custlake.operators import summary

    outcomes = []
    for mode in ("all", "steps", "script"):
        session = _bound_session(spark, str(tmp_path / mode))
        if mode == "all":
            jobs.run_all(session, SUMMARY_JOB, PARAMS)
            outcomes.append(_summary(session))
        elif mode == "steps":
            run_summary_steps(session, PARAMS)
            outcomes.append(_summary(session))
        else:
            jobs.run_script(session, SUMMARY_JOB, PARAMS)
            outcomes.append(_summary(session))
    direct = summary.customer_summary(
        session.table("customers").select("id", "name"), session.table("orders"))
    outcomes.append(sorted((r.customer_id, r.name, r.order_count) for r in direct.collect()))
    assert all(o == outcomes[0] for o in outcomes)
    assert outcomes[0] == [(1, "Alice", 4), (2, "Bob", 1)]


def test_script_names_a_statement_that_raises_its_own_error(spark, scratch):
    session = _bound_session(spark, scratch)
    steps = (jobs.Step("FINE", "SELECT 1 AS x", output="vw_fine"),
             jobs.Step("RAISES", "INSERT INTO {customers} (id, name) SELECT 5, raise_error('stop')", writes="customers"))
    with pytest.raises(jobs.ScriptError) as err:
        jobs.run_script(session, jobs.Job("raising", steps))
    assert (err.value.index, err.value.step) == (2, "RAISES")


def test_no_mode_publishes_views_unless_told(spark, scratch):
    session = _bound_session(spark, scratch)
    params = {**PARAMS, "with_view": False}
    results, summary = run_summary_steps(session, params)
    assert all(r.ok for r in results) and summary.count() == 2
    after = jobs.run_script(session, SUMMARY_JOB, params)
    assert after.columns == ["customer_id", "name", "order_count", "first_order"] and after.count() == 2
    names = [table.name for table in session.catalog.listTables()]
    assert not [name for name in names if "vw_" in name]
    with pytest.raises(jobs.ScriptError) as err:
        jobs.run_script(session, jobs.Job("broken", (
            jobs.Step("ONE", "SELECT id FROM {customers}", output="vw_one"),
            jobs.Step("TWO", "SELECT nothing FROM {vw_one}", output="vw_two"))))
    assert err.value.step == "TWO"
    assert not [table.name for table in session.catalog.listTables() if "vw_" in table.name]
