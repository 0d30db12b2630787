"""The customer-order summary as a multi-step SQL job.

Steps, in file order: drop the job's four views (dependants first), load
customers, load orders, join and enrich, summarise, then append one
customer row to the stored customers table. The job reads the session names
``customers`` and ``orders``; bind them to stored tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.dates import check_month, parse_date_sql
from custlake.plans.jobs import (
    Job,
    Step,
    StepResult,
    lineage_audit,
    publishes_views,
    run_all,
    run_script,
    run_step,
    run_steps,
)
from custlake.plans.views import ViewScope, bind_source, drop_views, session_views, sql_view
from custlake.operators.summary import CUSTOMER_SUMMARY_SQL, REPORT_MONTH
from custlake.sources import inputs
from custlake.sources.storage import checkpoint_root

JOB_VIEWS = ("vw_customer_summary", "vw_customer_orders", "vw_orders", "vw_customers")

_JOIN_AND_ENRICH = f"""
SELECT purchases.customer_id, buyers.name, purchases.order_id, purchases.order_date,
       {parse_date_sql('purchases.order_date')} AS order_date_cast,
       year({parse_date_sql('purchases.order_date')}) AS order_year
FROM {{vw_orders}} AS purchases
INNER JOIN {{vw_customers}} AS buyers ON buyers.id = purchases.customer_id
"""

_ORDERS_IN_MONTH = f"""
SELECT order_id, order_date, customer_id FROM {{orders}}
WHERE {parse_date_sql('order_date')} >= to_date(:yyyymm, 'yyyyMM')
  AND {parse_date_sql('order_date')} < add_months(to_date(:yyyymm, 'yyyyMM'), 1)
"""

SUMMARY_JOB = Job("customer_summary", (
    *(Step("DROP_TEMP_VIEWS", f"DROP VIEW IF EXISTS {view}") for view in JOB_VIEWS),
    Step("LOAD_CUSTOMERS", "SELECT id, name FROM {customers}",
         output="vw_customers", inputs=("customers",)),
    Step("LOAD_ORDERS", "SELECT order_id, order_date, customer_id FROM {orders}",
         output="vw_orders", inputs=("orders",)),
    Step("TRANSFORM_CUSTOMER_ORDERS", _JOIN_AND_ENRICH,
         output="vw_customer_orders", inputs=("vw_customers", "vw_orders")),
    Step("SUMMARIZE_CUSTOMERS",
         "SELECT customer_id, name, COUNT(order_id) AS order_count, "
         "MIN(order_date_cast) AS first_order FROM {vw_customer_orders} GROUP BY customer_id, name",
         output="vw_customer_summary", inputs=("vw_customer_orders",)),
    Step("INSERT_INTO", "INSERT INTO {customers} (id, name) VALUES (:insert_id, :insert_name)",
         writes="customers"),
))

MONTH_JOB = SUMMARY_JOB.without("INSERT_INTO").replacing(
    Step("LOAD_ORDERS", _ORDERS_IN_MONTH, output="vw_orders", inputs=("orders",)))

DATA_STEPS = ("LOAD_CUSTOMERS", "LOAD_ORDERS", "TRANSFORM_CUSTOMER_ORDERS", "SUMMARIZE_CUSTOMERS")


def bind_extracts(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> None:
    """Bind the job's sources: customers(id, name, city) and orders as stored."""
    bind_source(spark, "customers", customers)
    bind_source(spark, "orders", orders)


def summary_without_views(spark: SparkSession, job: Job = SUMMARY_JOB,
                          params: dict | None = None) -> DataFrame:
    """Run the data steps with view publishing off; return the summarize step's result."""
    results = run_all(spark, job.without("INSERT_INTO"), {**(params or {}), "with_view": False})
    failed = [r for r in results if not r.ok]
    if failed:
        raise RuntimeError(f"step {failed[0].step} failed: {failed[0].error}")
    return [r for r in results if r.step == "SUMMARIZE_CUSTOMERS"][-1].frame


def run_summary_steps(spark: SparkSession, params: dict,
                      names: tuple[str, ...] = (*DATA_STEPS, "INSERT_INTO"),
                      preview_rows: int = 20) -> tuple[list, DataFrame]:
    """Step mode: run the named steps in order, caching loaded customers.

    After the summarize step the summary is written to the checkpoint
    folder (so it stays as computed before the append), up to
    ``preview_rows`` rows are shown, and later steps (the append) follow.
    The cache is released when the run ends. Views are published only if the
    parameter ``with_view`` is true. Returns the step results and the summary as
    computed before the append.
    """

    for name in names:
        SUMMARY_JOB.find(name)  # an unknown name fails before anything runs
    checkpoint_root(spark)
    results: list = []
    frames: dict[str, DataFrame] = {}
    customers = summary = None
    with ViewScope(spark) as scope:
        try:
            for name in names:
                results.extend(run_steps(spark, SUMMARY_JOB, [name], params, frames))
                if name.strip().upper() == "LOAD_CUSTOMERS" and results[-1].ok:
                    if publishes_views(params):
                        scope.cache("vw_customers")
                    else:
                        customers = results[-1].frame.persist()
                if name.strip().upper() == "SUMMARIZE_CUSTOMERS" and results[-1].ok:
                    summary = results[-1].frame.checkpoint()
                    summary.show(preview_rows)
        finally:
            if customers is not None:
                customers.unpersist()
    return results, summary


def summary_job_modes(spark: SparkSession) -> DataFrame:
    """Run the job in every mode, with and without views, and report what each run returns and leaves.

    Per mode and setting: the summary's rows, their orders, and the job's views
    that exist after the run. The append is left out, and published views are
    dropped again.
    """
    job = SUMMARY_JOB.without("INSERT_INTO")
    modes = {
        "run_all": lambda params: run_all(spark, job, params)[-1],
        "run_steps": lambda params: run_steps(spark, job, DATA_STEPS, params)[-1],
        "run_script": lambda params: run_script(spark, job, params),
    }
    report = None
    for mode, run in modes.items():
        for with_view in (True, False):
            drop_views(spark, list(JOB_VIEWS))
            result = run({"with_view": with_view})
            if isinstance(result, StepResult):
                if not result.ok:
                    raise RuntimeError(f"step {result.step} failed: {result.error}")
                result = result.frame
            views = sorted(view for view in JOB_VIEWS if spark.catalog.tableExists(view))
            row = result.agg(F.count(F.lit(1)).alias("summary_rows"), F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_rows")) \
                .select(F.lit(mode).alias("mode"), F.lit(with_view).alias("with_view"), "*",
                        F.array(*map(F.lit, views)).cast("array<string>").alias("views"))
            report = row if report is None else report.unionAll(row)
    drop_views(spark, list(JOB_VIEWS))
    return report


# Runners over a folder of raw extracts -------------------------------------------------
# Each runs in its own session (same cluster, separate session views), so the
# job's view names never collide with the caller's.


def _job_session(spark: SparkSession, tables_dir: str) -> SparkSession:
    session = spark.newSession()
    bind_extracts(session, inputs.customers(session, tables_dir), inputs.orders(session, tables_dir))
    return session


def customer_summary_for_month_from_tables(spark: SparkSession, tables_dir: str,
                                           yyyymm: str = REPORT_MONTH) -> DataFrame:
    session = _job_session(spark, tables_dir)
    return summary_without_views(session, MONTH_JOB, {"yyyymm": check_month(yyyymm)})


def job_view_toggle_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = _job_session(spark, tables_dir)
    summary = summary_without_views(session)
    leftover = [v for v in JOB_VIEWS if session.catalog.tableExists(v)]
    if leftover:
        raise RuntimeError(f"views published with view publishing off: {leftover}")
    return summary


def summary_job_modes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_job_modes(_job_session(spark, tables_dir))


def job_lineage_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = _job_session(spark, tables_dir)
    results = run_all(session, SUMMARY_JOB.without("INSERT_INTO"), {"with_view": True})
    return lineage_audit(session, results)


def drop_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = _job_session(spark, tables_dir)
    run_step(session, SUMMARY_JOB.find("LOAD_CUSTOMERS")[0])
    sql_view(session, "vw_customer_orders",
             "SELECT c.id AS customer_id, c.name FROM vw_customers c")
    sql_view(session, "keep_me", "SELECT id FROM customers")
    drop_views(session, list(JOB_VIEWS))
    return session_views(session)


def sql_view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = spark.newSession()
    bind_source(session, "crm_customers", inputs.customers(session, tables_dir))
    sql_view(session, "vw_a", "SELECT * FROM crm_customers WHERE balance < 0")
    sql_view(session, "vw_b", "SELECT name, COUNT(*) AS rows FROM vw_a GROUP BY name")
    sql_view(session, "vw_a", "SELECT * FROM crm_customers WHERE balance >= 0")
    return session.table("vw_b")


def scoped_views_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = spark.newSession()
    bind_source(session, "crm_customers", inputs.customers(session, tables_dir))

    def negative_balances() -> str:
        return "SELECT id, name, balance FROM crm_customers WHERE balance < 0"

    with ViewScope(session) as scope:
        result = scope.register_temp_view(negative_balances, "vw_negative")
    return result


def transform_view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = spark.newSession()
    clicks = inputs.clicks(session, tables_dir)
    with ViewScope(session) as scope:
        @scope.view("vw_campaign_clicks")
        def campaign_clicks() -> DataFrame:
            return clicks.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("rows"))

        campaign_clicks()
        return session.table("vw_campaign_clicks")


def bind_source_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = spark.newSession()
    bind_source(session, "customers", inputs.customers(session, tables_dir))
    bind_source(session, "orders", inputs.orders(session, tables_dir))
    bind_source(session, "clicks", inputs.clicks(session, tables_dir))
    return session.sql("SELECT * FROM clicks")


# The same results stated in DuckDB SQL, for the tests ---------------------------------

SQL_VIEW_SQL = """
SELECT name, COUNT(*) AS rows FROM crm_customers WHERE balance >= 0 GROUP BY name
"""

SCOPED_VIEWS_SQL = "SELECT id, name, balance FROM crm_customers WHERE balance < 0"

TRANSFORM_VIEW_SQL = "SELECT campaign_id, COUNT(*) AS rows FROM ad_clicks GROUP BY campaign_id"

BIND_SOURCE_SQL = "SELECT * FROM ad_clicks"

DROP_VIEWS_SQL = """
SELECT * FROM (VALUES ('customers'), ('keep_me'), ('orders')) AS t(view_name)
"""

JOB_LINEAGE_AUDIT_SQL = """
WITH co AS (SELECT c.id AS customer_id, c.name FROM crm_customers c
            JOIN shop_orders o ON c.id = o.customer_id),
n AS (SELECT (SELECT COUNT(*) FROM crm_customers) AS customers,
             (SELECT COUNT(*) FROM shop_orders) AS orders,
             (SELECT COUNT(*) FROM co) AS joined,
             (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, name FROM co)) AS summary)
SELECT * FROM (
  SELECT 'LOAD_CUSTOMERS' AS step, 'vw_customers' AS output, 'customers' AS input,
         customers AS input_rows, customers AS output_rows FROM n
  UNION ALL SELECT 'LOAD_ORDERS', 'vw_orders', 'orders', orders, orders FROM n
  UNION ALL SELECT 'TRANSFORM_CUSTOMER_ORDERS', 'vw_customer_orders', 'vw_customers',
         customers, joined FROM n
  UNION ALL SELECT 'TRANSFORM_CUSTOMER_ORDERS', 'vw_customer_orders', 'vw_orders',
         orders, joined FROM n
  UNION ALL SELECT 'SUMMARIZE_CUSTOMERS', 'vw_customer_summary', 'vw_customer_orders',
         joined, summary FROM n)
"""

SUMMARY_JOB_MODES_SQL = f"""
SELECT mode, with_view, summary_rows, order_rows,
       CASE WHEN with_view THEN ['vw_customer_orders', 'vw_customer_summary', 'vw_customers', 'vw_orders'] ELSE [] END AS views
FROM (SELECT unnest(['run_all', 'run_steps', 'run_script']) AS mode), (SELECT unnest([true, false]) AS with_view),
     (SELECT count(*) AS summary_rows, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_rows FROM ({CUSTOMER_SUMMARY_SQL}))
"""
