"""Session views: binding sources, SQL views, scoped registration and caching.

SQL views (``CREATE OR REPLACE TEMP VIEW ... AS``) bind late: a view that
reads another view sees later replacements of it, which is how one job step
hands its result to the next. Views registered from a DataFrame bind early.
A :class:`ViewScope` tracks what it registered and cached and removes all of
it when it closes, also after an error.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_view(spark: SparkSession, name: str, sql: str,
             args: Mapping[str, object] | None = None) -> DataFrame:
    """Define or replace the lazy SQL view ``name``; return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {sql}", args=dict(args or {}))
    return spark.table(name)


def bind_source(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Expose ``df`` to SQL under ``name``; binding again replaces the old binding."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def drop_views(spark: SparkSession, names: list[str] | tuple[str, ...]) -> list[str]:
    """Drop views in the given order (dependants first); missing views are fine.

    Returns the names that existed and were dropped.
    """
    dropped = []
    for name in names:
        if spark.catalog.dropTempView(name):
            dropped.append(name)
    return dropped


def session_view_names(spark: SparkSession) -> list[str]:
    """Names of the session's temporary views, lower case, sorted."""
    return sorted(t.name.lower() for t in spark.catalog.listTables() if t.isTemporary)


def session_views(spark: SparkSession) -> DataFrame:
    """The session's temporary view names as a one-column DataFrame."""
    names = [(n,) for n in session_view_names(spark)]
    return spark.createDataFrame(names, "view_name string")


def cache_view(spark: SparkSession, name: str) -> None:
    """Cache a view lazily; rows are stored on first use.

    The cache is tied to the view's plan, so an append made through the
    session name of the table it reads (``INSERT INTO``) invalidates and
    refreshes it; stale rows are never served.
    """
    spark.catalog.cacheTable(name)


class ViewScope:
    """Views and caches registered for one job, all removed on close.

    >>> with ViewScope(spark) as scope:
    ...     scope.register_temp_view(lambda: "SELECT 1 AS x", "vw_one")
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._views: list[tuple[str, str | None]] = []
        self._cached: list[str] = []

    def __enter__(self) -> "ViewScope":
        return self

    def __exit__(self, *exc) -> None:
        self.close()

    def register_temp_view(self, sql_func: Callable[[], str], view_name: str,
                           args: Mapping[str, object] | None = None) -> DataFrame:
        """Register the SQL returned by ``sql_func`` as a lazy view and track it."""
        df = sql_view(self.spark, view_name, sql_func(), args)
        self._track(view_name, getattr(sql_func, "__name__", None))
        return df

    def register(self, df: DataFrame, view_name: str, maker: str | None = None) -> DataFrame:
        """Register a DataFrame as a view and track it."""
        bound = bind_source(self.spark, view_name, df)
        self._track(view_name, maker)
        return bound

    def view(self, view_name: str):
        """Decorator: each call registers the returned DataFrame as ``view_name``.

        The pair (view name, function name) is recorded. A return value
        that is not a DataFrame raises ``ValueError`` and registers nothing.
        """
        def wrap(fn):
            @functools.wraps(fn)
            def inner(*args, **kwargs):
                result = fn(*args, **kwargs)
                if not isinstance(result, DataFrame):
                    raise ValueError(
                        f"{fn.__name__} must return a DataFrame to register {view_name}, "
                        f"got {type(result).__name__}")
                return self.register(result, view_name, fn.__name__)
            return inner
        return wrap

    def cache(self, view_name: str) -> None:
        cache_view(self.spark, view_name)
        self._cached.append(view_name)

    def registered_views(self) -> list[tuple[str, str | None]]:
        """``(view, function name)`` pairs recorded so far in this scope."""
        return list(self._views)

    def _track(self, view_name: str, maker: str | None) -> None:
        self._views = [(v, m) for v, m in self._views if v != view_name]
        self._views.append((view_name, maker))

    def close(self) -> None:
        """Release caches, drop tracked views that still exist, empty the registry."""
        for name in self._cached:
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.uncacheTable(name)
        for name, _ in reversed(self._views):
            self.spark.catalog.dropTempView(name)
        self._cached.clear()
        self._views.clear()

