"""Joins of many rows to one row per key that stay balanced when one key is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SALTS = 8


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread: Sequence[str], how: str = "left",
                salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one narrow row per ``key``.

    Each lookup row is repeated for every salt, and ``rows`` are dealt out by key
    and salt (a hash of the ``spread`` columns). A key that holds most of the
    rows then fills several tasks instead of one.
    """
    salted = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    return dealt.join(salted, [key, "_salt"], how).drop("_salt")
