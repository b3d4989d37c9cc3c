"""Newest (or first) row per natural key.

Raw tables are append-only, so natural keys repeat across pulls. Picking one
row per key is a hash aggregate with ``max_by``/``min_by`` over a struct of the
row: partial aggregation runs before the shuffle, so a key holding a large
share of the rows (all id-less guests share one key) is combined map-side
instead of landing whole in one task, as a window sort would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    newest: bool = True,
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest (``newest``) or smallest ``order`` tuple.

    ``keys`` may be expressions; their output names are ``key_names`` (default
    ``_k0``, ``_k1``...). ``columns`` are the row's columns to return.
    """
    columns = list(columns or df.columns)
    key_names = list(key_names or [f"_k{i}" for i in range(len(keys))])
    key_cols = [(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(keys, key_names)]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    pick = F.max_by if newest else F.min_by
    row = F.struct(*[F.col(c) for c in columns])
    by = F.struct(*order_cols)
    out = df.select(*key_cols, row.alias("_row"), by.alias("_by")).groupBy(*key_names).agg(
        pick("_row", "_by").alias("_row")
    )
    keep = [n for n in key_names if n not in columns and not n.startswith("_k")]
    return out.select(*keep, *[F.col("_row")[c].alias(c) for c in columns])
