"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with their groups, one per ``key``, whose column ``size`` counts their rows.

    A group with more than one in ``SHARE`` of the rows is hot.  There are
    fewer than ``SHARE`` such groups whatever the table's size, so they are
    broadcast and their rows stay where they are; only the rest is shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * SHARE > total
    hot, rest = F.broadcast(groups.filter(is_hot)), groups.filter(~is_hot)
    cold_rows = rows.join(F.broadcast(groups.filter(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(cold_rows.join(rest, key))
