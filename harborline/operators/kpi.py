"""KPI building blocks: exact decimal aggregates and a long KPI table.

Money is summed as exact decimals and rounded half up only at the end, so totals
and means do not drift with floating-point order.  Each source table is scanned by
one aggregate that computes all of its KPIs together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import pct_half_up, round_avg_half_up, round_sum_half_up

MONEY = "decimal(38,6)"


def exact(c: Column | str) -> Column:
    """A double read as an exact decimal (six places)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY)


def kpi_count_distinct(c: str) -> Column:
    return F.count_distinct(F.col(c))


def kpi_sum(e: Column) -> Column:
    """Exact decimal sum (round it with ``rounded_sum``)."""
    return F.sum(exact(e))


def kpi_avg_parts(e: Column, where: Column | None = None) -> tuple[Column, Column]:
    """Exact sum and count of the non-NULL values, optionally filtered."""
    v = exact(e) if where is None else F.when(where, exact(e))
    return F.sum(v), F.count(v)


def rounded_sum(total: Column, places: int = 2) -> Column:
    return round_sum_half_up(total, places)


def rounded_avg(total: Column, count: Column, places: int = 2) -> Column:
    return round_avg_half_up(total, count, places)


def kpi_rate(flag_count: Column, rows: Column, places: int = 2) -> Column:
    """Percentage of rows, rounded half up; NULL when there are no rows."""
    return pct_half_up(flag_count, rows, places)


@dataclass(frozen=True)
class Kpi:
    """One KPI row: its figures are columns of the source's one-row aggregate."""

    domain: str
    title: str
    result: Column
    details: Sequence[tuple[str, Column]]
    description: str


def kpi_rows(one_row: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Turn a one-row aggregate into one row per KPI with a JSON detail payload."""
    entries = []
    for k in kpis:
        payload = F.to_json(F.struct(*[c.alias(name) for name, c in k.details],
                                     F.lit(k.description).alias("description")))
        entries.append(F.struct(F.lit(k.domain).alias("domain_name"), F.lit(k.title).alias("summary_title"),
                                payload.alias("kpi_data_json"), k.result.cast("double").alias("kpi_result")))
    return one_row.select(F.inline(F.array(*entries)))
