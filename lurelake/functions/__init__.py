"""Column-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.constants import SEVERITY_RANK


def severity_rank(sev: Column) -> Column:
    """1 for LOW up to 4 for CRITICAL; 0 for anything else."""
    expr = F.lit(0)
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(sev == name, F.lit(rank)).otherwise(expr)
    return expr


def severity_of_rank(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, r in SEVERITY_RANK.items():
        expr = F.when(rank == r, F.lit(name)).otherwise(expr)
    return expr


def contains_any(text: Column, needles) -> Column:
    """True when ``text`` holds any of the literal substrings."""
    expr = F.lit(False)
    for n in needles:
        expr = expr | text.contains(n)
    return expr


def non_empty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from text or a datetime."""
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(str(value).replace("T", " ").replace("Z", "")))


def event_order(*cols: str) -> list[Column]:
    """Sort columns for the canonical event order (ts, event_id)."""
    return [F.col(c) for c in (cols or ("ts", "event_id"))]


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (the figure its broadcast rule uses); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_bytes: int = 256 << 20) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is within ``max_bytes``.

    Dimension tables are small by nature, but a user may hand in a large one;
    beyond the bound the hint is left off and the planner (and adaptive
    execution, on the actual size) picks the join.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
