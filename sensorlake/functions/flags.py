"""Anomaly flag and hour label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.rules import ANOMALY_FLAGS, FLAG_NAMES, HOUR_LABEL_FORMAT, Flag


def flag_condition(flag: Flag) -> Column:
    c = F.col(flag.measure)
    return c < flag.threshold if flag.op == "<" else c > flag.threshold


def flag_value(flag: Flag) -> Column:
    """0/1 integer; a null measure gives 0."""
    return F.when(flag_condition(flag), F.lit(1)).otherwise(F.lit(0))


def flag_columns(prefix: str = "anomaly_") -> dict[str, Column]:
    return {f"{prefix}{f.name}": flag_value(f) for f in ANOMALY_FLAGS}


def flag_sum() -> Column:
    """Number of flags set on one reading (0 to 4 in practice)."""
    total = None
    for f in ANOMALY_FLAGS:
        total = flag_value(f) if total is None else total + flag_value(f)
    return total


def flag_kinds() -> Column:
    """Names of the set flags, sorted ascending."""
    names = [F.when(flag_condition(f), F.lit(f.name)) for f in ANOMALY_FLAGS]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def hour_label(ts: Column) -> Column:
    return F.date_format(ts, HOUR_LABEL_FORMAT)


__all__ = ["FLAG_NAMES", "flag_columns", "flag_condition", "flag_kinds", "flag_sum", "flag_value", "hour_label"]
