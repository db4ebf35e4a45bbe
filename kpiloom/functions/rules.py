"""Row-level business rules: yes flags, threshold grading, trend direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.formats import round2
from kpiloom.model import LOWER_IS_BETTER

GOOD, WARNING, CRITICAL = "Good", "Warning", "Critical"
NOT_CONFIGURED = "Not Configured"
INVALID_RULE = "Invalid Rule"
DESCRIPTIVE = "Descriptive"


# White space removed by ``strip``: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\v"


def strip(text: Column) -> Column:
    """``text`` without leading and trailing white space (not only spaces)."""
    return F.btrim(text, F.lit(WHITESPACE))


def yes_flag(text: Column) -> Column:
    """1 when the text, trimmed and with case ignored, is 'yes'; else 0 (NULL gives 0)."""
    return F.when(F.lower(strip(text)) == "yes", F.lit(1)).otherwise(F.lit(0))


def normalized_label(text: Column) -> Column:
    """Trimmed, upper-cased label (severity spellings 'High', 'HIGH ', 'high' are one)."""
    return F.upper(strip(text))


def lower_is_better_grade(value: Column, good: Column, warning: Column) -> Column:
    """'Good' up to ``good``, 'Warning' up to ``warning``, else 'Critical'; NULL stays NULL."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value <= good, F.lit(GOOD))
        .when(value <= warning, F.lit(WARNING))
        .otherwise(F.lit(CRITICAL))
    )


def threshold_status(value: Column, direction: Column, good: Column, warning: Column) -> Column:
    """Grade a value against its rule; no rule gives 'Not Configured'."""
    return (
        F.when(good.isNull(), F.lit(NOT_CONFIGURED))
        .when(value.isNull(), F.lit(None).cast("string"))
        .when(direction == F.lit(LOWER_IS_BETTER), lower_is_better_grade(value, good, warning))
        .otherwise(F.lit(INVALID_RULE))
    )


def report_status(value: Column, direction: Column, good: Column, warning: Column) -> Column:
    """Status printed on reports: the grade for KPIs with a rule, 'Descriptive' otherwise."""
    graded = threshold_status(value, direction, good, warning)
    return F.when(good.isNull(), F.lit(DESCRIPTIVE)).otherwise(graded)


def change_pct(current: Column, previous: Column) -> Column:
    """Unrounded percent change; NULL when previous is 0 or either side is NULL."""
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def trend_direction(change: Column) -> Column:
    """'Stable' below 1 percent either way (exactly 1 is a move), else the sign's name."""
    return (
        F.when(change.isNull(), F.lit(None).cast("string"))
        .when(F.abs(change) < 1, F.lit("Stable"))
        .when(change > 0, F.lit("Increase"))
        .otherwise(F.lit("Decrease"))
    )


def comparison_columns(current: Column, previous: Column) -> list[Column]:
    """``current, previous, change_pct, direction`` of a current/previous pair."""
    change = change_pct(current, previous)
    return [
        current.cast("double").alias("current"),
        previous.cast("double").alias("previous"),
        round2(change).alias("change_pct"),
        trend_direction(change).alias("direction"),
    ]
