"""Display text for the dashboard tables, as native column expressions.

``format_number`` rounds half to even on the exact binary value, like Python's
``format``; Spark's ``round`` and ``format_string`` round half up, so they are
not used for display text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from volspark.functions.parsing import is_finite

# Risk bands of the dashboard: upper bounds (exclusive), label and icon.
CALM_LEVEL = 0.02
ALERT_LEVEL = 0.05
CALM_LABEL, CALM_ICON = "Calm seas", "\U0001F7E2"     # green circle
WATCH_LABEL, WATCH_ICON = "Keep watch", "\U0001F7E1"  # yellow circle
ALERT_LABEL, ALERT_ICON = "High alert", "\U0001F534"  # red circle
# Compact currency suffixes, one per factor of 1000, and the text for a missing value.
CURRENCY_SUFFIXES = ["", "K", "M", "B", "T"]
OVERFLOW_SUFFIX = "P"
NO_VALUE = "–"  # en dash


def risk_label(v: Column) -> Column:
    """Band of a predicted volatility; NULL counts as high alert.  Fixed levels, not the user's threshold."""
    return (F.when(v < F.lit(CALM_LEVEL), F.lit(CALM_LABEL))
            .when(v < F.lit(ALERT_LEVEL), F.lit(WATCH_LABEL))
            .otherwise(F.lit(ALERT_LABEL)))


def risk_icon(v: Column) -> Column:
    return (F.when(v < F.lit(CALM_LEVEL), F.lit(CALM_ICON))
            .when(v < F.lit(ALERT_LEVEL), F.lit(WATCH_ICON))
            .otherwise(F.lit(ALERT_ICON)))


def fixed_decimals(v: Column, digits: int) -> Column:
    """``v`` with ``digits`` decimals, half to even on the binary value; 'nan' for NULL or NaN."""
    return F.when(v.isNull() | F.isnan(v), F.lit("nan")).otherwise(
        F.regexp_replace(F.format_number(v, digits), ",", ""))


def compact_currency(v: Column) -> Column:
    """'$' + one decimal with thousands separators + K/M/B/T/P; an en dash if missing, non-finite or <= 0.

    The value is divided by 1000 step by step (as repeated division, not by a
    power of ten) while it is at least 1000, choosing the suffix before rounding.
    """
    steps = [v]
    for _ in range(len(CURRENCY_SUFFIXES)):
        steps.append(steps[-1] / F.lit(1000.0))
    text = F.concat(F.lit("$"), F.format_number(steps[-1], 1), F.lit(OVERFLOW_SUFFIX))
    for i in reversed(range(len(CURRENCY_SUFFIXES))):
        text = F.when(F.abs(steps[i]) < F.lit(1000.0),
                      F.concat(F.lit("$"), F.format_number(steps[i], 1), F.lit(CURRENCY_SUFFIXES[i]))
                      ).otherwise(text)
    return F.when(is_finite(v) & (v > F.lit(0.0)), text).otherwise(F.lit(NO_VALUE))
