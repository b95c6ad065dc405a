"""Billing modes and recommendation rules.

The rules read three period totals from the row: ``est_provisioned_cost`` (re-tuned autoscaling),
``current_provisioned_cost`` (actual provisioned capacity) and ``ondemand_cost`` (pay-per-request).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog value for pay-per-request billing, followed by the labels used in reports.
PAY_PER_REQUEST = "PAY_PER_REQUEST"
ONDEMAND_MODE = "Ondemand"
PROVISIONED_MODE = "Provisioned"
RETUNE_MODE = "Provisioned_Modify"
OPTIMIZED = "Optimized"
NOT_OPTIMIZED = "Not Optimized"

COSTS = ("est_provisioned_cost", "current_provisioned_cost", "ondemand_cost")

_IS_RECOMMENDED_MODE = "current_mode = recommended_mode"
_CURRENT_COST = (
    f"if(current_mode = {PROVISIONED_MODE!r}, current_provisioned_cost, ondemand_cost)"
)
_RECOMMENDED_COST = f"""CASE
    WHEN recommended_mode = {ONDEMAND_MODE!r} THEN ondemand_cost
    WHEN {_IS_RECOMMENDED_MODE} THEN current_provisioned_cost
    ELSE est_provisioned_cost END"""


def throughput_mode() -> Column:
    """Return a table description's billing mode. Tables that predate pay-per-request omit it and are provisioned."""
    is_ondemand = f"billing_mode_summary.billing_mode = {PAY_PER_REQUEST!r}"
    return F.expr(
        f"if({is_ondemand}, {ONDEMAND_MODE!r}, {PROVISIONED_MODE!r}) AS throughput_mode"
    )


def mode_or_ondemand(*modes: Column | str) -> Column:
    """Return the first non-null mode, defaulting to on-demand for resources missing from every catalog."""
    return F.coalesce(*modes, F.lit(ONDEMAND_MODE))


def recommended_mode(retune_threshold: float) -> Column:
    """Return the recommended billing mode.

    Recommend re-tuning if it is cheapest and saves more than ``retune_threshold``. Otherwise recommend
    provisioned if the current or estimated provisioned cost is below the on-demand cost, and on-demand if not.
    """
    retune_savings = F.expr(
        "try_divide(current_provisioned_cost - est_provisioned_cost, current_provisioned_cost)"
    )
    estimate_is_cheaper = F.expr("est_provisioned_cost < ondemand_cost")
    current_is_cheaper = F.expr(
        "current_provisioned_cost <> 0 AND current_provisioned_cost < ondemand_cost"
    )
    return (
        F.when(estimate_is_cheaper & (retune_savings > retune_threshold), RETUNE_MODE)
        .when(estimate_is_cheaper | current_is_cheaper, PROVISIONED_MODE)
        .otherwise(ONDEMAND_MODE)
    )


def optimization_status() -> Column:
    return F.expr(f"if({_IS_RECOMMENDED_MODE}, {OPTIMIZED!r}, {NOT_OPTIMIZED!r})")


def current_cost() -> Column:
    """Return the period's cost under ``current_mode``."""
    return F.expr(_CURRENT_COST)


def recommended_cost() -> Column:
    """Return the period's estimated cost under ``recommended_mode``."""
    return F.expr(_RECOMMENDED_COST)


def savings_fraction() -> Column:
    """Return the fraction of the current cost saved by the recommendation, which may be negative.

    Null when the mode is unchanged, the current cost is zero, or the recommendation is to
    re-tune a resource that has already switched to on-demand.
    """
    is_stale_retune = (
        f"current_mode = {ONDEMAND_MODE!r} AND recommended_mode = {RETUNE_MODE!r}"
    )
    savings = f"try_divide({_CURRENT_COST} - {_RECOMMENDED_COST}, {_CURRENT_COST})"
    return F.expr(f"if({_IS_RECOMMENDED_MODE} OR {is_stale_retune}, NULL, {savings})")
