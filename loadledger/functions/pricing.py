"""Price and cost expressions for rows with a ``side`` column."""

from __future__ import annotations

from pyspark.sql import Column

from loadledger.config import RateCard
from loadledger.functions.metrics import select_by_side

MILLION = 1_000_000


def unit_hour_price(rates: RateCard) -> Column:
    return select_by_side(float(rates.read_unit_hour), float(rates.write_unit_hour))


def request_price(rates: RateCard) -> Column:
    """Return the on-demand price per consumed unit."""
    return select_by_side(
        rates.read_per_million / MILLION, rates.write_per_million / MILLION
    )


def provisioned_cost(unit_hours: Column, rates: RateCard) -> Column:
    return unit_hours * unit_hour_price(rates)


def ondemand_cost(units: Column, rates: RateCard) -> Column:
    return units * request_price(rates)


def total_ondemand_cost(
    read_units: Column, write_units: Column, rates: RateCard
) -> Column:
    """Return the on-demand cost of a row with both read and write units."""
    return (
        read_units * rates.read_per_million + write_units * rates.write_per_million
    ) / MILLION
