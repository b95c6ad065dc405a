"""Capacity and cost analytics for fleets of hosted database tables, on Spark."""

import sys

from pyspark import cloudpickle

from loadledger.config import Analysis, Lookback, RateCard, ScalingPolicy

__all__ = ["Analysis", "Lookback", "RateCard", "ScalingPolicy"]

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
