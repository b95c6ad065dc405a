"""Binding of shared options to job parameters. Unsupported options raise an error instead of being ignored."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from loadledger.config import Analysis, Lookback, RateCard, ScalingPolicy

Job = Callable[..., DataFrame]
Options = Mapping[str, Any]

# Job parameters that take a config dataclass, whose fields are exposed as individual options.
_SECTIONS = {
    "analysis": Analysis,
    "policy": ScalingPolicy,
    "lookback": Lookback,
    "rates": RateCard,
}
# These filter the input rows, so every job must support them. Other options only affect jobs that accept them.
_SCOPE_OPTIONS = {"table_name", "days", "end"}


def _options_in(parameter: str) -> set[str]:
    if parameter not in _SECTIONS:
        return {parameter}
    return set().union(
        *(_options_in(field.name) for field in fields(_SECTIONS[parameter]))
    )


def _apply_options(
    parameter: str, default: Any, options: Options, fallbacks: Options
) -> Any:
    """Override a parameter's ``default`` with matching options. Fallbacks alone never replace a None default."""
    if default is None and not _options_in(parameter) & options.keys():
        return None
    if parameter not in _SECTIONS:
        return options.get(parameter, fallbacks.get(parameter, default))
    section = default or _SECTIONS[parameter]()
    overrides = {
        name: _apply_options(name, value, options, fallbacks)
        for name, value in vars(section).items()
    }
    return replace(section, **overrides)


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def options_of(job: Job) -> set[str]:
    """Return the names of the options that ``job`` supports."""
    return set().union(*map(_options_in, _get_parameter_defaults(job)))


def bind_options(
    jobs: Sequence[Job], options: Options, default_end: datetime | None = None
) -> list[dict[str, Any]]:
    """Build each job's keyword arguments from ``options``, using the job's defaults for anything unspecified.

    Option names match the jobs' scalar parameters and the fields of ``Analysis`` and its nested configs, such as
    ``table_name``, ``days``, ``end`` and ``read_utilization``. ``default_end`` sets the default end time for
    jobs that have a lookback window. Raises ``ValueError`` if a job doesn't support a given table or time filter,
    if no job accepts an option, or if a value is out of range.
    """
    for job in jobs:
        if unsupported := (options.keys() & _SCOPE_OPTIONS) - options_of(job):
            raise ValueError(
                f"{job.__name__} cannot honour {', '.join(sorted(unsupported))}"
            )
    if unused := options.keys() - set().union(*map(options_of, jobs)):
        raise ValueError(f"none of these jobs takes {', '.join(sorted(unused))}")
    fallbacks = {"end": default_end} if default_end else {}
    return [
        {
            name: _apply_options(name, default, options, fallbacks)
            for name, default in _get_parameter_defaults(job).items()
        }
        for job in jobs
    ]
