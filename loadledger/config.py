"""Validated, immutable analysis configuration."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from datetime import date, datetime, time, timedelta, timezone

SECONDS_PER_DAY = 86_400

# A fixed default keeps results independent of the current time; scheduled runs use Lookback.until_today.
DEFAULT_END = datetime(2024, 3, 15, tzinfo=timezone.utc)

_MIN_EPOCH_SECOND = int(datetime(1, 1, 1, tzinfo=timezone.utc).timestamp())


def _require_non_negative(field_name: str, value: float) -> None:
    if not 0 <= value < math.inf:
        raise ValueError(
            f"{field_name} must be a finite number of at least 0, got {value!r}"
        )


@dataclass(frozen=True)
class ScalingPolicy:
    """Target utilization (percent) and minimum capacity (units per second) for reads and writes."""

    read_utilization: float = 70
    write_utilization: float = 70
    read_min: float = 1
    write_min: float = 1

    def __post_init__(self) -> None:
        for field_name in ("read_utilization", "write_utilization"):
            value = getattr(self, field_name)
            if not 0 < value <= 100:
                raise ValueError(f"{field_name} must be in (0, 100], got {value!r}")
        _require_non_negative("read_min", self.read_min)
        _require_non_negative("write_min", self.write_min)


@dataclass(frozen=True)
class RateCard:
    """Prices per provisioned unit-hour and per million consumed units."""

    # Standard list prices of the database service.
    read_unit_hour: float = 0.00013
    write_unit_hour: float = 0.00065
    read_per_million: float = 0.25
    write_per_million: float = 1.25

    def __post_init__(self) -> None:
        for field in fields(self):
            _require_non_negative(field.name, getattr(self, field.name))


@dataclass(frozen=True)
class Lookback:
    """A window of ``days`` days before ``end``, start inclusive and end exclusive. A naive ``end`` is treated as UTC."""

    days: int = 14
    end: datetime = DEFAULT_END

    def __post_init__(self) -> None:
        if not isinstance(self.days, int) or self.days < 1:
            raise ValueError(
                f"the look-back must be a whole number of days, at least 1, got {self.days!r}"
            )
        aware_end = (
            self.end if self.end.tzinfo else self.end.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(
            self, "end", aware_end.astimezone(timezone.utc).replace(microsecond=0)
        )

    @classmethod
    def until(cls, end_date: date, days: int = 14) -> Lookback:
        """Return a lookback window ending at 00:00 UTC on ``end_date``."""
        return cls(days, datetime.combine(end_date, time(), timezone.utc))

    @classmethod
    def until_today(cls, days: int = 14) -> Lookback:
        """Return a lookback window ending at the most recent UTC midnight."""
        return cls.until(datetime.now(timezone.utc).date(), days)

    @property
    def end_second(self) -> int:
        return int(self.end.timestamp())

    @property
    def start_second(self) -> int:
        return max(self.end_second - self.days * SECONDS_PER_DAY, _MIN_EPOCH_SECOND)

    @property
    def whole_hours(self) -> tuple[int, int]:
        """Start and end epoch seconds, which must be hour-aligned for jobs that filter or gap-fill bucketed usage."""
        if self.end.minute or self.end.second:
            raise ValueError(
                f"this job needs a look-back that ends on a whole hour, got {self.end}"
            )
        return self.start_second, self.end_second

    @property
    def first_date(self) -> date:
        return (self.end - timedelta(days=self.days)).date()

    @property
    def hours(self) -> int:
        return self.days * 24

    @property
    def minutes(self) -> int:
        return self.hours * 60


@dataclass(frozen=True)
class Analysis:
    """All settings that determine the billing recommendations.

    ``table_name`` restricts a run to one table and its indexes; empty or ``None`` selects all tables.
    ``retune_threshold`` is the fraction of the current provisioned cost that re-tuning must save to be
    recommended. ``namespace`` and ``service`` identify the database in metric catalogs and scaling targets.
    """

    table_name: str | None = None
    policy: ScalingPolicy = ScalingPolicy()
    lookback: Lookback = Lookback()
    rates: RateCard = RateCard()
    retune_threshold: float = 0.15
    namespace: str = "Cloud/KeyValueDB"
    service: str = "kvdb"

    def __post_init__(self) -> None:
        _require_non_negative("retune_threshold", self.retune_threshold)


DEFAULTS = Analysis()
