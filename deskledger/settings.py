"""Configurable thresholds and policies, with their defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from datetime import date

from deskledger.period import Period

PARAMETRIC = "parametric"
EMPIRICAL = "empirical"
ESTIMATORS = (PARAMETRIC, EMPIRICAL)


@dataclass(frozen=True)
class LabelRules:
    """Thresholds used to label employee days.

    Attributes:
        short_visit_hours: visits shorter than this are labelled O3.
        window_days: lookback window of the recurring no-show rule, in expected office days.
        min_no_shows: minimum no-shows in that window for O2.
        baseline_multiple: multiple of the team's no-show rate that the window must reach for O2.
        shift_min_attended_days: minimum attended days needed to infer a shifted week.
        shift_min_off_pattern_share: minimum fraction of those days outside the team's schedule.
        habit_min_occurrences: minimum occurrences of a weekday for it to count as a habit.
        habit_min_attend_share: minimum attendance rate on those days.
    """

    short_visit_hours: float = 2.5
    window_days: int = 10
    min_no_shows: int = 3
    baseline_multiple: float = 1.8
    shift_min_attended_days: int = 3
    shift_min_off_pattern_share: float = 0.6
    habit_min_occurrences: int = 2
    habit_min_attend_share: float = 0.5

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError(f"window_days must be at least 1, not {self.window_days}")


@dataclass(frozen=True)
class SizingPolicy:
    """Desk sizing parameters that set the acceptable risk of running out of capacity.

    Attributes:
        percentile: percentile of busiest-weekday demand to size for.
        buffer: headroom on top of that demand.
        estimator: ``parametric`` (mean plus z standard deviations) or ``empirical`` (quantile).
        min_weeks: minimum weeks of data needed before a unit's allocation can be reduced.
    """

    percentile: float = 0.90
    buffer: float = 0.10
    estimator: str = PARAMETRIC
    min_weeks: int = 2

    def __post_init__(self) -> None:
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"unknown estimator {self.estimator!r}; choose from {ESTIMATORS}"
            )
        if not 0 < self.percentile < 1:
            raise ValueError(
                f"percentile must lie between 0 and 1, not {self.percentile}"
            )
        if self.buffer < 0:
            raise ValueError(f"buffer must not be negative, not {self.buffer}")


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        period: date range to label; defaults to the date range of the taps.
        report_date: date that role reports are published under; defaults to the period's end.
        recovery_tolerance: relative error against the desk audits above which a run warns.
        strict_load: abort before overwriting the raw tables if a source fails validation.
        enforce_checks: abort the run when a blocking check fails, rather than only recording it.
    """

    rules: LabelRules = field(default_factory=LabelRules)
    sizing: SizingPolicy = field(default_factory=SizingPolicy)
    period: Period | None = None
    report_date: date | None = None
    recovery_tolerance: float = 0.10
    strict_load: bool = False
    enforce_checks: bool = False

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse top-level keys and optional ``[rules]``, ``[sizing]`` and ``[period]`` tables."""
        config = tomllib.loads(text)
        for key, section in (
            ("rules", LabelRules),
            ("sizing", SizingPolicy),
            ("period", Period),
        ):
            if key in config:
                config[key] = section(**config[key])
        return cls(**config)
