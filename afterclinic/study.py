"""The dates, codes and thresholds that define an evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(weeks=1)


def sunday_on_or_before(day: date) -> date:
    """Return the Sunday on or before `day`."""
    return day - timedelta(days=day.isoweekday() % 7)


def first_of_month(day: date, offset: int = 0) -> date:
    """Return the first day of the month that is `offset` months from `day`."""
    year, month = divmod(12 * day.year + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of_months(cls, first: date, last: date | None = None) -> Period:
        """Create a period of full calendar months from `first` through `last` (default: `first`)."""
        return cls(first_of_month(first), first_of_month(last or first, 1) - ONE_DAY)

    @property
    def weeks(self) -> list[date]:
        """The start date (Sunday) of every week that overlaps the period."""
        start = sunday_on_or_before(self.first)
        return [start + n * ONE_WEEK for n in range((self.last - start).days // 7 + 1)]

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the period."""
        month_diff = (
            12 * (self.last.year - self.first.year) + self.last.month - self.first.month
        )
        return [first_of_month(self.first, n) for n in range(month_diff + 1)]

    @property
    def whole_months(self) -> Period:
        """The period trimmed to full calendar months."""
        return Period(
            first_of_month(self.first - ONE_DAY, 1),
            first_of_month(self.last + ONE_DAY) - ONE_DAY,
        )


@dataclass(frozen=True)
class Study:
    """Settings shared by all reports and analyses.

    Attributes:
        as_of: Report run date. Reports cover the previous calendar month.
        pilot_start: First date on which use of the documentation tool is counted.
        observed_from: Start date (a Sunday) of the trend and pilot analyses.
        observed_through: End date of those analyses. Defaults to the last Saturday before `as_of`.
        encounter_types: Encounter types that are eligible for the tool.
        closure_definition: ID of the metric that holds the time to close an encounter.
        closure_level: Summary level of the series that are keyed by department and user.
        clinic_month_minutes: Minimum offered minutes for a month to count as a clinic month.
    """

    as_of: date = date(2024, 7, 15)
    pilot_start: date = date(2024, 3, 5)
    observed_from: date = date(2023, 12, 24)
    observed_through: date | None = None
    encounter_types: tuple[int, ...] = (101, 2561, 2562)
    closure_definition: int = 50019
    closure_level: str = "3^5"
    clinic_month_minutes: int = 16 * 60

    @property
    def observed(self) -> Period:
        """The whole weeks, Sunday to Saturday, that trend and pilot analyses cover."""
        return Period(
            self.observed_from,
            self.observed_through or sunday_on_or_before(self.as_of) - ONE_DAY,
        )

    @property
    def report_month(self) -> Period:
        """The calendar month before the as-of date."""
        return Period.of_months(first_of_month(self.as_of, -1))

    @property
    def pilot_week(self) -> date:
        """The Sunday of the week in which the pilot starts. Earlier weeks are the baseline."""
        return sunday_on_or_before(self.pilot_start)


PILOT = Study()
