"""A sorted calendar of snapshot dates.

"Previous day" always means the previous date in a `Calendar`, not the date minus one day, so a
missed capture does not make every job look new. A calendar has one entry per date regardless of
table size, so it is safe to keep on the driver, push down into scans and broadcast.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INITIAL_WINDOW_DAYS = 21


def date_literal(day: date | None) -> Column:
    """Return a DATE literal, or a typed null if `day` is None."""
    return F.expr(f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


class Calendar:
    """An immutable, sorted set of dates. `None` entries are ignored."""

    def __init__(self, days: Iterable[date | None] = ()):
        self.days = tuple(sorted({day for day in days if day is not None}))

    @classmethod
    def of(cls, df: DataFrame, column: str = "snapshot_date") -> Calendar:
        """Build a calendar from the distinct dates in a column."""
        return cls(row[0] for row in df.select(column).distinct().collect())

    def __iter__(self) -> Iterator[date]:
        return iter(self.days)

    def __len__(self) -> int:
        return len(self.days)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Calendar) and self.days == other.days

    def __hash__(self) -> int:
        return hash(self.days)

    def __repr__(self) -> str:
        return f"Calendar({', '.join(map(str, self.days))})"

    def __and__(self, other: Iterable[date | None]) -> Calendar:
        return Calendar(set(self.days) & set(other))

    def __or__(self, other: Iterable[date | None]) -> Calendar:
        return Calendar((*self.days, *other))

    def __sub__(self, other: Iterable[date | None]) -> Calendar:
        return Calendar(set(self.days) - set(other))

    @property
    def first(self) -> date | None:
        return self.days[0] if self.days else None

    @property
    def last(self) -> date | None:
        return self.days[-1] if self.days else None

    def before(self, day: date | None) -> date | None:
        """Return the latest date before `day`, if any."""
        index = bisect_left(self.days, day) if day else 0
        return self.days[index - 1] if index else None

    def after(self, day: date | None) -> date | None:
        """Return the earliest date after `day`, if any."""
        index = bisect_right(self.days, day) if day else len(self)
        return self.days[index] if index < len(self) else None

    def between(self, start: date | None, end: date | None) -> Calendar:
        """Return the dates from `start` to `end`, inclusive. `None` means unbounded."""
        return Calendar(
            day for day in self if (start or date.min) <= day <= (end or date.max)
        )

    def filled(self) -> Calendar:
        """Return every date from the first to the last, filling any gaps."""
        num_days = (self.last - self.first).days + 1 if self.days else 0
        return Calendar(self.first + timedelta(offset) for offset in range(num_days))

    def found_in(self, df: DataFrame) -> Iterator[date]:
        """Yield this calendar's dates that have rows in `df`, latest first.

        Dates are scanned lazily in growing windows, so taking the first few skips old partitions.
        """
        end, window_size = len(self), _INITIAL_WINDOW_DAYS
        while end > 0:
            candidates = Calendar(self.days[max(end - window_size, 0) : end])
            yield from reversed(Calendar.of(df.where(candidates.holds())).days)
            end = end - window_size
            window_size = window_size * 4

    def holds(self, column: str = "snapshot_date") -> Column:
        """Build a predicate matching these dates, using literals to enable partition pruning."""
        literals = ", ".join(f"DATE'{day.isoformat()}'" for day in self)
        return F.expr(f"`{column}` IN ({literals})" if literals else "false")

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per date, with `snapshot_date`, `prev_date` and `next_date`."""
        columns = {
            "snapshot_date": self.days,
            "prev_date": [self.before(day) for day in self],
            "next_date": [self.after(day) for day in self],
        }
        table = pa.table(
            {name: pa.array(days, pa.date32()) for name, days in columns.items()}
        )
        return spark.createDataFrame(table)

    def attach(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this calendar's dates and add `prev_date` and `next_date`."""
        return df.join(F.broadcast(self.frame(df.sparkSession)), "snapshot_date")
