"""The logical run time against which a run evaluates all of its rows."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit

# The daily run is scheduled at this UTC hour.
RUN_HOUR = 10
# A session ends once it has not been published for more than this many days.
INACTIVITY_THRESHOLD_DAYS = 3


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC; a naive timestamp is assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)


@dataclass(frozen=True)
class RunClock:
    """A logical run time and the dates derived from it.

    No rule reads the wall clock, so a run that crosses midnight, a retried task and a replay
    months later all produce the same result.
    """

    run_time: datetime
    silence_days: int = INACTIVITY_THRESHOLD_DAYS

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", as_utc(self.run_time))

    @classmethod
    def scheduled(
        cls, day: date, silence_days: int = INACTIVITY_THRESHOLD_DAYS
    ) -> "RunClock":
        """Return the clock of the run scheduled on the given day."""
        return cls(start_of_day(day) + timedelta(hours=RUN_HOUR), silence_days)

    @property
    def run_day(self) -> date:
        """The UTC date of the run."""
        return self.run_time.date()

    @property
    def silent_before(self) -> date:
        """The inactivity cutoff: sessions last published strictly before this date are inactive."""
        return self.days_back(self.silence_days)

    def days_back(self, days: int) -> date:
        """Return the date ``days`` days before the run day."""
        return self.run_day - timedelta(days=days)

    def later(self, delay: timedelta) -> "RunClock":
        """Return a clock with the run time advanced by ``delay``."""
        return RunClock(self.run_time + delay, self.silence_days)

    def columns(self) -> dict[str, Column]:
        """Return the clock's values as literal columns for use in SQL rules."""
        return {
            "run_time": lit(self.run_time),
            "run_day": lit(self.run_day),
            "silent_before": lit(self.silent_before),
        }


# Default clock for the named queries. Jobs have no default.
DEFAULT_CLOCK = RunClock.scheduled(date(2022, 4, 29))
