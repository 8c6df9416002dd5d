"""Time helpers; the session time zone is pinned to UTC by every job."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampgrid.codes import RESOLUTION_MINUTES



def _steps() -> Column:
    """Literal lookup map (built per call: columns need an active session)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(RESOLUTION_MINUTES.items())])

# ISO instants as written in the documents: minutes, optional seconds, offset.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the UTC month of an instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def day_name(date) -> Column:
    """Three-letter English weekday name ('Mon' ... 'Sun')."""
    return F.date_format(_col(date), "EEE")


def parse_instant(text) -> Column:
    """Parse an ISO instant such as ``2025-12-24T23:00Z``; NULL when unparsable."""
    return F.try_to_timestamp(_col(text), F.lit(INSTANT_PATTERN))


def step_minutes(resolution) -> Column:
    """Step of a resolution code in minutes; NULL for an unknown code."""
    return F.try_element_at(_steps(), _col(resolution))
