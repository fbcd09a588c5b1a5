"""Date expressions: request windows and ISO day parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brume.schemas import FEEDS, Feed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_window(feed: Feed, run_date: Column | str) -> tuple[Column, Column]:
    """Inclusive (start, end) days that ``feed`` is asked for on ``run_date``."""
    rd = _col(run_date)
    return F.date_add(rd, feed.start_offset), F.date_add(rd, feed.end_offset)


def forecast_window(run_date: Column | str) -> tuple[Column, Column]:
    """The run date to seven days after it: eight days inclusive."""
    return feed_window(next(f for f in FEEDS if f.name == "forecast"), run_date)


def archive_window(run_date: Column | str) -> tuple[Column, Column]:
    """Thirty days before the run date to the day before it."""
    return feed_window(next(f for f in FEEDS if f.name == "archive"), run_date)


def iso_day(text: Column | str) -> Column:
    """The calendar day an ISO time text begins with.

    ``'2024-02-10'`` and ``'2024-02-10T00:00'`` both give 2024-02-10.  Under
    ANSI mode a text that does not begin with a valid day raises.
    """
    return F.to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")
