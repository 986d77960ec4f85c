"""Export lake events as daily CSV files."""

import logging
from collections.abc import Iterable
from datetime import date

from shoptrail.operators.slicing import to_feed_format, resolve_source_days, slice_days
from shoptrail.settings import Settings
from shoptrail.sources.csv_days import CsvDays
from shoptrail.sources.tables import DailySource

log = logging.getLogger(__name__)


def export_days(
    lake: DailySource, days: Iterable[date], exports: CsvDays, settings: Settings
) -> dict[date, date]:
    """Export each day in the daily feed format and return the source day used for each."""
    source_days = resolve_source_days(lake, days, settings.fill_missing_days)
    exports.write(to_feed_format(slice_days(lake, source_days)))
    for day in source_days:
        log.info("exported %s to %s", day, exports.path_of(day))
    return source_days
