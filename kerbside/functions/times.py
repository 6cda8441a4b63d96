"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` interpret their
argument in the session time zone, which shifts timestamps that fall in a DST transition. These
helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from kerbside.functions.sql import literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_epoch_seconds(local_ts: str, time_zone: str) -> str:
    """Convert a local timestamp to epoch seconds. DST gaps and overlaps use the earlier offset.

    ``to_utc_timestamp`` resolves the time zone once per task, whereas ``convert_timezone`` would
    parse its name again for every row.
    """
    as_if_utc = f"timestamp_seconds({seconds_between(EPOCH, local_ts)})"
    return f"unix_seconds(to_utc_timestamp({as_if_utc}, {literal(time_zone)}))"


def to_utc(local_ts: str, time_zone: str) -> str:
    """Convert a whole-second local timestamp to UTC, handling DST like :func:`to_epoch_seconds`."""
    return f"timestampadd(SECOND, {to_epoch_seconds(local_ts, time_zone)}, {EPOCH})"


def to_local(utc_ts: str, time_zone: str) -> str:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return f"convert_timezone('UTC', {literal(time_zone)}, {utc_ts})"


def instant_to_utc(instant: str) -> str:
    """Convert a ``TIMESTAMP_LTZ``, such as a file modification time, to a UTC ``TIMESTAMP_NTZ``."""
    return f"({EPOCH} + unix_micros({instant}) * INTERVAL 1 MICROSECOND)"


def day_of(ts: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({ts} AS date)"


def truncate_to_month(ts: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({day_of(ts)}, 'MONTH')"


def truncate_to_hour(ts: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"timestampadd(HOUR, hour({ts}), CAST({day_of(ts)} AS timestamp_ntz))"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock difference in whole seconds; negative if ``end`` precedes ``start``."""
    return f"CAST({end} - {start} AS bigint)"


def elapsed_seconds(start: str, end: str, time_zone: str) -> str:
    """Return the elapsed seconds between two local timestamps, accounting for DST."""
    return (
        f"({to_epoch_seconds(end, time_zone)} - {to_epoch_seconds(start, time_zone)})"
    )


def to_epoch_hours(ts: str) -> str:
    """Convert a timestamp to whole hours since the epoch, so consecutive hours differ by one."""
    return f"floor({seconds_between(EPOCH, ts)} / 3600)"


def from_epoch_hours(hours: str) -> str:
    """Convert a :func:`to_epoch_hours` value to the timestamp at the start of that hour."""
    return f"timestampadd(HOUR, {hours}, {EPOCH})"


def month_text(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM``."""
    return f"left(CAST({day_of(ts)} AS string), 7)"


def format_iso_utc(utc_ts: str) -> str:
    """Format a UTC timestamp as ISO 8601, such as ``2026-03-01T05:00:00Z``."""
    return f"concat(replace(CAST({utc_ts} AS string), ' ', 'T'), 'Z')"


def date_key(date_expr: str) -> str:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def hour_key(ts: str) -> str:
    """Convert a timestamp to a ``yyyyMMddHH`` string key."""
    return f"CAST({date_key(day_of(ts))} * 100L + hour({ts}) AS string)"


def is_weekend(day_of_week: str) -> str:
    """Return a predicate that is true for Sunday (1) and Saturday (7)."""
    return f"({day_of_week} IN (1, 7))"


def count_weekend_days(start_date: str, end_date: str) -> str:
    """Count Saturdays and Sundays in an inclusive date range without generating a sequence."""

    def count_before(date_expr: str) -> str:
        days_since_anchor_monday = f"datediff({date_expr}, DATE '1970-01-05')"
        return f"(2 * floor({days_since_anchor_monday} / 7) + IF(weekday({date_expr}) = 6, 1, 0))"

    return f"({count_before(f'date_add({end_date}, 1)')} - {count_before(start_date)})"
