"""Load and row version timestamps. All use ``timestamp_ntz`` and ignore the session time zone."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import policy


def end_of_time() -> Column:
    """Return the sentinel end timestamp for an active row version."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def second_before(moment: Column) -> Column:
    """Subtract one second from a change's timestamp to get the end of the version it supersedes."""
    return moment - F.expr("INTERVAL 1 SECOND")


def scheduled_load_time(
    process_date: Column, load_time: time = policy.LOAD_TIME
) -> Column:
    """Return the scheduled load timestamp for a process date.

    Used instead of wall-clock time so that reruns are deterministic.
    """
    since_midnight = F.make_dt_interval(
        *map(F.lit, (0, load_time.hour, load_time.minute, load_time.second))
    )
    return process_date.cast("timestamp_ntz") + since_midnight


def epoch_micros(moment: Column) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment
    )


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def format_timestamp(moment: Column, include_micros: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, optionally with six fractional digits.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps
    that fall in a daylight saving time (DST) gap.
    """
    text = moment.cast("string")
    seconds = F.substring_index(text, ".", 1)
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(seconds, F.lit("."), fraction) if include_micros else seconds


def batch_name(moment: Column) -> Column:
    """Format a batch's creation timestamp as its ``yyyyMMdd_HHmmss`` name."""
    return F.translate(format_timestamp(moment), " -:", "_")
