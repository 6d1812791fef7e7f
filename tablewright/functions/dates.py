"""Date and time parsing helpers; invalid text gives null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


def parse_timestamp(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without time zone; null when the text does not match ``fmt``.

    The common ``yyyy-MM-dd HH:mm:ss`` layout is built field by field into a
    zone-free timestamp, so the session's time zone (and its daylight-saving
    gaps) can never shift a wall-clock time; impossible dates give null.
    """
    if fmt == "yyyy-MM-dd HH:mm:ss":
        ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & (F.substring(c, 18, 2).cast("int") < 60)
        def part(start: int, n: int) -> Column:
            return F.substring(c, start, n).cast("int")

        built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)"))
        return F.when(ok, built)
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def slot_parts(ts: Column, minutes: int = 5) -> tuple[Column, Column, Column]:
    """(ds, hh, mi) partition texts of the slot holding ``ts``, from its own fields in any session time zone."""
    mi = F.lpad((F.minute(ts) - F.minute(ts) % minutes).cast("string"), 2, "0")
    return F.to_date(ts).cast("string"), F.lpad(F.hour(ts).cast("string"), 2, "0"), mi


def wall_clock_seconds(ntz: Column) -> Column:
    """Whole seconds since 1970 of a zone-free timestamp, as its own clock shows them."""
    return F.unix_date(F.to_date(ntz)).cast("bigint") * 86_400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def quarter_end(year: Column, quarter: Column) -> Column:
    """The last day of a calendar quarter (a quarterly period as a date)."""
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))


def slot_timestamp(ds: Column, hh: Column, mi: Column) -> Column:
    """Partition keys ds, hh, mi as the slot's start time."""
    return F.to_timestamp(F.concat_ws(" ", ds, F.concat_ws(":", hh, mi, F.lit("00"))), "yyyy-MM-dd HH:mm:ss")


def wall_clock_instant(ntz: Column) -> Column:
    """A zone-free wall-clock timestamp read as a UTC instant (for watermarks and windows).

    Built from the date and time fields, so the session's time zone never applies.
    """
    micros = (F.unix_date(F.to_date(ntz)).cast("bigint") * 86_400_000_000
              + (F.hour(ntz) * 3600 + F.minute(ntz) * 60).cast("bigint") * 1_000_000
              + (F.second(ntz).cast("bigint") * 1_000_000))
    return F.timestamp_micros(micros)


def instant_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant as a zone-free timestamp (inverse of :func:`wall_clock_instant`)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)"))
