"""Column expressions that turn raw snapshot text into typed values.

Every function here returns a Spark ``Column`` built from built-in
expressions only, so the cleaning step stays inside whole-stage codegen and
runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Time zone of the offices' wall clocks.
OFFICE_TZ = "Europe/Warsaw"

#: English names of the days of the week, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

#: The working days; weekends have no working-day name.
WORKDAY_NAMES = DAY_NAMES[:5]

_TIME_TEXT = r"^[0-9]{1,2}:[0-9]{2}$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_local_date(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; anything that is not a real calendar day is null.

    The strict ``yyyy-M-d`` parser rejects everything but longer years and
    signs, which the length and dash position rule out first.  Text of the full
    ``yyyy-MM-dd`` shape is cast, which reads the same days much faster.
    """
    digit = lambda at, least="0": text.substr(at, 1).between(least, "9")
    full = (F.length(text) == 10) & digit(1, "1") & (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-") & digit(9) & digit(10)
    shaped = (F.length(text) <= 10) & (F.substring(text, 5, 1) == "-") & text.substr(1, 1).between("0", "9")
    return F.when(full, text.try_cast("date")).when(shaped, F.try_to_date(text, "yyyy-M-d"))


def parse_time_of_day(text: Column) -> Column:
    """``H:MM`` or ``HH:MM`` text to seconds since midnight; only 00:00-23:59 parses."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring_index(text, ":", -1).try_cast("int")
    valid = text.rlike(_TIME_TEXT) & (hours <= 23) & (minutes <= 59)
    return F.when(valid, hours * 3600 + minutes * 60).cast("int")


def number_on_ticket(ticket: Column) -> Column:
    """The number on a ticket, or null for a blank, missing or unreadable one.

    Every Unicode letter is removed and the rest is read as a decimal number
    (sign and point allowed), so ``A012`` gives 12 and ``A-12`` gives -12.
    Tickets of one plain letter and digits, nearly all, are read without patterns.
    """
    digit = lambda at: ticket.substr(at, 1).between("0", "9")
    plain = (F.length(ticket) <= 10) & ticket.substr(1, 1).between("A", "Z") & digit(2) & digit(-1)
    number = F.when(plain, ticket.substr(2, 9).try_cast("int")).cast("double")
    rest = F.regexp_replace(ticket, r"\p{L}", "")
    return F.coalesce(number, F.when(rest.rlike(_DECIMAL_TEXT), F.trim(rest).try_cast("double")))


def served_from_ticket(ticket: Column) -> Column:
    """People served so far, read off the last ticket called; 0 when it shows no number."""
    return F.coalesce(number_on_ticket(ticket), F.lit(0.0))


def local_timestamp(date: Column, time_s: Column) -> Column:
    """Wall-clock timestamp (no zone) of a local date and seconds since midnight."""
    return F.timestamp_add("SECOND", time_s, date.cast("timestamp_ntz"))


def instant_in_zone(date: Column, time_s: Column, tz: str = OFFICE_TZ) -> Column:
    """The instant of a local date and time of day read in ``tz``.

    A time inside a spring-forward gap moves forward by the gap; in a
    fall-back overlap the earlier instant is taken.  The wall clock is first
    written as seconds of a UTC clock, which ``to_utc_timestamp`` then reads
    in ``tz``; the result does not depend on the session time zone.
    """
    wall_s = F.unix_date(date).cast("long") * 86400 + time_s
    return F.to_utc_timestamp(F.timestamp_seconds(wall_s), tz)


def weekday_number(date: Column) -> Column:
    """1 for Monday to 5 for Friday; null at weekends or for a null date."""
    return F.when(F.weekday(date) < 5, F.weekday(date) + 1).cast("int")


def weekday_name(date: Column) -> Column:
    """English name of a working day; null at weekends or for a null date."""
    names = F.array(*[F.lit(n) for n in WORKDAY_NAMES])
    return F.when(F.weekday(date) < 5, F.element_at(names, F.weekday(date) + 1))


def day_of_week(date: Column) -> Column:
    """1 for Monday to 7 for Sunday; null for a null date."""
    return (F.weekday(date) + 1).cast("int")


def day_name(date: Column) -> Column:
    """English name of the day of the week; null for a null date."""
    # Guarded: element_at over a literal array has returned the last name for a null index.
    return F.when(date.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(date) + 1))


def ticket_prefix(ticket: Column) -> Column:
    """The longest leading run of Unicode letters of a ticket, possibly empty."""
    return F.regexp_extract(ticket, r"^(\p{L}*)", 1)
