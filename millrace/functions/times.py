"""Timestamp parsing for common log formats, and bucketing of timestamps into fixed periods."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    pmod,
    regexp_replace,
    rpad,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_multiply,
    try_to_timestamp,
    unix_seconds,
    when,
)

from millrace.functions import regex
from millrace.functions.columns import first_match, translate
from millrace.settings import require

_YEAR = r"(?P<year>(?!0000)\d{4})"
_SHORT_YEAR = r"(?P<short_year>\d\d)"
_MONTH = r"(?P<month>\d\d)"
_MONTH_NAME = r"(?P<month>[A-Za-z]{3})"
_DAY = r"(?P<day>\d\d)"
_UNPADDED_DAY = r" ?(?P<day>\d\d?)"
_WEEKDAY = r"(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_HOUR_MINUTE = r"(?P<hour>\d\d):(?P<minute>\d\d)"
_FRACTION = r"(?:[.,](?P<fraction>\d{1,6})\d*)?"
_TIME_OF_DAY = rf"{_HOUR_MINUTE}:(?P<second>\d\d){_FRACTION}"
_OFFSET = r"(?P<zone>[+-]\d{4})"
_ZONE = r"(?P<zone>[+-]\d{4}|GMT|UTC)"
_DATE = rf"{_YEAR}(?:-(?=\d\d-)|/(?=\d\d/)){_MONTH}.{_DAY}"
_NAMED_OFFSET = rf"(?: {_OFFSET}(?: [A-Z][A-Za-z]{{1,4}})?)?"
_HOUR_MINUTE_12H = r"(?P<hour>0?[1-9]|1[0-2]):(?P<minute>\d\d)"

# UTC offsets of time zone abbreviations, following PostgreSQL's defaults.
_ZONE_OFFSETS = {
    **{
        "UTC": "+00",
        "GMT": "+00",
        "WET": "+00",
        "WEST": "+01",
        "BST": "+01",
        "CET": "+01",
        "CEST": "+02",
    },
    **{
        "EET": "+02",
        "EEST": "+03",
        "MSK": "+03",
        "HKT": "+08",
        "JST": "+09",
        "KST": "+09",
        "AEST": "+10",
    },
    **{
        "AEDT": "+11",
        "NZST": "+12",
        "NZDT": "+13",
        "EDT": "-04",
        "EST": "-05",
        "CDT": "-05",
        "CST": "-06",
    },
    **{"MDT": "-06", "MST": "-07", "PDT": "-07", "PST": "-08"},
}

# Layouts are detected by regex, so each row needs only one timestamp parse however many layouts are enabled.
LAYOUTS = {
    "rfc3339": rf"{_YEAR}-{_MONTH}-{_DAY}[Tt]{_TIME_OF_DAY}(?P<zone>[Zz]|[+-]\d\d:\d\d)",
    "date_time": rf"{_DATE} {_TIME_OF_DAY}{_NAMED_OFFSET}",
    "date": rf"{_DATE}{_NAMED_OFFSET}",
    "http": rf"{_DAY}/{_MONTH_NAME}/{_YEAR}:{_TIME_OF_DAY} {_OFFSET}",
    "compact": rf"{_YEAR}{_MONTH}{_DAY}T(?P<hour>\d\d)(?P<minute>\d\d)(?P<second>\d\d){_FRACTION}(?P<zone>[+-]\d\d)",
    "day_first": rf"{_DAY}/{_MONTH}/{_YEAR}--{_TIME_OF_DAY}",
    "rfc822": rf"{_DAY} {_MONTH_NAME} {_SHORT_YEAR} {_HOUR_MINUTE}(?: {_ZONE})?",
    "ctime": rf"{_WEEKDAY} {_MONTH_NAME} {_UNPADDED_DAY} {_TIME_OF_DAY}(?: {_ZONE})? {_YEAR}",
    "rfc1123": rf"{_WEEKDAY}, {_DAY} {_MONTH_NAME} {_YEAR} {_TIME_OF_DAY} {_ZONE}",
    "syslog": rf"{_MONTH_NAME} {_UNPADDED_DAY} {_TIME_OF_DAY}",
    "rfc850": rf"{_WEEKDAY}[a-z]*day, {_DAY}-{_MONTH_NAME}-{_SHORT_YEAR} {_TIME_OF_DAY} (?P<zone>GMT|UTC)",
    "iso8601": rf"{_YEAR}-{_MONTH}-{_DAY}[T \t]{_TIME_OF_DAY}(?: ?(?P<zone>Z|UTC|GMT|[+-]\d\d(?::?\d\d)?))?",
    "month_name": rf"{_DAY}[-/ ]{_MONTH_NAME}[-/ ]{_YEAR}[: ]{_TIME_OF_DAY}",
    "named_zone": rf"{_DATE} {_TIME_OF_DAY} (?P<zone>[A-Z]{{3,4}}|[+-]\d\d(?::?\d\d)?)",
    "us_named_zone": rf"{_MONTH}[/-]{_DAY}[/-]{_YEAR}[- ]{_TIME_OF_DAY} (?P<zone>[A-Z]{{3,4}})",
    "twelve_hour": rf"{_HOUR_MINUTE_12H}(?P<half>[AP]M)",
    "us_medium": rf"{_MONTH_NAME} {_UNPADDED_DAY}, {_YEAR} {_HOUR_MINUTE_12H}:(?P<second>\d\d) (?P<half>[AP]M)",
}
EPOCH = "epoch"
COMMON_FORMATS = (
    EPOCH,
    "rfc3339",
    "date_time",
    "date",
    "http",
    "compact",
    "day_first",
    "rfc822",
    "ctime",
    "rfc1123",
    "syslog",
    "rfc850",
)

# The most common form of RFC 3339, which Spark's cast parses several times faster than a formatter.
_CASTABLE_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_CANONICAL_FORMAT = "yyyy-[MM][MMM]-d HH:mm:ss.SSSSSSS [XXX][XX][X][VV]"
_CANONICAL_FORMAT_12H_OR_24H = (
    "yyyy-[MM][MMM]-d [h:mm:ss.SSSSSSSa][HH:mm:ss.SSSSSSS] [XXX][XX][X][VV]"
)
_UNITS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ticks": 10**7, "ns": 10**9}


@dataclass(frozen=True)
class TimestampParser:
    """Parses strings into timestamps.

    ``formats`` accepts names from :data:`LAYOUTS`, ``"epoch"``, or Spark datetime patterns. ``tz`` and
    ``year`` are used when the input omits them; ``year`` defaults to the current year.
    """

    formats: Sequence[str] | str = COMMON_FORMATS
    tz: str = "UTC"
    year: int | None = None

    def __call__(self, text: Column) -> Column:
        formats = [self.formats] if isinstance(self.formats, str) else self.formats
        require(formats, "at least one time format is needed")
        candidates = [
            self._by_pattern(text, fmt)
            for fmt in formats
            if fmt not in LAYOUTS and fmt != EPOCH
        ]
        if "rfc3339" in formats:
            candidates.append(
                when(text.rlike(_CASTABLE_PATTERN), text.try_cast("timestamp"))
            )
        if EPOCH in formats:
            candidates.append(from_epoch_digits(text))
        if layouts := [
            regex.to_java_pattern(f"^{LAYOUTS[fmt]}$")
            for fmt in formats
            if fmt in LAYOUTS
        ]:
            candidates.append(
                self._by_shape(
                    text, layouts, any(fmt.endswith("named_zone") for fmt in formats)
                )
            )
        return coalesce(*candidates)

    def _by_pattern(self, text: Column, pattern: str) -> Column:
        parsed = try_to_timestamp(text, lit(pattern))
        # Spark patterns also accept signed years, which in logs indicate corrupt data rather than BCE dates.
        timestamp = when(F.year(parsed).between(1, 9999), parsed)
        has_zone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
        return (
            timestamp
            if has_zone or self.tz == "UTC"
            else to_utc_timestamp(timestamp, self.tz)
        )

    def _by_shape(
        self, text: Column, layouts: Sequence[regex.Pattern], has_named_zones: bool
    ) -> Column:
        canonical = first_match(
            (
                text.rlike(layout.text),
                regexp_replace(text, layout.text, self._template(layout)),
            )
            for layout in layouts
        )
        if any("short_year" in layout.groups for layout in layouts):
            canonical = regexp_replace(canonical, r"^(?=(?:69|[7-9]\d)-)", "19")
            canonical = regexp_replace(canonical, r"^(?=\d\d-)", "20")
        if has_named_zones:
            zone = substring_index(canonical, " ", -1)
            offset = coalesce(translate(zone, _ZONE_OFFSETS), zone)
            canonical = concat(substring_index(canonical, " ", 2), lit(" "), offset)
        pattern = (
            _CANONICAL_FORMAT_12H_OR_24H
            if any("half" in layout.groups for layout in layouts)
            else _CANONICAL_FORMAT
        )
        return try_to_timestamp(
            regexp_replace(canonical, " $", f" {self.tz}"), lit(pattern)
        )

    def _template(self, layout: regex.Pattern) -> str:
        """Build the regex replacement that rewrites a match of ``layout`` into the canonical format."""
        group_refs = {name: f"${numbers[0]}" for name, numbers in layout.groups.items()}
        year = (
            group_refs.get("short_year") or self.year or datetime.now(timezone.utc).year
        )
        date_defaults = {"year": year, "month": "01", "day": "1"}
        time_defaults = {
            "hour": "00",
            "minute": "00",
            "second": "00",
            "fraction": "",
            "half": "",
            "zone": "",
        }
        template = (
            r"{year}-{month}-{day} {hour}:{minute}:{second}.{fraction}\0{half} {zone}"
        )
        return template.format_map(date_defaults | time_defaults | group_refs)


DEFAULT_TIMESTAMP_PARSER = TimestampParser()
RFC3339_PARSER = TimestampParser("rfc3339")


def from_epoch_digits(text: Column) -> Column:
    """Parse an epoch string of unknown unit by padding or truncating it to 16 digits and treating it as microseconds.

    The result is correct for dates from 2001 to 2286.
    """
    return when(
        text.rlike(r"^\d+\z"), timestamp_micros(rpad(text, 16, "0").try_cast("long"))
    )


def from_epoch(number: Column, unit: str) -> Column:
    """Convert an epoch value in ``s``, ``ms``, ``us``, ``ticks`` (100 ns) or ``ns`` to a timestamp."""
    require(unit in _UNITS_PER_SECOND, f"unknown epoch unit {unit!r}")
    units_per_second = _UNITS_PER_SECOND[unit]
    if units_per_second > 10**6:
        return timestamp_micros(
            call_function("div", number, lit(units_per_second // 10**6))
        )
    return timestamp_micros(
        try_multiply(number.cast("long"), lit(10**6 // units_per_second))
    )


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of length ``seconds``."""
    require(seconds > 0, "a period must be at least one second wide")
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))
