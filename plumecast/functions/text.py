"""String parsing and formatting for dates, timestamps, numbers, CSV fields and series names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

_DAY_FIRST_TIME = (
    r"^\d\d?/\d\d?/(?!0000)\d{4}(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"
)
_ISO_DAY = r"^(?!0000)\d{4}-\d\d-\d\d"
_ISO_CLOCK = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DECIMAL = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_CSV_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'


def _to_year_first(text: Column) -> Column:
    # Reordering the parts for a cast is about twice as fast as Spark's pattern parser.
    year = substring(substring_index(text, "/", -1), 1, 4)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    return concat_ws("-", year, month, substring_index(text, "/", 1))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date from d/M/yyyy, optionally followed by H:mm or H:mm:ss. Returns null if invalid."""
    return when(text.rlike(_DAY_FIRST_TIME), _to_year_first(text).try_cast("date"))


def parse_day_first_timestamp(text: Column, parsed_date: Column) -> Column:
    """Parse a timezone-naive timestamp, given the text's `parse_day_first_date` result. Time defaults to midnight."""
    time_part = substring(substring_index(text, "/", -1), 5, 9)
    return when(
        parsed_date.isNotNull(),
        concat(_to_year_first(text), time_part).try_cast("timestamp_ntz"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Returns null if invalid."""
    return when(text.rlike(_ISO_DAY + r"\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format. Returns null if invalid."""
    return when(
        text.rlike(_ISO_DAY + _ISO_CLOCK + r"\z"), text.try_cast("timestamp_ntz")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Returns null if invalid.

    A plain cast would also accept `inf`, `1d` and `0x1p3`. Very large exponents overflow to infinity, so pass
    the result through `finite`.
    """
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def csv_unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def csv_quote(text: Column) -> Column:
    """Format text as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def series_name() -> Column:
    """Build the series name used in sheets by joining `target` and `station` with an underscore."""
    return concat("target", lit("_"), "station")


def strip_suffix(name: Column, suffix: str) -> Column:
    return regexp_replace(name, re.escape(suffix) + r"\z", "")


def split_series_name(name: Column) -> list[Column]:
    """Split a series name into `station` and `target` columns. Only the station may contain underscores."""
    station = get(split(name, "_", 2), 1)
    return [station.alias("station"), substring_index(name, "_", 1).alias("target")]
