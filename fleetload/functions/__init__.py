"""Column expressions used across the library; all are JVM-side built-ins, null-safe and ANSI-safe."""

from fleetload.functions.text import (
    DIGITS_PATTERN, ISO_DATE_PATTERN, ISO_DATETIME_PATTERN, PLAIN_NUMBER_PATTERN, WHITESPACE_CHARS, blank_to_null, clean_text, col_named, digits_to_int, is_blank, is_not_blank, strip_ws,
)
from fleetload.functions.time import (
    days_between, epoch_seconds, hours_between, parse_iso_date, parse_iso_datetime,
)
