"""SQL fragments (DuckDB dialect) mirroring ``fleetload.functions``, used to state reference SQL beside jobs."""

from __future__ import annotations

from fleetload.functions.text import (
    DIGITS_PATTERN, ISO_DATE_PATTERN, ISO_DATETIME_PATTERN, PLAIN_NUMBER_PATTERN, WHITESPACE_CODEPOINTS,
)

WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)


def strip(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL})"


def blank(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} = '')"


def blank_to_null(c: str) -> str:
    return f"CASE WHEN {strip(c)} <> '' THEN {c} END"


def clean(c: str) -> str:
    return f"nullif({strip(c)}, '')"


def digits_int(c: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({c}, '{DIGITS_PATTERN}') THEN TRY_CAST({c} AS {typ}) END"


def iso_date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{ISO_DATE_PATTERN}') THEN TRY_CAST({c} AS DATE) END"


def iso_datetime(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{ISO_DATETIME_PATTERN}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def plain_number(c: str) -> str:
    s = strip(c)
    return f"CASE WHEN regexp_matches({s}, '{PLAIN_NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END"


def hours(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 3600000000.0)"


def days(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"


def _event_field(name: str, types: str, sql_type: str = "VARCHAR") -> str:
    return (f"CASE WHEN try(json_type(body)) = 'OBJECT' AND try(json_type(body -> '{name}')) IN ({types}) "
            f"THEN try(CAST(body ->> '{name}' AS {sql_type})) END")


_EVENT_TS = _event_field("event_ts", "'VARCHAR'")
#: The fields of all lifecycle messages, each NULL unless it has its declared type.
REPAIR_EVENTS_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"{_event_field(x, chr(39) + 'VARCHAR' + chr(39))} AS {x}" for x in ("vin", "defect_code", "dealer_code")) + f""",
    upper({strip(_event_field("status", "'VARCHAR'"))}) AS status,
    {_event_field("event_id", "'UBIGINT', 'BIGINT'", "BIGINT")} AS event_id,
    CASE WHEN regexp_full_match({_EVENT_TS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}')
         THEN TRY_CAST(replace({_EVENT_TS}, 'T', ' ') AS TIMESTAMP) END AS event_ts
FROM lifecycle_messages"""
