"""Request-log column functions: field split, payload sizes and validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payload is ASCII digits followed by exactly one upper-case unit; \z (not $) so a
# trailing carriage return is not accepted.
PAYLOAD_PATTERN = r"^([0-9]+)(B|KB|MB)\z"

# Bytes per unit, base 1024.
UNIT_BYTES = {"B": 1, "KB": 1024, "MB": 1048576}


def log_fields(line: Column) -> Column:
    """Fields of a raw log line, split on every comma, empty fields kept (trailing too)."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, null when the line is too short."""
    return F.get(fields, position)


def payload_unit(payload: Column) -> Column:
    """'B', 'KB' or 'MB' for a well-formed payload, else null."""
    unit = F.regexp_extract(payload, PAYLOAD_PATTERN, 2)
    return F.when(unit != "", unit)


def payload_bytes(payload: Column) -> Column:
    """Payload size in bytes; null unless well formed and at most 2^63-1 bytes."""
    digits = F.regexp_extract(payload, PAYLOAD_PATTERN, 1)
    unit = payload_unit(payload)
    factor = (F.when(unit == "B", F.lit(1).cast("bigint"))
              .when(unit == "KB", F.lit(1024).cast("bigint"))
              .when(unit == "MB", F.lit(1048576).cast("bigint")))
    value = F.when(digits != "", digits).try_cast("bigint")
    return F.try_multiply(value, factor)


def payload_well_formed(payload: Column) -> Column:
    """True when the payload has the digits-plus-unit form, whatever its size."""
    return F.coalesce(payload.rlike(PAYLOAD_PATTERN), F.lit(False))
