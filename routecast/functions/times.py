"""Time expressions for feed payloads.

Producers send times either as JSON numbers of epoch seconds with nine
decimals (``1772611200.000000000``) or, from an older producer, as ISO-8601
text with ``Z`` or a ``+hh:mm`` offset and an optional bracketed zone name
that is only a label (``2026-03-04T09:00:00+01:00[Europe/Paris]``). Both are
truncated toward the past to microseconds. Everything here is a built-in
Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit years, upper-case T and Z; a fraction may have any number of digits.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# ISO-8601 date-time: date, time with optional seconds and a fraction of 1 to 9
# digits, then a Z or +hh:mm / -hh:mm offset. A bracketed zone label may follow
# and is cut off first: the offset alone fixes the instant.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (decimal) to a timestamp, truncated toward the past to microseconds.

    Null beyond the years 1 to 9999, such as for epoch milliseconds.
    """
    in_range = (seconds >= F.lit(-62135596800)) & (seconds < F.lit(253402300800))
    return F.when(in_range, F.timestamp_micros(F.floor(F.try_multiply(seconds, F.lit(1000000))).try_cast("bigint")))


def iso_text_to_ts(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null when the text is not a valid instant."""
    label_ok = ~text.contains("[") | text.endswith("]")
    instant = F.substring_index(text, "[", 1)
    short = F.regexp_replace(instant, r"([.][0-9]{9})[0-9]+", "$1")
    return F.when(label_ok & instant.rlike(ISO_TIME), F.try_to_timestamp(short, F.lit(ISO_TIME_FORMAT)))


def variant_to_ts(v: Column, kind: Column | None = None) -> Column:
    """A payload time field held as VARIANT to a timestamp (null if absent, null or unreadable).

    ``kind`` is ``schema_of_variant(v)`` when the caller already has it.
    """
    kind = F.schema_of_variant(v) if kind is None else kind
    as_number = epoch_seconds_to_ts(F.try_variant_get(v, "$", "decimal(38,18)"))
    as_text = iso_text_to_ts(F.try_variant_get(v, "$", "string"))
    return F.when(kind.rlike(NUMERIC_VARIANT), as_number).when(kind == "STRING", as_text)


def ts_to_epoch_text(ts: Column) -> Column:
    """A timestamp as epoch seconds with nine decimals, e.g. ``1772611200.000000000``."""
    seconds = F.unix_micros(ts).cast("decimal(38,0)") / F.lit(1000000)
    return seconds.cast("decimal(38,9)").cast("string")
