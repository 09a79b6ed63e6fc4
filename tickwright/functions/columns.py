"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MS_PER_DAY = 86_400_000
# Epoch milliseconds that map to a timestamp without overflow (years 0001-9999).
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def number_text(text: Column | str) -> Column:
    """Read text as a double when it holds a decimal number, else null.

    Surrounding white space is allowed; NaN, infinity, hex and other words are
    not numbers here.
    """
    t = _trimmed(_col(text))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


JSON_END = "end of text"


def one_json_value(text: Column | str) -> Column:
    """Whether text is one JSON value with nothing after it, not even a closing bracket.

    The text becomes a member of an object in front of a last member; anything
    that ends the value, the object or the JSON early hides that member.
    """
    members = F.json_object_keys(F.concat(F.lit('{"text":'), _col(text), F.lit(f',"{JSON_END}":0}}')))
    return F.coalesce(members == F.array(F.lit("text"), F.lit(JSON_END)), F.lit(False))


def json_number(text: Column | str) -> Column:
    """A JSON trade field read as text: a number, or a string holding one."""
    return number_text(text)


def json_epoch_ms(text: Column | str) -> Column:
    """A JSON time field read as text: whole epoch milliseconds.

    A fraction is truncated toward zero; a numeric string counts the same; any
    other value, or one outside BIGINT, is null.
    """
    t = _trimmed(_col(text))
    exact = t.try_cast("bigint")
    wide = t.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(t.rlike(DECIMAL_NUMBER), F.coalesce(exact, wide))


def utc_day_of_epoch_ms(ts: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    ms = _col(ts).try_cast("long")
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).try_cast("int")
    safe = ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    return F.when(safe, F.date_from_unix_date(days))


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds as an instant; null when out of the timestamp range."""
    ms = _col(ts).try_cast("long")
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


UNIT_MS = {"ms": 1, "s": 1000}


def epoch_to_ms(ts: Column | str, unit: str = "ms") -> Column:
    """Epoch time in the given unit ('ms' or 's') as epoch milliseconds."""
    if unit not in UNIT_MS:
        raise ValueError(f"unit must be one of {sorted(UNIT_MS)}")
    ms = _col(ts).try_cast("long")
    return ms if unit == "ms" else F.try_multiply(ms, F.lit(UNIT_MS[unit]))


def epoch_to_timestamp(ts: Column | str, unit: str = "ms") -> Column:
    """Epoch time in seconds or milliseconds as an instant."""
    return epoch_ms_to_timestamp(epoch_to_ms(ts, unit))


def utc_day_of_epoch(ts: Column | str, unit: str = "ms") -> Column:
    """UTC date of an epoch time in seconds or milliseconds."""
    return utc_day_of_epoch_ms(epoch_to_ms(ts, unit))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    per_day = 86_400_000_000
    days = ((micros - F.pmod(micros, F.lit(per_day))) / F.lit(per_day)).try_cast("int")
    return F.date_from_unix_date(days)


def zoned_day_of_epoch_ms(ts: Column | str, zone: str) -> Column:
    """Calendar date of epoch milliseconds in an IANA zone, daylight saving applied."""
    local = F.from_utc_timestamp(epoch_ms_to_timestamp(ts), zone)
    return utc_day_of_timestamp(local)


def change(price: Column | str, previous_close: Column | str) -> Column:
    """Price change from the previous close."""
    return _col(price) - _col(previous_close)


def change_percent(price: Column | str, previous_close: Column | str) -> Column:
    """Percent change from the previous close; null when the close is 0 or null."""
    pc = _col(previous_close)
    return F.try_divide(_col(price) - pc, F.when(pc != 0, pc)) * F.lit(100.0)


def stat_key(day: Column | str, symbol: Column | str, field: Column | str) -> Column:
    """Key of the statistics store: yyyyMMdd-SYMBOL-field."""
    return F.concat_ws("-", F.date_format(_col(day), "yyyyMMdd"), _col(symbol), _col(field))


# A store key: eight digits, a dash, the symbol (which may hold dashes), a
# dash and the field name, with nothing after it, not even a line break.
STAT_KEY_PATTERN = r"^([0-9]{8})-(.+)-(high|low|pc)(?!.)"


def parse_stat_key(key: Column | str) -> dict[str, Column]:
    """Split a store key from both ends into day, symbol and field.

    Returns columns day, symbol, field and valid; the first three are null for
    an invalid key. The date must be a real calendar date.
    """
    k = _col(key)
    pattern = "(?s)" + STAT_KEY_PATTERN
    digits = F.regexp_extract(k, pattern, 1)
    day = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    ok = k.rlike(pattern) & day.isNotNull()
    return {
        "day": F.when(ok, day),
        "symbol": F.when(ok, F.regexp_extract(k, pattern, 2)),
        "field": F.when(ok, F.regexp_extract(k, pattern, 3)),
        "valid": F.coalesce(ok, F.lit(False)),
    }
