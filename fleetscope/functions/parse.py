"""Strict parsing of RFC 3339 times and float text, as Go's time and strconv do.

Spark's casts are lenient: they accept a bare date, a space for ``T``, a
missing zone, ``1d`` or ``1e999``. Each parser below first checks the text
against the exact grammar with a regular expression, then lets Spark convert.
Both steps are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: real month, day, hour, minute and second ranges (no
# leap second), an optional fraction of 1 to 9 digits, and Z or +hh:mm / -hh:mm.
RFC3339_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,9})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

# Float text Go's strconv.ParseFloat reads: decimal with optional exponent,
# hexadecimal mantissa with a binary exponent, and the special words.
DECIMAL_FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
HEX_FLOAT_PATTERN = r"^[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+\z"
POSITIVE_INFINITY_WORDS = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY_WORDS = ["-inf", "-infinity"]
NAN_WORDS = ["nan"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_rfc3339(col: Column | str) -> Column:
    """True where the text is an RFC 3339 instant with a real calendar date."""
    return parse_rfc3339(col).isNotNull()


def parse_rfc3339(col: Column | str) -> Column:
    """RFC 3339 text to a UTC timestamp, truncated to microseconds; else null."""
    s = _c(col)
    fraction = F.rpad(F.substring(F.regexp_extract(s, r"\.([0-9]{1,9})", 1), 1, 6), 6, "0")
    # Zones reach 23:59 from UTC, further than Spark's own parser goes, so the offset is taken off by hand.
    local = F.try_to_timestamp(F.concat(F.substring(s, 1, 19), F.lit("."), fraction, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    zone = F.when(s.endswith("Z"), F.lit("+00:00")).otherwise(F.right(s, F.lit(6)))
    minutes = F.substring(zone, 2, 2).try_cast("bigint") * 60 + F.substring(zone, 5, 2).try_cast("bigint")
    offset = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.when(s.rlike(RFC3339_PATTERN), F.timestamp_micros(F.unix_micros(local) - offset * 60_000_000))


def is_strict_float(col: Column | str) -> Column:
    """True where the text is a float Go would parse without error."""
    return parse_strict_float(col).isNotNull()


def parse_strict_float(col: Column | str) -> Column:
    """Float text to a double, or null where Go's ParseFloat would fail.

    Out-of-range numbers such as ``1e999`` are rejected, as are suffixes
    (``1d``), white space, commas and underscores. NaN and the infinities
    are accepted in any letter case.
    """
    s = _c(col)
    low = F.lower(s)
    number = s.try_cast("double")
    numeric = s.rlike(DECIMAL_FLOAT_PATTERN) | s.rlike(HEX_FLOAT_PATTERN)
    return (
        F.when(low.isin(POSITIVE_INFINITY_WORDS), F.lit(float("inf")))
        .when(low.isin(NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")))
        .when(low.isin(NAN_WORDS), F.lit(float("nan")))
        .when(numeric & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)
    )


def conversion_reason(timestamp: Column | str, value: Column | str) -> Column:
    """'bad_timestamp', else 'bad_value', else null: the timestamp is checked first."""
    return (
        F.when(parse_rfc3339(timestamp).isNull(), F.lit("bad_timestamp"))
        .when(parse_strict_float(value).isNull(), F.lit("bad_value"))
    )


def format_rfc3339(col: Column | str) -> Column:
    """A timestamp as UTC RFC 3339 with Z and the shortest exact microsecond fraction."""
    ts = _c(col)
    micros = F.pmod(F.unix_micros(ts), F.lit(1000000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        micros == 0, F.concat(base, F.lit("Z"))
    ).otherwise(F.concat(base, F.lit("."), fraction, F.lit("Z")))


def format_ingest_second(col: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, fraction dropped."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def shortest_double_text(col: Column | str) -> Column:
    """The shortest decimal text that reads back to the same double.

    NaN is ``NaN`` and the infinities are ``+Inf`` and ``-Inf``, as Go's
    ``FormatFloat(v, 'g', -1, 64)`` writes them. Finite values use Spark's
    own text, or the shortest exponent form where that text has an exponent.
    """
    v = _c(col)
    text = v.cast("string")
    # The fewest digits that read back; Java's own text is sometimes longer.
    written = [F.format_string(f"%.{digits}e", v) for digits in range(17)]
    exp_text = F.coalesce(*[F.when(w.try_cast("double") == v, w) for w in written])
    plain = F.regexp_replace(text, r"\.0$", "")
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("+Inf"))
        .when(v == F.lit(float("-inf")), F.lit("-Inf"))
        .when(text.contains("E"), exp_text)
        .otherwise(plain)
    )
