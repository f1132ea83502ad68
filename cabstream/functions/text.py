"""Text helpers with exact semantics, all native Spark expressions.

* Java-style splitting: empty fields between separators are kept, trailing
  empty fields are dropped, and an empty string gives one empty field.
* Lengths in UTF-16 code units, and the 32-bit polynomial string hash
  ``h = sum(u_i * 31^(k-1-i))`` wrapped to a signed int.
* Strict validation of integer and decimal fields, and zero-padded UTC times.
* Text layout of floats (shortest round-trip decimal with a point) and of
  timestamps (``yyyy-MM-dd HH:mm:ss`` in UTC, independent of the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_RE = r"\A[+-]?[0-9]+\z"
DECIMAL_RE = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_RE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

_TWO32 = 4294967296
_TWO31 = 2147483648


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(s, sep: str) -> Column:
    """Split on a literal single-character separator the way Java's ``split`` does.

    Trailing empty fields are dropped; a string made only of separators gives an
    empty array; the empty string gives ``['']``.
    """
    s = _c(s)
    esc = "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    stripped = F.regexp_replace(s, esc + r"+\z", "")
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def utf16_length(s) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(_c(s), "UTF-16BE")) / 2).cast("int")


def to_int32(x: Column) -> Column:
    """Wrap a long holding any value congruent mod 2^32 to a signed 32-bit int."""
    u = F.pmod(x, F.lit(_TWO32))
    return F.when(u >= F.lit(_TWO31), u - F.lit(_TWO32)).otherwise(u).cast("int")


def java_string_hash(s) -> Column:
    """32-bit polynomial hash over UTF-16 code units, as a signed int.

    The fold keeps the accumulator in [0, 2^32) so long arithmetic never overflows.
    """
    hexed = F.hex(F.encode(_c(s), "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    idx = F.sequence(F.lit(0), n_units - 1)
    units = F.transform(idx, lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"))
    folded = F.aggregate(
        F.when(n_units > 0, units).otherwise(F.array().cast("array<long>")),
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * F.lit(31) + u, F.lit(_TWO32)))
    return to_int32(folded)


def scaled_hash(s, factor: int) -> Column:
    """``java_string_hash(s) * factor`` wrapped to a signed 32-bit int."""
    return to_int32(java_string_hash(s).cast("long") * F.lit(int(factor)))


def is_integer(s, type_name: str = "bigint") -> Column:
    """True when ``s`` is an optionally signed run of ASCII digits fitting ``type_name``."""
    s = _c(s)
    return F.coalesce(s.rlike(INTEGER_RE) & s.try_cast(type_name).isNotNull(),
                      F.lit(False))


def is_decimal(s) -> Column:
    """True for a signed decimal with an optional exponent (``1``, ``-1.5``, ``.5``, ``2e3``)."""
    return F.coalesce(_c(s).rlike(DECIMAL_RE), F.lit(False))


def parse_utc_time(s) -> Column:
    """Parse a zero-padded ``yyyy-MM-dd HH:mm:ss`` UTC time; null unless it is a real time.

    The layout is checked once by regex; the parts then sit at fixed positions.
    """
    s = _c(s)
    part = lambda pos, n: F.substring(s, pos, n).cast("int")
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                              F.substring(s, 18, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(F.coalesce(s.rlike(TIME_RE), F.lit(False)), ts)


def computed_once(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated once per row.

    Filters are pushed below projections by inlining their expressions, so an
    expensive value (a split line) referenced by many checks would be recomputed
    for each.  A one-element ``explode`` is a boundary the optimizer does not
    inline through; it keeps whole-stage code generation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def format_utc_time(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC whatever the session zone."""
    secs = F.floor(F.unix_micros(_c(ts)) / F.lit(1000000)).cast("long")
    day = F.floor(secs / F.lit(86400)).cast("int")
    sod = F.pmod(secs, F.lit(86400))
    two = lambda v: F.lpad(v.cast("string"), 2, "0")
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit(" "),
                    two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, 3600) / 60)),
                    F.lit(":"), two(F.pmod(sod, 60)))


def format_float(x) -> Column:
    """Shortest decimal that reads back to the same float, with a digit after the point.

    Spark renders floats with the JDK's digit algorithm; values it writes in
    scientific notation (below 1e-3 or from 1e7) are expanded to plain digits
    through an exact decimal: scale 38 below one, whole numbers above (every float
    from 2^23 up is a whole number).  NaN stays ``NaN``.  From 1e7 up the JDK's
    digits can be one longer than the shortest form.
    """
    c = _c(x).cast("float")
    s = c.cast("string")
    small = F.regexp_replace(s.try_cast("decimal(38,38)").cast("string"), r"0+\z", "")
    small = F.when(small.endswith("."), F.concat(small, F.lit("0"))).otherwise(small)
    large = F.concat(s.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    expanded = F.when(F.abs(c) < 1, F.when(small.rlike("[1-9]"), small)).otherwise(large)
    return F.when(~s.contains("E"), s).otherwise(F.coalesce(expanded, s))


# The same checks as SQL text, for parsers that build many columns at once: one
# expression string per output column keeps plan construction cheap.
_SQL_INTEGER_RE = r"\\A[+-]?[0-9]+\\z"
_SQL_DECIMAL_RE = r"\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
_SQL_TIME_RE = r"\\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\\z"


def sql_is_integer(x: str, type_name: str = "bigint") -> str:
    return f"coalesce(({x}) RLIKE '{_SQL_INTEGER_RE}' AND try_cast({x} AS {type_name}) IS NOT NULL, false)"


def sql_is_decimal(x: str) -> str:
    return f"coalesce(({x}) RLIKE '{_SQL_DECIMAL_RE}', false)"


def sql_parse_utc_time(x: str) -> str:
    part = lambda pos, n, t="int": f"CAST(substring({x}, {pos}, {n}) AS {t})"
    ts = (f"try_make_timestamp({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, {part(12, 2)}, {part(15, 2)}, "
          f"{part(18, 2, 'decimal(16,6)')}, 'UTC')")
    return f"CASE WHEN coalesce(({x}) RLIKE '{_SQL_TIME_RE}', false) THEN {ts} END"
