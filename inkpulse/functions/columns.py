"""Column expressions: text splitting, time parsing, vectors, statistics, hashing.

All of these are built-in Spark expressions, so they stay on the JVM and inside
whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of non-white-space characters, with Unicode white space as separators.
TOKEN_PATTERN = r"(?U)\S+"
# A slate token `ID-1` / `ID-0`: the id is everything before the last hyphen.
SLATE_TOKEN_PATTERN = r"^(.*)-([01])$"
# Outer white space, Unicode included.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# Accepted time layouts of the impression log.
US_TIME_FORMAT = "M/d/yyyy h:mm:ss a"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
US_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} (\d{1,2}):\d{2}:\d{2} (AM|PM)$"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T(\d{2}):\d{2}:\d{2}$"
DEFAULT_HOUR = 12


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def tokens(c: Column) -> Column:
    """Split a string on runs of white space; null and empty give []."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def strip(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE_PATTERN, "")


def parse_hour(c: Column) -> Column:
    """Hour of `M/D/YYYY h:mm:ss AM` or `YYYY-MM-DDTHH:MM:SS`; 12 otherwise.

    The calendar check uses Spark's strict parser; the hour itself is read
    from the text so that no session time zone can shift it.
    """
    t = F.coalesce(c, F.lit(""))
    us_ok = F.try_to_timestamp(t, F.lit(US_TIME_FORMAT)).isNotNull() & t.rlike(US_TIME_PATTERN)
    iso_ok = F.try_to_timestamp(t, F.lit(ISO_TIME_FORMAT)).isNotNull() & t.rlike(ISO_TIME_PATTERN)
    h12 = F.regexp_extract(t, US_TIME_PATTERN, 1).try_cast("int")
    pm = F.regexp_extract(t, US_TIME_PATTERN, 2) == F.lit("PM")
    us_hour = F.pmod(h12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    iso_hour = F.regexp_extract(t, ISO_TIME_PATTERN, 1).try_cast("int")
    return (
        F.when(us_ok, us_hour)
        .when(iso_ok, iso_hour)
        .otherwise(F.lit(DEFAULT_HOUR))
        .cast("int")
    )


def hour_parses(c: Column) -> Column:
    """True when `parse_hour` reads a real time rather than falling back."""
    t = F.coalesce(c, F.lit(""))
    us_ok = F.try_to_timestamp(t, F.lit(US_TIME_FORMAT)).isNotNull() & t.rlike(US_TIME_PATTERN)
    iso_ok = F.try_to_timestamp(t, F.lit(ISO_TIME_FORMAT)).isNotNull() & t.rlike(ISO_TIME_PATTERN)
    return us_ok | iso_ok


def utc_hour(ts: Column) -> Column:
    """UTC hour of a timestamp, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_week_start(ts: Column) -> Column:
    """Monday (UTC) of the Monday-to-Sunday week holding `ts`."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    # 1970-01-05, day 4 of the epoch, was a Monday.
    return F.date_from_unix_date(day - F.pmod(day - F.lit(4), F.lit(7)))


# ---------------------------------------------------------------- vectors


def zeros(d: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("double"), d)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v
    )


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def normalize(a: Column) -> Column:
    """x / |x|; a zero vector stays zero."""
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda x: x / n)).otherwise(F.transform(a, lambda x: x * 0.0))


def all_zero(a: Column) -> Column:
    return F.forall(a, lambda x: x == 0.0)


def sum_vectors(c: Column, d: int) -> Column:
    """Aggregate: element-wise sum of fixed-width arrays, one `sum` per slot.

    Plain `sum` aggregates combine map-side, so a reader or arm holding a
    large share of the rows costs no more than any other.
    """
    return F.array(*[F.sum(c[i]).cast("double") for i in range(d)])


def round9(c: Column) -> Column:
    return F.round(c, 9)


# ------------------------------------------------------------- statistics

_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF by Abramowitz and Stegun 26.2.17 (error < 7.5e-8)."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * x)
    poly = t * (
        F.lit(_AS_B[0])
        + t * (F.lit(_AS_B[1]) + t * (F.lit(_AS_B[2]) + t * (F.lit(_AS_B[3]) + t * F.lit(_AS_B[4]))))
    )
    upper = F.exp(-x * x / 2.0) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


def hashed_uniform(seed: int, key: Column, salt: str = "") -> Column:
    """Uniform in (0, 1) from md5 of `seed:salt:key`.

    Unlike `rand(seed)` it depends only on the key, never on partitioning.
    """
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    text = F.concat(F.lit(prefix), key.cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (word + F.lit(0.5)) / F.lit(2.0**32)
