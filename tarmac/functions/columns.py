"""Column expressions shared by the operators.

All are built from Spark SQL built-ins, so they stay inside whole-stage
code generation and push down wherever Catalyst can push them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import schema as S

MICROS_PER_DAY = 86_400_000_000
TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_flag(c: str | Column, values: Sequence[str] = S.WEEKEND_DAYS) -> Column:
    """1.0 when the value equals one of `values` exactly, else 0.0 (NULL included)."""
    return F.when(col_of(c).isin(list(values)), F.lit(1.0)).otherwise(F.lit(0.0))


def threshold_label(c: str | Column, at: float = 1.0) -> Column:
    """1.0 when the value is at least `at`, else 0.0; NULL gives 0.0, NaN gives 1.0."""
    return F.when(col_of(c) >= F.lit(at), F.lit(1.0)).otherwise(F.lit(0.0))


def delay_band(c: str | Column = S.TARGET) -> Column:
    """Arrival-delay band: early below 0, on time to 15 inclusive, minor to 60, major above.

    NULL stays NULL; NaN sorts above every number, so it is major.
    """
    x = col_of(c)
    return (
        F.when(x < 0, F.lit(S.BAND_EARLY))
        .when(x <= 15, F.lit(S.BAND_ON_TIME))
        .when(x <= 60, F.lit(S.BAND_MINOR))
        .when(x > 60, F.lit(S.BAND_MAJOR))
    )


def precip_band(c: str | Column = "precip_in") -> Column:
    """Daily precipitation band: none, light (to 0.1), moderate (to 0.5), heavy, or unknown."""
    x = col_of(c)
    return (
        F.when(x.isNull() | F.isnan(x) | (x < 0), F.lit("unknown"))
        .when(x == 0, F.lit("none"))
        .when(x <= 0.1, F.lit("light"))
        .when(x <= 0.5, F.lit("moderate"))
        .otherwise(F.lit("heavy"))
    )


def turnaround_band(c: str | Column = "scheduled_Turnarnd") -> Column:
    """Scheduled ground time band in minutes, on the cut points the turnaround flags use
    (45, 60, 90, 120, 180); NULL, NaN or negative is 'unknown'."""
    x = col_of(c)
    return (
        F.when(x.isNull() | F.isnan(x) | (x < 0), F.lit("unknown"))
        .when(x < 45, F.lit("under 45"))
        .when(x < 60, F.lit("45 to 60"))
        .when(x < 90, F.lit("60 to 90"))
        .when(x < 120, F.lit("90 to 120"))
        .when(x < 180, F.lit("120 to 180"))
        .otherwise(F.lit("180 and over"))
    )


def clock_hour(c: str | Column) -> Column:
    """Hour 0-23 of a 'yyyy-MM-dd HH:mm' clock-time string; NULL when it is not one."""
    x = col_of(c)
    hour = F.substring(x, 12, 2).try_cast("int")
    return F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$") & (hour <= 23), hour)


def month_name(c: str | Column = "MONTH") -> Column:
    """Three-letter month name for 1 to 12, '?' for NULL or any other number."""
    names = F.array(*[F.lit(n) for n in S.MONTH_NAMES])
    m = col_of(c)
    return F.when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int"))).otherwise(F.lit("?"))


def is_missing(c: str | Column, floating: bool) -> Column:
    """NULL, or NaN for floating-point columns."""
    x = col_of(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()


def known(c: str | Column) -> Column:
    """Neither NULL nor NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def within(c: str | Column, lo: float, hi: float) -> Column:
    """Open interval lo < x < hi; NULL and NaN are outside."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (x > lo) & (x < hi)


def utc_text(ts: str | Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC, whatever the session time zone.

    Built from the epoch microseconds so no time-zone rule takes part.
    """
    us = F.unix_micros(col_of(ts))
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rem = us - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rem / 3_600_000_000),
        F.floor(rem / 60_000_000) % 60,
        F.floor(rem / 1_000_000) % 60,
        rem % 1_000_000,
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def at_or_after_days(ts: str | Column, day: str | Column, days: int) -> Column:
    """True when `ts` is at or after midnight UTC of `day` + `days`."""
    limit = (F.unix_date(col_of(day)).cast("bigint") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(col_of(ts)) >= limit


def delivery_key(record: str | Column = S.RECORD_KEY, ts: str | Column = S.DELIVERY_TS) -> Column:
    """Text key of one delivery: record id, '-', then the UTC delivery time."""
    return F.concat(col_of(record).cast("string"), F.lit("-"), utc_text(ts))


def keyed_uniform(key: Column, salt: str) -> Column:
    """A number in [0, 1) fixed by the row's key: the first 32 bits of MD5(key + salt) over 2^32.

    Membership decided by it depends only on the row's own values, never on
    partitioning, file layout or row order, and any engine with MD5 can repeat it.
    """
    digest = F.md5(F.concat(key, F.lit(salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def sample_salt(seed: int) -> str:
    return f":sample:{seed}"


def split_salt(seed: int) -> str:
    return f":{seed}"


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the two values differ; NULL versus a value differs, two NULLs or two NaNs are equal."""
    return ~a.eqNullSafe(b)
