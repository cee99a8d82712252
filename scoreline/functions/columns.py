"""Built-in column expressions; everything here compiles to JVM code."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def member(column: Column | str, names: Iterable[str] | Column) -> Column:
    """Two-valued membership: false, never null, when the value is missing.

    Names compare exactly, spaces and case included.
    """
    col = F.col(column) if isinstance(column, str) else column
    test = col.isin(list(names)) if not isinstance(names, Column) else names
    return F.coalesce(test, F.lit(False))


def home_flag(home_away: Column | str = "home_away") -> Column:
    """True exactly when the side is listed as ``home``; null reads as false."""
    col = F.col(home_away) if isinstance(home_away, str) else home_away
    return col.eqNullSafe("home")


def result_label(own: Column | str, other: Column | str) -> Column:
    """``win``, ``draw`` or ``loss`` by comparing the two scores; null if either is null."""
    a = F.col(own) if isinstance(own, str) else own
    b = F.col(other) if isinstance(other, str) else other
    return F.when(a > b, "win").when(a == b, "draw").when(a < b, "loss")


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """A repeatable uniform number in (0, 1) per row.

    It is a hash of the seed, a salt naming its use and the row key, so it does
    not depend on row order or partitioning, unlike ``rand``.  Different salts
    give independent numbers for the same row.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def normal_draw(seed: int, salt: str, mean: Column, sd: Column, *key: Column | str) -> Column:
    """A repeatable draw from normal(mean, sd) per row, by the Box-Muller transform."""
    u1 = uniform(seed, f"{salt}:radius", *key)
    u2 = uniform(seed, f"{salt}:angle", *key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return mean + sd * z


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))
