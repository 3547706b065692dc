"""Record filters and projections over the common record layout.

All of them are narrow (no shuffle). Filters on stored columns with literal values reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from textlens.functions.time import TIME_DIVISIONS, bucket, day_range_condition

QUALITY_FLAGS = (
    "has_personalization",
    "implausible_use_count",
    "possible_retry",
    "possible_entire_model",
    "possible_personalization",
    "possible_corruption",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quality_ok(flags: Sequence[str] = QUALITY_FLAGS) -> Column:
    """True when every flag is false; a null flag counts as bad."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == F.lit(False))
    return cond


def filter_quality(df: DataFrame, flags: Sequence[str] = QUALITY_FLAGS) -> DataFrame:
    return df.where(quality_ok(flags))


def filter_time_range(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Keep ``start 00:00 UTC <= ts < (end + 1 day) 00:00 UTC``; a datetime bound is inclusive."""
    return df.where(day_range_condition(ts, start, end))


def field_values_condition(field: Column | str, values: Iterable[str]) -> Column:
    """Equal to a listed value ignoring case, or a ``regex:`` value matching anywhere, ignoring case.
    Null on the path fails."""
    c = _col(field)
    plain = [v.lower() for v in values if not v.startswith("regex:")]
    patterns = [v[len("regex:"):] for v in values if v.startswith("regex:")]
    cond = F.lit(False)
    if plain:
        cond = cond | F.lower(c).isin(plain)
    for p in patterns:
        cond = cond | c.rlike("(?iu)" + p)
    return F.coalesce(cond, F.lit(False))


def filter_field_values(df: DataFrame, field: Column | str, values: Iterable[str]) -> DataFrame:
    return df.where(field_values_condition(field, list(values)))


def geo_radius_condition(
    centres: Iterable[tuple[float, float]],
    radius: float = 0.5,
    location: str = "geo.location",
) -> Column:
    """Planar distance in degrees, boundary included; a null location fails."""
    lat = F.col(f"{location}.latitude").cast("double")
    lon = F.col(f"{location}.longitude").cast("double")
    cond = F.lit(False)
    for clat, clon in centres:
        d2 = F.pow(lat - F.lit(float(clat)), 2) + F.pow(lon - F.lit(float(clon)), 2)
        cond = cond | (d2 <= F.lit(float(radius) ** 2))
    return F.coalesce(cond, F.lit(False))


def filter_geo_radius(df, centres, radius: float = 0.5, location: str = "geo.location") -> DataFrame:
    return df.where(geo_radius_condition(centres, radius, location))


def filter_languages(df: DataFrame, languages: Iterable[str], column: str = "enabled_languages") -> DataFrame:
    """Keep rows whose language array shares an element with the list (exact, case-sensitive)."""
    wanted = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    return df.where(F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False)))


def complete_condition(df: DataFrame, dims: Sequence[Column | str]) -> Column:
    """No dimension is null and no array dimension is empty."""
    cond = F.lit(True)
    types = df.select(*[_col(d) for d in dims]).schema.fields
    for d, field in zip(dims, types):
        c = _col(d)
        cond = cond & c.isNotNull()
        if isinstance(field.dataType, ArrayType):
            cond = cond & (F.size(c) > 0)
    return cond


def filter_complete_dims(df: DataFrame, dims: Sequence[Column | str]) -> DataFrame:
    return df.where(complete_condition(df, dims))


def first_subdivision(path: str = "geo.subdivisions") -> Column:
    """Name of the first subdivision; null when the array is null or empty."""
    return F.get(F.col(path), 0)["name"]


def joined_languages(column: str = "enabled_languages") -> Column:
    return F.array_join(F.col(column), ",")


def time_buckets(df: DataFrame, ts: str = "ts", divisions: Sequence[str] = TIME_DIVISIONS) -> DataFrame:
    """Add one string column per division: day, week (Sunday start), month, year."""
    names = {"days": "day", "weeks": "week", "months": "month", "years": "year"}
    return df.select("*", *[bucket(ts, d).alias(names[d]) for d in divisions])


def project_dims(df: DataFrame, dims: Sequence[tuple[str, Column | str]], keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Named grouping columns from nested paths, in the caller's order, values as stored."""
    return df.select(*keep, *[_col(path).alias(name) for name, path in dims])
