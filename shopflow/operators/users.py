"""User cleaning: full name, city and zip code, normalised contact text.

All projections, no shuffle: repeated ids are kept, as the source keeps them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower_strip, strip_space
from ..functions.times import load_stamp
from .products import POSITION

# Text written for a missing part of a name, as the source's formatting does.
MISSING_NAME_PART = "None"


def full_name(name: Column | str = "name") -> Column:
    """First name, one space, last name; a missing part reads ``None``.

    No trimming or case change. Null when the whole name is null.
    """
    n = F.col(name) if isinstance(name, str) else name

    def part(field: str) -> Column:
        return F.coalesce(n[field], F.lit(MISSING_NAME_PART))

    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(part("firstname"), F.lit(" "), part("lastname"))
    )


def flatten_user(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, full name, and city and zip code as delivered."""
    return df.select(
        position,
        "id",
        full_name("name").alias("full_name"),
        F.col("address.city").alias("city"),
        F.col("address.zipcode").alias("zipcode"),
    )


def normalize_user_text(df: DataFrame, position: str = POSITION) -> DataFrame:
    """Per row: position, id, lower-cased and stripped email, stripped username."""
    return df.select(
        position,
        "id",
        lower_strip("email").alias("email"),
        strip_space("username").alias("username"),
    )


_RAW_USER_COLUMNS = ("address", "id", "email", "username", "password", "name", "phone", "__v")


def clean_users(
    df: DataFrame,
    loaded_at: dt.datetime | str | None = None,
    position: str | list[str] | None = POSITION,
) -> DataFrame:
    """Clean raw user records, one output row per input row.

    ``full_name`` from the name; ``city`` and ``zipcode`` from the address
    exactly as delivered; email lower-cased then stripped; username stripped;
    one load time. ``name``, ``address``, ``__v`` and the position column are
    dropped; other unknown columns pass through after ``phone``.
    """
    order = [] if position is None else ([position] if isinstance(position, str) else position)
    extras = [c for c in df.columns if c not in _RAW_USER_COLUMNS and c not in order]
    return df.select(
        "id",
        lower_strip("email").alias("email"),
        strip_space("username").alias("username"),
        "password",
        "phone",
        *extras,
        full_name("name").alias("full_name"),
        F.col("address.city").alias("city"),
        F.col("address.zipcode").alias("zipcode"),
        load_stamp(loaded_at).alias("loaded_at"),
    )
