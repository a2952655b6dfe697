"""Scalar column expressions used across the operators."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Average lengths used to turn day counts into whole years and months.
DAYS_PER_YEAR = 365.2425
DAYS_PER_MONTH = 30.436875


def col(name: str) -> Column:
    """A column by exact name; dots, spaces and hyphens are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column, data_type=None) -> Column:
    """NaN becomes null for floating columns; other types pass through."""
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def is_iso_date_text(text: Column) -> Column:
    """True when the whole text is ``yyyy-MM-dd`` and names a real date.

    Null text gives null. Leading or trailing blanks, other separators,
    month 13 or 31 February all give false.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return (
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == text)
    )


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything malformed becomes null."""
    return F.when(is_iso_date_text(text), F.try_to_date(text, "yyyy-MM-dd"))


def tenure_years(start: Column, end: Column) -> Column:
    """Whole average-length years from ``start`` to ``end``, toward zero."""
    return (F.datediff(end, start) / F.lit(DAYS_PER_YEAR)).cast("int")


def months_from(ref: Column, date: Column, until: bool = False) -> Column:
    """Whole average-length months from ``date`` to ``ref``, toward zero.

    With ``until`` the sign is flipped, giving months remaining until a
    future date.
    """
    months = (F.datediff(ref, date) / F.lit(DAYS_PER_MONTH)).cast("int")
    return -months if until else months


def log10p1(c: Column) -> Column:
    """``log10(x + 1)``; null when ``x + 1 <= 0`` or x is null."""
    return F.when(c + 1 > 0, F.log10(c + 1))


def binary_flag(c: Column, true_value: str = "t", false_value: str = "f") -> Column:
    """Exact-text recode to 1/0; any other text (or null) becomes null."""
    return F.when(c == true_value, F.lit(1)).when(c == false_value, F.lit(0)).cast("int")


def map_values(c: Column, mapping: Mapping) -> Column:
    """Dictionary recode; unmapped values become null."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), c)


def md5_uniform(*parts: Column | str) -> Column:
    """Repeatable uniform draw in [0, 1) from the MD5 of the joined text.

    The first 8 hex digits of ``md5(part1 || part2 || ...)`` are read as an
    unsigned 32-bit integer and divided by 2^32. The draw depends only on the
    text, never on partitioning or row order.
    """
    text = F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(float(2 ** 32))


def poisson1_quantile(u: Column, max_k: int = 20) -> Column:
    """Smallest w >= 0 with P(Poisson(1) <= w) > u, as an integer column."""
    cdf = 0.0
    expr = None
    for k in range(max_k + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(max_k + 1)).cast("int")
