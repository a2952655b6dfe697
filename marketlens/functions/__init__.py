"""Column-level functions: quoting, parsing, recoding and repeatable draws.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from marketlens.functions.columns import (
    binary_flag,
    col,
    is_iso_date_text,
    log10p1,
    map_values,
    md5_uniform,
    months_from,
    nan_to_null,
    poisson1_quantile,
    strict_date,
    tenure_years,
)

__all__ = [
    "binary_flag",
    "col",
    "is_iso_date_text",
    "log10p1",
    "map_values",
    "md5_uniform",
    "months_from",
    "nan_to_null",
    "poisson1_quantile",
    "strict_date",
    "tenure_years",
]
