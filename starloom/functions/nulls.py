"""Missing-value expressions.

Spark counts NaN as a value; the feed's profiles and checks treat a NaN double
as missing, since a NaN amount or coordinate is a missing measurement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that CSV feed files use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NaN", "None", "#N/A")


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is null or, for a floating type, NaN."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """The double with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def usable_amount(c: Column) -> Column:
    """An amount that takes part in sums and means: neither null nor NaN."""
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def missing_flags(df: DataFrame, columns: list[str] | None = None) -> dict[str, Column]:
    """One is-missing expression per column, chosen by the column's type."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: is_missing(F.col(c), types[c]) for c in cols}


def token_to_null(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text with missing-value tokens turned into null; other text unchanged."""
    return F.when(~c.isin(*tokens), c)
