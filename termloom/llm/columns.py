"""Shared column expressions, and helpers that keep input columns separate from an operator's intermediate columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
)


def whole_text(text: Column | str = "text") -> Column:
    """Sanitise text for executor code: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def byte_count(text: Column | str = "text") -> Column:
    """Return the length of the text in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words delimited by ASCII whitespace, or 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, overwriting any input columns of the same name."""
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)), result_cols, col("row")
    )
    return packed_df.select(row.alias("row")).select("row.*")
