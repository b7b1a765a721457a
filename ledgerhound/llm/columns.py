"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside an array lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names.

    The struct passes through a generator so that a downstream filter cannot make Spark recompute it.
    """
    nested_df = df.select(
        F.struct("*").alias("row"), F.explode(F.array(struct_col)).alias("findings")
    )
    return unpack_row(nested_df.select("row", "findings.*"))


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct into columns, skipping fields whose names collide with other columns."""
    added_cols = df.drop("row").columns
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )
