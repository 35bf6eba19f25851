"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_HEX_DIGITS = 32


def null_to_empty(value: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(""))


def has_words(text: Column | str) -> Column:
    """Return whether the text contains anything other than ASCII whitespace (false for null)."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def text_key(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, _KEY_HEX_DIGITS))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, or the empty string if it has none."""
    return F.lower(
        F.regexp_extract(null_to_empty(url), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, nesting the input columns in a ``row`` struct to avoid collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in temp_columns.items())
    )


def unpack(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo ``pack``. Each result column replaces the column of the same name, or is appended."""
    row = F.col("row")
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): row[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return df.select(*columns.values())
