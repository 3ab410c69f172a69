"""Column expressions shared by the text operators. All run in the JVM, without Python UDFs."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, this matches only the space character and ASCII codes 9 to 13.
WHITESPACE = r"\s"


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"{WHITESPACE}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of an expensive struct expression as columns, replacing any with the same name.

    The struct is passed through a single-row ``explode`` as an optimization barrier. Otherwise the
    optimizer would inline the expression into every downstream filter and re-evaluate it there.
    """
    temp_name = f"record_{uuid.uuid4().hex}"
    exploded_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return exploded_df.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)
