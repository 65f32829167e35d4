"""Parse typed fields from text, recording a rejection reason for each invalid row."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import to_clock_time, to_iso_date, to_us_date
from rollcall.functions.numbers import to_flag, to_integer, to_number
from rollcall.functions.text import empty_as_null, is_blank
from rollcall.operators.columns import with_columns_evaluated_once

REJECTION = "rejection"


@dataclass(frozen=True)
class FieldFormat:
    """A value format: a human-readable description and the function that parses it."""

    description: str
    read: Callable[[Column], Column]

    def fails(self, text: Column) -> Column:
        """Return a predicate for non-blank text that cannot be parsed in this format."""
        return self.read(text).isNull() & ~is_blank(text)


INTEGER = FieldFormat("an integer", to_integer)
NUMBER = FieldFormat("a number", to_number)
FLAG = FieldFormat("yes or no", to_flag)
US_DATE = FieldFormat("a date as M/D/Y", to_us_date)
ISO_DATE = FieldFormat("a date as YYYY-MM-DD", to_iso_date)
CLOCK_TIME = FieldFormat("a time as H:M:S", to_clock_time)


@dataclass(frozen=True, eq=False)
class Field:
    """A typed output column: its source text, its format and whether it is required."""

    source: Column | str
    form: FieldFormat
    required: bool = False

    @property
    def text(self) -> Column:
        """The source as a column."""
        return F.col(self.source) if isinstance(self.source, str) else self.source


def parse_fields(df: DataFrame, **fields: Field) -> DataFrame:
    """Add the typed fields and a ``rejection`` column listing every field that failed to parse.

    Blank text parses to null and is an error only for required fields. ``rejection`` is null for
    valid rows. No rows are dropped.
    """
    parsed_df = with_columns_evaluated_once(
        df, {f"_{name}": field.form.read(field.text) for name, field in fields.items()}
    )
    values = {name: F.col(f"_{name}") for name in fields}
    errors = [
        _parse_error_message(name, field, values[name])
        for name, field in fields.items()
    ]
    rejection = F.when(F.coalesce(*errors).isNotNull(), F.concat_ws("; ", *errors))
    return parsed_df.withColumns({**values, REJECTION: rejection}).drop(
        *[f"_{name}" for name in fields]
    )


def _parse_error_message(name: str, field: Field, value: Column) -> Column:
    is_invalid = (
        value.isNull() if field.required else value.isNull() & ~is_blank(field.text)
    )
    return F.when(is_invalid, f"{name} is not {field.form.description}")


def copy_text_columns(df: DataFrame, sources: dict[str, Column | str]) -> DataFrame:
    """Copy text columns to new names, with empty strings as null. Uses one projection, so names can be swapped."""
    return df.withColumns(
        {name: empty_as_null(source) for name, source in sources.items()}
    )


def reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows matching the condition as rejected, preserving any existing rejection reason."""
    rejection = F.when(condition, reason)
    return df.withColumn(
        REJECTION,
        F.coalesce(REJECTION, rejection) if REJECTION in df.columns else rejection,
    )
