"""Validate positional string fields against a schema and cast them to typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, get, when
from pyspark.sql.types import DataType, IntegralType, StructType

from tallyrank.functions.text import parse_long


def check_schema(df: DataFrame, fields_col: str, schema: StructType | str) -> DataFrame:
    """Add one typed column per ``schema`` field, read by position from the array ``fields_col``.

    Also adds a ``problem`` column with the first validation error, or null for a valid row.
    Integers must be an optional sign plus ASCII digits; other types follow Spark's casts.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    has_expected_length = array_size(fields_col).eqNullSafe(len(schema))
    validation_error = when(~has_expected_length, f"expected {len(schema)} fields")
    columns = {}
    for position, field in enumerate(schema):
        raw_value = get(fields_col, position)
        columns[field.name] = typed_value = _try_cast(raw_value, field.dataType)
        if not field.nullable:
            validation_error = validation_error.when(
                raw_value.isNull(), f"{field.name} is null"
            )
        cast_error = f"{field.name} is not a {field.dataType.simpleString()}"
        validation_error = validation_error.when(
            raw_value.isNotNull() & typed_value.isNull(), cast_error
        )
    return df.withColumns({**columns, "problem": validation_error})


def _try_cast(raw_value: Column, data_type: DataType) -> Column:
    return (
        parse_long(raw_value) if isinstance(data_type, IntegralType) else raw_value
    ).try_cast(data_type)
