"""Parse raw CSV lines into typed records, with a rejection reason for each malformed line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from riskloom.functions.parsing import (
    UTC_TIME,
    full_match,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from riskloom.operators.ordering import SortedRows
from riskloom.sources.tables import CSV_DIALECT

# Matches one field: an opening quote must be closed, and the field then runs to the next comma.
# Possessive quantifiers prevent backtracking on long or malformed lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to ``read_text`` output, continuous across each file's blocks."""
    sorted_lines = SortedRows.of(lines, ["block", "line_id"], ["file_name"])
    numbered = sorted_lines.with_running_sums(line_no=F.lit(1)).rows
    return numbered.select("line_id", "file_name", "line_no", "line_text")


def parse_csv_lines(
    lines: DataFrame, schema: StructType, header: str | None = None
) -> DataFrame:
    """Drop header lines and parse ``line_text`` into the schema's columns.

    For a malformed line, ``refusal`` holds the rejection reason and all fields are null. In a valid
    record, an empty or unparseable field is null and does not affect the others. ``header``
    defaults to the schema's comma-separated field names.
    """
    line = F.col("line_text")
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    fields = F.when(
        F.col("refusal").isNull(), F.from_csv(line, string_schema, CSV_DIALECT)
    )
    typed = {
        field.name: _cast_field(F.col("_fields")[field.name], field.dataType)
        for field in schema
    }
    return (
        lines.filter(~line.eqNullSafe(header or ",".join(schema.names)))
        .withColumn("refusal", _rejection_reason(line, len(schema)))
        .withColumn("_fields", fields)
        .withColumns(typed)
        .drop("_fields")
    )


def _rejection_reason(line: Column, field_count: int) -> Column:
    return (
        F.when(full_match(line, rf"{_FIELD}(?:,{_FIELD}){{{field_count - 1}}}"), None)
        .when(line.isNull(), "no text")
        .when(full_match(line, rf"{_FIELD}(?:,{_FIELD})*+"), "wrong number of fields")
        .otherwise("open quote")
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    if isinstance(data_type, DoubleType):
        return parse_number(field)
    if isinstance(data_type, IntegralType):
        return parse_integer(field, data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(field, UTC_TIME)
    raise TypeError(f"Cannot read a CSV field as {data_type.simpleString()}")
