"""Schema validation of JSON scoring requests, for batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from riskloom.functions.parsing import JSON_NUMBER, parse_finite_double
from riskloom.schema import REQUEST_PAYLOAD

VALID = "valid"
INVALID = "invalid"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_FIELD = "_seal"


def validate_requests(
    requests: DataFrame,
    schema: StructType = REQUEST_PAYLOAD,
    payload_col: str = "payload",
) -> DataFrame:
    """Add the schema's fields as columns, a ``verdict`` and lists of fields that fail validation.

    A numeric field accepts a finite JSON number or a string containing exactly one; integer fields
    also require a whole number. A string field accepts only a JSON string, so that a category code
    is not mistaken for a category name. ``missing_fields`` lists absent or null fields, and
    ``invalid_fields`` lists those with invalid values. Both are null for a malformed payload,
    meaning anything other than a single JSON object.
    """
    raw_fields = F.col("_members")
    raw_values = F.array(*(raw_fields[name] for name in schema.names))
    typed_cols = {
        field.name: _cast_field(F.col(payload_col), F.col("_numbers")[index], field)
        for index, field in enumerate(schema)
    }

    def list_failed_fields(has_error: Callable[[str], Column]) -> Column:
        names = (F.when(has_error(name), name) for name in sorted(schema.names))
        return F.when(raw_fields.isNotNull(), F.concat_ws(",", *names))

    error_cols = {
        "missing_fields": list_failed_fields(lambda name: raw_fields[name].isNull()),
        "invalid_fields": list_failed_fields(
            lambda name: raw_fields[name].isNotNull() & F.isnull(name)
        ),
    }
    status = F.when(raw_fields.isNull(), MALFORMED).when(
        F.concat(*error_cols) == "", VALID
    )
    return (
        requests.withColumn("_parsed", _parse_with_sentinel(F.col(payload_col), schema))
        .withColumn(
            "_members", _extract_single_object(F.col("_parsed"), F.col(payload_col))
        )
        .withColumn(
            "_numbers",
            F.transform(
                raw_values, lambda text: parse_finite_double(text, JSON_NUMBER)
            ),
        )
        .withColumns(typed_cols)
        .withColumns(error_cols)
        # Predicate pushdown inlines a projection's expressions, which here would parse each
        # payload dozens of times. Spark does not push down filters on the output of explode.
        .withColumn("verdict", F.explode(F.array(status.otherwise(INVALID))))
        .drop("_parsed", "_members", "_numbers")
    )


def rejection_reason() -> Column:
    """Build a readable rejection reason for ``validate_requests`` output; null if valid."""
    error_messages = [
        F.when(
            F.col(f"{error_type}_fields") != "",
            F.concat(F.lit(f"{error_type}: "), f"{error_type}_fields"),
        )
        for error_type in ("missing", "invalid")
    ]
    return F.when(F.col("verdict") == MALFORMED, "not one JSON object").when(
        F.col("verdict") == INVALID, F.concat_ws("; ", *error_messages)
    )


def _parse_with_sentinel(payload: Column, schema: StructType) -> Column:
    """Parse ``{"items": [payload, sentinel]}``, reading every payload field as a string.

    ``from_json`` stops after the first value and would accept ``{...} junk``. The sentinel holds
    the payload's hash, so it is the second item only if the payload is exactly one value. The
    parser also continues past some syntax errors, which it reports in the corrupt record column
    ``damaged``.
    """
    fields_ddl = ", ".join(
        f"`{name}` string" for name in [*schema.names, _SENTINEL_FIELD]
    )
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), F.md5(payload), F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['), payload, F.lit(","), sentinel, F.lit("]}")
    )
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_object(parsed: Column, payload: Column) -> Column:
    sentinel_matches = F.get(parsed["items"], 1)[_SENTINEL_FIELD] == F.md5(payload)
    return F.when(
        parsed["damaged"].isNull() & sentinel_matches, F.get(parsed["items"], 0)
    )


def _cast_field(payload: Column, number: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        variant = F.try_variant_get(
            F.try_parse_json(payload), f"$['{field.name}']", "variant"
        )
        return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
    is_integer = F.rint(number) == number
    return (
        F.when(is_integer, number)
        if isinstance(field.dataType, IntegralType)
        else number
    )
