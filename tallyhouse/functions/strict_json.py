"""Strict JSON parsing that accepts exactly one object matching the schema.

By default, `from_json` ignores content after the first value and accepts single quotes and `NaN`,
so the input is wrapped in an envelope that is valid only if it contains exactly one value.
`from_json` also coerces any value in a string field to a string, which `is_coerced_string` detects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, size, when, xxhash64

from tallyhouse.functions.evaluation import with_columns_once

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches the start of a value coerced to a string. Numbers that overflow a double are quoted.
NON_STRING_JSON_PATTERN = r'^([-0-9"\[{]|true\z|false\z)'


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, null unless the input is one JSON object.

    A number, array or object that does not match its type in `schema` also yields null.
    """
    envelope_df = df.withColumn(output_col, _parse_in_envelope(json_col, schema))
    return with_columns_once(
        envelope_df, {output_col: _unwrap_envelope(col(output_col), json_col)}
    )


def is_json_object(json_col: str) -> Column:
    """Check whether a string column holds exactly one JSON object, regardless of its fields."""
    return _unwrap_envelope(
        _parse_in_envelope(json_col, "any_member string"), json_col
    ).isNotNull()


def is_json_string(json_col: str, path: str) -> Column:
    """Check whether the value at a path such as `a[0].b` is a JSON string. Reparses the input."""
    segments = path.replace("[", ".").replace("]", "").split(".")
    # Read only the target value as a variant, the only type that preserves the original JSON type.
    schema = "variant"
    for segment in reversed(segments):
        schema = (
            f"array<{schema}>"
            if segment.isdigit()
            else f"struct<`{segment}`: {schema}>"
        )
    value_sql = f"from_json({json_col}, '{schema}')"
    for segment in segments:
        value_sql = (
            f"get({value_sql}, {segment})"
            if segment.isdigit()
            else f"{value_sql}.`{segment}`"
        )
    return expr(f"schema_of_variant({value_sql}) <=> 'STRING'")


def is_coerced_string(value: Column, json_col: str, path: str) -> Column:
    """Check whether a parsed string was coerced from a non-string value at `path` in `json_col`.

    Only the rare strings that resemble another JSON type require a second parse.
    """
    return when(
        value.rlike(NON_STRING_JSON_PATTERN), ~is_json_string(json_col, path)
    ).otherwise(False)


def _parse_in_envelope(json_col: str, schema: str) -> Column:
    # `seal` is a hash of the input, so input that closes the envelope early cannot forge it.
    envelope = expr(
        f"""concat('{{"items":[', {json_col}, '],"seal":', xxhash64({json_col}), '}}')"""
    )
    envelope_schema = f"items array<struct<{schema}>>, seal bigint, corrupt string"
    return from_json(envelope, envelope_schema, STRICT_OPTIONS)


def _unwrap_envelope(envelope: Column, json_col: str) -> Column:
    is_valid = envelope.corrupt.isNull() & (envelope.seal == xxhash64(json_col))
    return when(is_valid & (size(envelope.items) == 1), get(envelope.items, 0))
