"""Parse JSON payloads of economic series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnull,
    json_array_length,
    lit,
    regexp_replace,
    when,
)

from countyweave.sources.files import (
    FILE_COLUMNS,
    NO_CONTENT,
    UNDECODABLE,
    strip_byte_order_mark,
)

INVALID_JSON = "invalid_json"
NO_OBSERVATIONS = "no_observations"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Parse elements as strings first, so that one malformed element doesn't null out the whole array.
_ENVELOPE_SCHEMA = "document struct<observations: array<string>>, read_to_end boolean"
# A string starting with a brace would be mistaken for an object. It can't be a date or number, so prefixing is safe.
_OBJECT_LIKE_STRING_PATTERN = r'"(?=(?:\s|\\[nrt]|\\u00[02].)*+(?:\{|\\u007[bB]))'


def parse_series(files: DataFrame) -> DataFrame:
    """Explode each payload's ``observations`` into one row per element, with a 1-based ``position``.

    ``obs_date`` and ``obs_value`` are strings, as in the raw table, and ``series_id`` is the file's label.
    """
    json_text = regexp_replace(
        expr("try_validate_utf8(string(file_bytes))"), _OBJECT_LIKE_STRING_PATTERN, '"_'
    )
    # from_json ignores trailing content. Only a single value is valid both as an object member and inside an array.
    is_single_value = json_array_length(
        concat(lit("["), col("file_bytes").cast("string"), lit("]"))
    ).eqNullSafe(1)
    envelope = concat(lit('{"document": '), json_text, lit(', "read_to_end": true}'))
    parsed_df = strip_byte_order_mark(files).withColumn(
        "payload", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    reason = (
        when(isnull("file_bytes"), NO_CONTENT)
        .when(isnull("payload"), UNDECODABLE)
        .when(isnull("payload.read_to_end") | ~is_single_value, INVALID_JSON)
        .when(isnull("payload.document.observations"), NO_OBSERVATIONS)
    )
    explode_expr = "posexplode_outer(if(reason IS NULL, payload.document.observations, NULL)) AS (offset, element)"
    return (
        parsed_df.withColumn("reason", reason)
        .selectExpr(*FILE_COLUMNS, "reason", explode_expr)
        .filter("reason IS NOT NULL OR offset IS NOT NULL")
        .selectExpr(
            *FILE_COLUMNS,
            "reason",
            "offset + 1 AS position",
            "file_label AS series_id",
            "json_tuple(element, 'date', 'value') AS (obs_date, obs_value)",
        )
    )
