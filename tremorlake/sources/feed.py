"""Parse feed service responses into validated documents."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    forall,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tremorlake.functions.text import strip
from tremorlake.operators.ranking import latest_per_key
from tremorlake.schemas import BIGINT, DOCUMENT_SCHEMA, STRING, record

HTTP_OK = 200

_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The only string field that the feed may also send as a number.
_STATUS_FIELD_PATH = ("metadata", "status")


def parse_bodies(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Add `document`: the body parsed with `schema`, or null unless it is one complete JSON object."""
    # The parser stops after the first value. Wrapping the body makes trailing text an error too,
    # and the `seal` hash verifies that the body did not close the wrapper itself.
    wrapper_schema = record(
        {"values": ArrayType(schema), "seal": BIGINT, _CORRUPT_RECORD_COLUMN: STRING}
    )
    body_hash = xxhash64("body")
    wrapped_json = concat(
        lit('{"values":['), "body", format_string('],"seal":%d}', body_hash)
    )
    parse_expr = from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    parsed = col("_parsed")
    is_valid = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (parsed["seal"] == body_hash)
        & (size(parsed["values"]) == 1)
    )
    return (
        responses_df.withColumn("_parsed", _evaluate_once(parse_expr))
        .withColumn("document", when(is_valid, get(parsed["values"], 0)))
        .drop("_parsed")
    )


def parse_documents(responses_df: DataFrame) -> DataFrame:
    """Add the schema validation flag `fits` and, for valid bodies, `document` and `feature_count`.

    A body is valid if it is one JSON object whose known fields are absent, null or of their declared
    type. Spark coerces any value to a string, so string fields are parsed as variants and checked.
    """
    document = col("document")
    variant_schema = _replace_strings_with_variants(DOCUMENT_SCHEMA)
    is_valid = col("fits")
    has_valid_types = _variants_are_text(
        document, variant_schema
    ) & _status_is_text_or_number(document)
    return (
        parse_bodies(responses_df, variant_schema)
        .withColumn("fits", _evaluate_once(document.isNotNull() & has_valid_types))
        .withColumn(
            "feature_count",
            when(is_valid, array_size(document["features"])).cast(BIGINT),
        )
        .withColumn("document", when(is_valid, document.cast(DOCUMENT_SCHEMA)))
    )


def with_verdict(responses_df: DataFrame) -> DataFrame:
    """Parse the bodies and add `verdict` (why each can or cannot be loaded) and a `usable` flag."""
    is_blank = col("body").isNull() | (strip("body") == "")
    verdict = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(~col("fits"), when(is_blank, "empty_body").otherwise("malformed"))
        .when(col("feature_count").isNull(), "no_features")
        .when(col("feature_count") == 0, "no_events")
        .otherwise("ok")
    )
    classified_df = parse_documents(responses_df).withColumn("verdict", verdict)
    return classified_df.withColumn("usable", col("verdict").isin("no_events", "ok"))


def get_usable_documents(responses_df: DataFrame) -> DataFrame:
    """Return the parsed responses with status 200 and a valid body that has a features array."""
    successful_df = responses_df.filter(col("http_status") == HTTP_OK)
    return parse_documents(successful_df).filter(col("feature_count").isNotNull())


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest response for each request."""
    return latest_per_key(responses_df, ["request_id"], ["response_id"])


def select_final_responses(responses_df: DataFrame) -> DataFrame:
    """Return each request's latest usable response, or else its latest failure, with its verdict."""
    return latest_per_key(
        with_verdict(responses_df), ["request_id"], ["usable", "response_id"]
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Catalyst does not inline it into later filters."""
    return explode(array(expr))


def _replace_strings_with_variants(
    data_type: DataType, path: tuple[str, ...] = ()
) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            {
                f.name: _replace_strings_with_variants(f.dataType, (*path, f.name))
                for f in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType, path))
    return (
        VariantType()
        if data_type == STRING and path != _STATUS_FIELD_PATH
        else data_type
    )


def _variants_are_text(value: Column, data_type: DataType) -> Column:
    """Check that every variant nested in `value` is a string or null."""
    if isinstance(data_type, StructType):
        variant_fields = (
            field for field in data_type if "variant" in field.dataType.simpleString()
        )
        return reduce(
            and_,
            (_variants_are_text(value[f.name], f.dataType) for f in variant_fields),
        )
    if isinstance(data_type, ArrayType):
        all_elements_valid = forall(
            value, lambda element: _variants_are_text(element, data_type.elementType)
        )
        return value.isNull() | all_elements_valid
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _status_is_text_or_number(document: Column) -> Column:
    """Validate the JSON type of the status, which is parsed as a string to preserve a number's digits.

    The body is reparsed for the actual type only if the status looks like a boolean, array or object.
    """
    is_ambiguous = document["metadata"]["status"].rlike(r"^(true|false|\[|\{)")
    raw_status = try_variant_get(try_parse_json("body"), "$.metadata.status", "variant")
    return when(
        is_ambiguous, schema_of_variant(raw_status).eqNullSafe("STRING")
    ).otherwise(True)
