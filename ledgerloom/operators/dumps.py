"""Validate a document dump line by line, so a corrupt line does not affect the others.

Each line is parsed once, into a VARIANT. Unlike reading with an explicit schema, this preserves the
JSON type of every value and any fields that are not in the schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from ledgerloom.functions.literals import string_array_literal
from ledgerloom.functions.numbers import is_finite
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.operators.statements import describe_documents
from ledgerloom.schemas import DATE, DOUBLE, INPUT_SCHEMAS, STRING

_DOCUMENT_SCHEMA = INPUT_SCHEMAS["raw_statements"]
_JSON_OBJECT_TYPE = "map<string, variant>"
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the raw document columns and add a validation ``status``.

    - ``malformed``: not exactly one JSON object in valid UTF-8, or an object with duplicate keys.
      All parsed columns are null.
    - ``bad_field``: the columns in ``bad_fields`` have a wrong type or an out-of-range value. Only
      ``seq`` is populated, provided it is valid itself.
    - ``ok``: missing fields are null. ``unknown_fields`` has the sorted names not in the schema.

    Field names are case-sensitive, and types are not coerced: ``"1"`` is not a number.
    """
    parsed = with_columns_evaluated_once(
        lines, _fields=_parse_single_object(F.col("line"))
    )
    type_errors = (
        F.when(~_matches_type(_field(field.name), field.dataType), field.name)
        for field in _DOCUMENT_SCHEMA
    )
    checked = with_columns_evaluated_once(
        parsed, bad_fields=F.array_compact(F.array(*type_errors))
    )
    status = (
        F.when(F.col("_fields").isNull(), "malformed")
        .when(F.size("bad_fields") > 0, "bad_field")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"

    def cast_field(name: str) -> Column:
        should_keep = ~F.array_contains("bad_fields", name) if name == "seq" else is_ok
        return F.when(
            should_keep, _field(name).try_cast(_DOCUMENT_SCHEMA[name].dataType)
        ).alias(name)

    unknown_names = F.sort_array(
        F.array_except(
            F.map_keys("_fields"), string_array_literal(_DOCUMENT_SCHEMA.names)
        )
    )
    return checked.withColumn("status", status).select(
        *lines.columns,
        "status",
        "bad_fields",
        F.when(is_ok, unknown_names).alias("unknown_fields"),
        *map(cast_field, _DOCUMENT_SCHEMA.names),
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Summarise how each line would load: its status, unknown fields and document size."""
    described = describe_documents(validate_lines(lines.select("line")))
    header_cols = [
        name for name in _DOCUMENT_SCHEMA.names if name not in ("seq", "data")
    ]
    unknown_names = F.array_join("unknown_fields", ",").alias("unknown_fields")
    return described.select(
        "seq", "status", unknown_names, *header_cols, "n_labels", "n_tokens"
    )


def dump_rejects(validated: DataFrame) -> DataFrame:
    """Convert invalid lines to reject records that include the full line text."""
    invalid_lines = validated.filter(F.col("status") != "ok")
    return to_rejects(
        invalid_lines, "load_dump", F.col("status"), detail=F.make_valid_utf8("line")
    )


def unknown_fields(validated: DataFrame) -> DataFrame:
    """Return the valid-document count and first ``seq`` for each ``field`` not in the schema."""
    return (
        validated.select("seq", F.explode("unknown_fields").alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("n_documents"), F.min("seq").alias("first_seq"))
    )


def count_lines(validated: DataFrame) -> DataFrame:
    """Count total and invalid lines per ``file``."""
    n_bad_lines = F.count_if(F.col("status") != "ok").alias("n_bad_lines")
    return validated.groupBy("file").agg(F.count("*").alias("n_lines"), n_bad_lines)


def _parse_single_object(line: Column) -> Column:
    """Parse a line into a map of fields, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value. To detect trailing content, the line is wrapped in
    an array with its own hash as a sentinel, which the line itself cannot contain. The line was
    fully parsed only if the sentinel is the second element.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_object(json_array: Column) -> Column:
        is_valid = F.is_valid_utf8(line) & (
            F.try_variant_get(json_array, "$[1]", "string") == sentinel
        )
        return F.when(
            is_valid, F.try_variant_get(json_array, "$[0]", _JSON_OBJECT_TYPE)
        )

    return F.transform(F.array(wrapped), extract_object)[0]


def _field(name: str) -> Column:
    return F.col("_fields")[name]


def _matches_type(value: Column, data_type: DataType) -> Column:
    """Check that a VARIANT matches ``data_type`` without coercion. Return null if it is missing."""
    actual_type = F.schema_of_variant(value)
    cast_value = value.try_cast(data_type)
    if isinstance(data_type, MapType):
        map_values = F.map_values(value.try_cast(_JSON_OBJECT_TYPE))
        is_valid = F.forall(
            map_values,
            lambda x: F.schema_of_variant(x).isin(
                "ARRAY<STRING>", "ARRAY<VOID>", "VOID"
            ),
        )
    elif data_type == STRING:
        is_valid = actual_type == "STRING"
    elif data_type == DATE:
        is_valid = (
            value.try_cast("string").rlike(_ISO_DATE_PATTERN) & cast_value.isNotNull()
        )
    elif data_type == DOUBLE:
        is_valid = actual_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)") & is_finite(
            cast_value
        )
    else:
        is_valid = (actual_type == "BIGINT") & cast_value.isNotNull()
    return (actual_type == "VOID") | is_valid.eqNullSafe(True)
