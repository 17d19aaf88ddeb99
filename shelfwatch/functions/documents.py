"""Strictly typed parsing of schemaless JSON documents.

On their own, ``from_json`` and ``get_json_object`` coerce ``5`` to ``"5"``, drop a whole array if one
element has the wrong type, and accept invalid JSON. The store's rules distinguish these cases. Here
a ``schema`` is a DDL type listing only the fields to read, and a field is null unless it has the
declared type. Fields of type ``variant`` are left to ``variant_to_*`` and ``json_type_of``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    expr,
    is_variant_null,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfwatch.functions.evaluation import with_columns_evaluated_once, let
from shelfwatch.functions.text import trimmed
from shelfwatch.runtime import configure

JSON_INTEGER = "-?(?:0|[1-9][0-9]*+)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.\w]*+|[^-"0-9]++'

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_misfit')"
)
# Maps each scalar schema type to the VARIANT type a value must have to match it.
_VARIANT_TYPES = {
    "string": "STRING",
    "bigint": "BIGINT",
    "int": "BIGINT",
    "boolean": "BOOLEAN",
}


def with_document(df: DataFrame, schema: str, text: Column | str = "data") -> DataFrame:
    """Add a ``doc`` column with the result of ``parse_json_strict``, evaluated once per row."""
    return with_columns_evaluated_once(df, doc=parse_json_strict(text, schema))


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse the text with the given schema; return null unless it is exactly one JSON value."""
    wrapper_schema = f"keys map<string, array<{_normalize_ddl(schema)}>>"
    return unwrap_json(
        parse_leading_object(wrap_json(text), wrapper_schema)["keys"], text
    )


def wrap_json(text: Column | str) -> Column:
    """Wrap the text in an array under the first of two ``keys`` derived from its hash.

    Malformed text can close the wrapper's brackets and open its own, but cannot contain its own
    hash. Parsing therefore yields exactly these two keys only if the text stayed inside the array.
    """
    text_hash = xxhash64(text).cast("string")
    return concat(
        lit('{"keys":{"'),
        text_hash,
        lit('":['),
        text,
        lit('],"'),
        text_hash,
        lit('.":[]}}'),
    )


def unwrap_json(keys: Column, text: Column | str) -> Column:
    """Extract the value from parsed ``wrap_json`` keys; null unless the text was a single value."""
    return let(
        struct(keys.alias("keys"), xxhash64(text).cast("string").alias("seal")),
        """it -> if(map_keys(it.keys) = array(it.seal, it.seal || '.')
            and array_size(it.keys[it.seal]) = 1, it.keys[it.seal][0], null)""",
    )


def parse_leading_object(text: Column | str, schema: str) -> Column:
    """Parse the leading JSON object with the given schema, ignoring any trailing text.

    Nearly all documents match the schema and take the fast path, where ``from_json`` skips all other
    fields. Only documents it flags as corrupt are parsed in full and validated field by field.
    """
    configure(SparkSession.active())
    struct_type = DataType.fromDDL(schema)
    fast_path_types = {"string"}
    fallback_types = set(_VARIANT_TYPES)
    fast_path_ddl = (
        _to_variant_ddl(struct_type, fast_path_types).removesuffix(">")
        + ", _misfit: string>"
    )
    fallback_sql = (
        f"transform(array(try_cast(try_parse_json(text) as {_to_variant_ddl(struct_type, fallback_types)})), "
        f"found -> {_safe_cast_fields_sql('found', struct_type, fallback_types)})[0]"
    )
    return let(
        text,
        f"text -> transform(array(from_json(text, '{fast_path_ddl}', {_STRICT_JSON_OPTIONS})), found -> "
        f"if(found._misfit is null, {_safe_cast_fields_sql('found', struct_type, fast_path_types)}, {fallback_sql}))[0]",
    )


def _normalize_ddl(schema: str) -> str:
    return _to_variant_ddl(DataType.fromDDL(schema), set())


def _to_variant_ddl(data_type: DataType, scalar_types: set[str]) -> str:
    """Return the type's DDL with the given scalar types replaced by VARIANT."""
    if isinstance(data_type, StructType):
        fields = [
            f"`{field.name}`: {_to_variant_ddl(field.dataType, scalar_types)}"
            for field in data_type
        ]
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_variant_ddl(data_type.elementType, scalar_types)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_to_variant_ddl(data_type.valueType, scalar_types)}>"
    return (
        "variant"
        if data_type.simpleString() in scalar_types
        else data_type.simpleString()
    )


def _safe_cast_sql(value: str, data_type: DataType, scalar_types: set[str]) -> str:
    """Build SQL that casts a ``_to_variant_ddl``-typed value to ``data_type``, nulling mismatches."""
    if _to_variant_ddl(data_type, scalar_types) == _to_variant_ddl(data_type, set()):
        return value
    if isinstance(data_type, StructType):
        return _safe_cast_fields_sql(value, data_type, scalar_types)
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_safe_cast_sql('item', data_type.elementType, scalar_types)})"
    if isinstance(data_type, MapType):
        member_sql = _safe_cast_sql("member", data_type.valueType, scalar_types)
        return f"transform_values({value}, (key, member) -> {member_sql})"
    type_name = data_type.simpleString()
    has_type = f"schema_of_variant({value}) = '{_VARIANT_TYPES[type_name]}'"
    return f"if({has_type}, try_cast({value} as {type_name}), null)"


def _safe_cast_fields_sql(
    value: str, struct_type: StructType, scalar_types: set[str]
) -> str:
    fields = [
        f"'{field.name}', "
        + _safe_cast_sql(f"{value}.`{field.name}`", field.dataType, scalar_types)
        for field in struct_type
    ]
    return f"if({value} is null, null, named_struct({', '.join(fields)}))"


def is_json(text: Column | str) -> Column:
    return parse_json_strict(text, "variant").isNotNull()


def is_present(value: Column) -> Column:
    """Return whether a VARIANT is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def variant_to_string(value: Column) -> Column:
    """Return the value of a string VARIANT, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_to_integer_text(value: Column, raw_number: Column) -> Column:
    """Convert an integer VARIANT of any size to a decimal string; see ``extract_raw_number``."""
    variant_type = schema_of_variant(value)
    return when(variant_type == "BIGINT", value.try_cast("string")).when(
        variant_type.rlike("^(DECIMAL|DOUBLE)"),
        _extract_full_match(raw_number, JSON_INTEGER),
    )


def variant_to_amount(value: Column, raw_number: Column) -> Column:
    """Convert a numeric VARIANT, quoted or not, to decimal(18,2), rounding half away from zero.

    ``raw_number`` comes from ``extract_raw_number``. It is only evaluated if VARIANT stored the
    number as a double, which can lose precision.
    """
    variant_type = schema_of_variant(value)
    number_text = when(variant_type == "DOUBLE", raw_number).otherwise(
        value.try_cast("string")
    )
    normalized_text = let(
        let(_extract_full_match(number_text, JSON_NUMBER), number_parts),
        """n -> case when n.digits = '' or n.point < -2 then '0'
            when n.point <= 16 then n.sign || '0.' || left(n.digits, 19) || 'e' || n.point end""",
    )
    fast_path = when(variant_type == "BIGINT", value.try_cast("decimal(18,2)"))
    return fast_path.otherwise(normalized_text.try_cast("decimal(18,2)"))


def extract_raw_number(text: Column | str, path: Column | str) -> Column:
    """Return the exact source text of the number at a JSON path. This reparses the whole document."""
    quoted = rewrite_numbers(text, lambda number: concat(lit('"'), number, lit('"')))
    document = try_parse_json(quoted)
    return call_function("try_variant_get", document, lit(path), lit("string"))


def rewrite_numbers(text: Column | str, rewrite: Callable[[Column], Column]) -> Column:
    def rewrite_token(token: Column) -> Column:
        return when(token.rlike(rf"\A{JSON_NUMBER}\z"), rewrite(token)).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), rewrite_token), ""
    )


def number_parts(number: Column) -> Column:
    """Split a JSON number into a struct representing ``<sign>0.<digits> * 10^point``."""
    mantissa = regexp_replace(number, r"\A[-0.]++|\.|[eE].*", "")
    scale = length(regexp_extract(number, r"\.([0-9]++)", 1))
    exponent = coalesce(regexp_substr(number, lit("(?<=[eE]).++")), lit("0"))
    return struct(
        regexp_extract(number, r"\A-?", 0).alias("sign"),
        regexp_replace(mantissa, r"0++\z", "").alias("digits"),
        (length(mantissa) - scale + exponent.try_cast("decimal(37,0)")).alias("point"),
    )


def variant_to_int(value: Column) -> Column:
    """Convert a VARIANT to int if it is a 32-bit integer with no fractional part, quoted or not."""
    variant_type = schema_of_variant(value)
    parsed_int = _extract_full_match(value, JSON_INTEGER).try_cast("int")
    return when(variant_type == "BIGINT", value.try_cast("int")).when(
        variant_type == "STRING", parsed_int
    )


def _extract_full_match(value: Column, pattern: str) -> Column:
    return regexp_substr(trimmed(value.try_cast("string")), lit(rf"\A{pattern}\z"))


def json_type_of(value: Column) -> Column:
    """Return a VARIANT's JSON type, without inferring the schema of objects and arrays."""
    scalar_type = expr("map('STRING', 'string', 'BOOLEAN', 'boolean')")[
        schema_of_variant(value)
    ]
    return (
        when(is_variant_null(value), "null")
        .when(value.try_cast("struct<none: int>").isNotNull(), "object")
        .when(value.try_cast("array<struct<none: int>>").isNotNull(), "array")
        .otherwise(coalesce(scalar_type, lit("number")))
    )


def to_document(*fields: Column | str) -> Column:
    """Serialize named columns as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
