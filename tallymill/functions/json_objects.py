"""Strict JSON object parsing that distinguishes missing members from type mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(line: Column, member_names: Sequence[str]) -> Column:
    """Parse the named members into a struct of variants; null unless the line is one valid object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is
    wrapped in an array and followed by a sentinel containing the line's hash. The sentinel is
    only at index 1 if the line is exactly one value. The parser also continues past some errors
    inside a member, which can only be detected through the corrupt-record column.
    """
    sentinel_key = "_" * (1 + max(map(len, member_names)))
    line_hash = F.xxhash64(line).cast("string")
    element_schema = StructType(
        [StructField(name, VariantType()) for name in member_names]
    )
    wrapper_schema = (
        StructType()
        .add("pair", ArrayType(element_schema.add(sentinel_key, StringType())))
        .add("corrupt", StringType())
    )
    sentinel_json = F.concat(F.lit(f'{{"{sentinel_key}":"'), line_hash, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"pair":['), line, F.lit(","), sentinel_json, F.lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            F.get(parsed["pair"], 1)[sentinel_key] == line_hash
        )
        return F.when(is_valid, F.get(parsed["pair"], 0))

    # Bind the result to a lambda variable so the JSON is parsed once for all three references.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
            unwrap,
        ),
        0,
    )


def _variant_type_pattern(data_type: DataType) -> str:
    """Return a regex matching the variant type names compatible with ``data_type``."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<(VOID|{_variant_type_pattern(data_type.elementType)})>"
    if isinstance(data_type, IntegralType):
        return "BIGINT"
    if isinstance(data_type, FractionalType):
        return r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    if isinstance(data_type, (StringType, BooleanType)):
        return data_type.typeName().upper()
    raise ValueError(f"JSON has no values of type {data_type.simpleString()}.")


def member_matches_type(member: Column, data_type: DataType) -> Column:
    """Check whether a member is missing, null or of a JSON type compatible with ``data_type``."""
    return member.isNull() | F.schema_of_variant(member).rlike(
        f"^(VOID|{_variant_type_pattern(data_type)})$"
    )


def cast_member(member: Column, data_type: DataType) -> Column:
    """Cast a member to ``data_type``, or null on a type mismatch. Any value casts to string."""
    value = member.try_cast(data_type)
    if isinstance(data_type, StringType):
        return value
    return F.when(member_matches_type(member, data_type), value)
