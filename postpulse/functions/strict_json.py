"""Strict JSON parsing using Spark's variant type.

Parsing into a struct coerces types, ignores trailing text and cannot distinguish a missing key from a null value.
These expressions avoid all three problems: a value is returned only if it has the requested JSON type.
They take a ``document`` produced by ``parse_object`` and a dot-separated ``path`` such as ``meta.subreddit``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.times import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Patterns for tokenising valid JSON. A token is a string, bracket, comma or run of other characters.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = _STRING_PATTERN + r'|[{}\[\],]|[^"{}\[\],]++'


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON object.

    The parser stops after the first complete value. To detect trailing content, the text is parsed as
    the first element of an array whose second element, a sentinel, must equal the hash of the text.
    Returns a generator expression: select it with an alias and it is parsed once, however often it is referenced.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap_if_valid(pair: Column) -> Column:
        document = F.get(pair, 0)
        parsed_sentinel = F.get(pair, 1)
        return F.when(
            is_object(document)
            & (value_at(parsed_sentinel, as_type="bigint") == sentinel),
            document,
        )

    return F.explode(
        F.transform(
            F.array(F.from_json(wrapped_json, "array<variant>", _STRICT_JSON_OPTIONS)),
            unwrap_if_valid,
        )
    )


def value_at(document: Column, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at ``path`` (by default the whole document) using Spark's lenient casting rules."""
    return F.try_variant_get(document, f"$.{path}" if path else "$", as_type)


def has(document: Column, path: str) -> Column:
    """Check whether the key at ``path`` exists, even if its value is null."""
    return F.isnotnull(value_at(document, path))


def is_object(document: Column, path: str = "") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return F.isnotnull(value_at(document, path, "struct<>"))


def object_to_map(document: Column) -> Column:
    """Convert a JSON object to a map from key to variant."""
    return value_at(document, as_type="map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    is_json_type_name = type_name.isin("object", "array", "string", "boolean")
    return (
        F.when(is_json_type_name, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def string_at(document: Column, path: str) -> Column:
    """Extract the JSON string at ``path``. Any value casts to string, but only strings cast to binary."""
    return value_at(document, path, "binary").cast("string")


def integer_at(document: Column, path: str) -> Column:
    """Extract the 64-bit integer at ``path``, if it is written without a fraction or exponent."""
    return F.when(
        _spark_type(document, path) == "BIGINT", value_at(document, path, "bigint")
    )


def number_at(document: Column, path: str) -> Column:
    """Extract any JSON number at ``path`` as a double."""
    return F.when(
        ~_spark_type(document, path).isin("STRING", "BOOLEAN"),
        value_at(document, path, "double"),
    )


def is_whole_number(document: Column, path: str) -> Column:
    """Check whether the JSON number at ``path`` is integral. Exact up to 38 digits, beyond double precision."""
    spark_type = _spark_type(document, path)
    return (number_at(document, path) % 1 == 0) & (
        ~spark_type.startswith("DECIMAL") | spark_type.endswith(",0)")
    )


def set_json_field(text: Column, document: Column, key: str, value: Column) -> Column:
    """Set ``key`` to the JSON ``value`` in the ``text`` of a non-empty object, preserving other members verbatim."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc.depth + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_member_boundary = (
            (acc.depth == 0) | (depth == 0) | (depth == 1) & (token == ",")
        )
        return F.struct(
            depth.alias("depth"),
            F.when(is_member_boundary, "")
            .otherwise(F.concat(acc.member, token))
            .alias("member"),
            F.when(is_member_boundary, F.array_append(acc.done, acc.member))
            .otherwise(acc.done)
            .alias("done"),
        )

    def has_different_key(member: Column) -> Column:
        return (
            string_at(
                F.try_parse_json(F.regexp_extract(member, _STRING_PATTERN, 0)), ""
            )
            != key
        )

    initial_state = F.expr(
        "struct(0 AS depth, '' AS member, CAST(array() AS ARRAY<STRING>) AS done)"
    )
    members = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    ).done
    prefix_without_key = F.concat(
        F.lit("{"),
        F.array_join(F.array_append(F.filter(members, has_different_key), ""), ","),
    )
    prefix = F.when(has(document, key), prefix_without_key).otherwise(
        F.regexp_replace(text, r"\}\s*+\z", ",")
    )
    return F.concat(prefix, F.lit(f'"{key}":'), value, F.lit("}"))


def instant_at(document: Column, path: str) -> Column:
    """Parse the ISO 8601 string at ``path`` as a timestamp."""
    return parse_iso_timestamp(value_at(document, path, "string"))


def _spark_type(document: Column, path: str) -> Column:
    return F.schema_of_variant(value_at(document, path))
