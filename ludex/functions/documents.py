"""JSON document expressions: typed field access, canonical values, document text.

Documents are JSON objects stored as text.  Field access parses the text once
into Spark's binary ``VARIANT`` and keeps each value's JSON type visible, so a
string ``"2016"`` and a number ``2016.0`` stay distinguishable.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.numbers import number_text

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
HEX_ID = r"^[0-9a-f]{24}$"
JSON_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def parse(doc: Column | str) -> Column:
    """Document text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(doc) if isinstance(doc, str) else doc)


def field(v: Column, name: str) -> Column:
    """A member of a parsed object as VARIANT; NULL when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def json_kind(x: Column) -> Column:
    """JSON type name of a VARIANT value (``STRING``, ``DECIMAL(4,1)``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(x)


def as_string(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_kind(x) == "STRING", F.variant_get(x, "$", "string"))


def as_number(x: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    return F.when(json_kind(x).rlike(NUMERIC_VARIANT), F.try_variant_get(x, "$", "double"))


def canonical(x: Column) -> Column:
    """JSON text of a value with numbers normalised to their double form.

    Equal canonical texts mean the same JSON type and value: ``"2016"`` and
    ``2016.0`` differ, ``2016`` and ``2016.0`` do not.  JSON null gives
    ``null``; an absent value gives SQL NULL.
    """
    kind = json_kind(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(x, "$", "double").cast("string"))
            .otherwise(F.to_json(x)))


def canonical_map(obj: Column) -> Column:
    """A parsed JSON object as ``map<field, canonical value>``; NULL when not an object."""
    members = F.try_variant_get(obj, "$", "map<string,variant>")
    return F.transform_values(members, lambda k, x: canonical(x))


def equals(x: Column, value: object) -> Column:
    """Whether a VARIANT value has the JSON type and value of a Python one; null equals nothing."""
    if value is None:
        return F.lit(False)
    if isinstance(value, str):
        return (F.try_variant_get(x, "$", "string") == value) & (json_kind(x) == "STRING")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return (F.try_variant_get(x, "$", "double") == float(value)) & json_kind(x).rlike(NUMERIC_VARIANT)
    return canonical(x) == canonical(parse(F.lit(json.dumps(value))))


def object_text(members: Column) -> Column:
    """Object text from a map of field names to JSON texts, in map order."""
    parts = F.transform(F.map_entries(members), lambda e: F.concat(json_text(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def with_members(obj: Column, changes: Mapping[str, Column]) -> Column:
    """Text of a parsed object with some fields set to the given JSON texts; NULL leaves a field as it is."""
    members = F.transform_values(F.try_variant_get(obj, "$", "map<string,variant>"), lambda k, x: F.coalesce(F.to_json(x), F.lit("null")))
    new = F.map_filter(F.create_map(*[c for name, text in changes.items() for c in (F.lit(name), text)]), lambda k, x: x.isNotNull())
    return object_text(F.map_concat(F.map_filter(members, lambda k, x: ~F.map_contains_key(new, k)), new))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def json_text(c: Column) -> Column:
    """JSON text of a SQL value: a quoted, escaped string, a number, or ``null``.

    Spark renders the value inside a one-element array; the brackets are cut off.
    """
    arr = F.to_json(F.array(c))
    return arr.substr(F.lit(2), F.length(arr) - F.lit(2))


def json_number_text(num_text: Column) -> Column:
    """A plain decimal (``+5``, ``.5``, ``5.``, ``007``) rewritten as a valid JSON number."""
    t = F.regexp_replace(num_text, r"^\+", "")
    t = F.when(t.rlike(r"^-?\."), F.regexp_replace(t, r"\.", "0.")).otherwise(t)
    t = F.regexp_replace(t, r"\.$", "")
    return F.regexp_replace(t, r"^(-?)0+([0-9])", "$1$2")


def plain_number(c: Column | str) -> Column:
    """JSON text of a raw value that is a plain decimal number, else NULL.

    Most values are valid JSON numbers as they stand and are not rewritten.
    """
    raw = F.col(c) if isinstance(c, str) else c
    return F.when(raw.rlike(JSON_DECIMAL), raw).otherwise(json_number_text(number_text(c)))


def json_object(members: list[tuple[str, Column]]) -> Column:
    """Build object text from (name, JSON text of value) pairs, in the given order."""
    parts = []
    for i, (name, value) in enumerate(members):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{name}":'), value]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def canonical_to_string(c: Column) -> Column:
    """Decode a canonical value that is a JSON string; NULL for any other type."""
    return F.when(c.startswith('"'), F.try_variant_get(F.try_parse_json(c), "$", "string"))


def canonical_to_number(c: Column) -> Column:
    """Decode a canonical value that is a JSON number; NULL for any other type."""
    return F.when(c.rlike(r"^-?[0-9]"), c.try_cast("double"))
