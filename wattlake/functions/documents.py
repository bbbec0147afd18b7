"""JSON parsing helpers.

Two parsers are used. ``variant`` handles structural checks: it distinguishes a missing field from
a null one, and an object from a string containing JSON. ``from_json`` extracts the values, because
``variant`` reformats numbers and decodes strings with the JVM's default charset, which corrupts
them when that charset is not UTF-8.

``from_json`` parses fractional numbers as doubles, so ``1.50`` would become ``1.5``. To preserve
their formatting, such numbers are wrapped in marked strings before parsing and restored afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike, bind

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_INTEGER_PATTERN = r"(?:-(?!0))?\d++(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Captures the text before the next number that parsing would reformat, then the number itself.
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"|{_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_NUMBER_MARKER = "~number 7c1e9b~"


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema that reads each dotted path as a string.

    Each field holds the content of a JSON string, or the JSON text of any other value. It is null
    if the path is missing, null or nested under a non-object value.
    """
    fields = [
        f"`{key}`: {build_string_schema(subpaths) if subpaths else 'string'}"
        for key, subpaths in _group_paths_by_first_key(paths).items()
    ]
    return f"struct<{', '.join(fields)}>"


def mark_numbers(text: ColumnLike) -> Column:
    """Wrap the JSON numbers that parsing would reformat in marker-prefixed strings."""
    return F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unmark_numbers(field: Column) -> Column:
    """Restore the original number literals in a field parsed from :func:`mark_numbers` output."""
    restored = F.regexp_replace(
        field, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return F.when(field.contains(_NUMBER_MARKER), restored).otherwise(field)


def parse_json_object(text: ColumnLike, paths: Collection[str]) -> Column:
    """Parse the given paths of a JSON object into a :func:`build_string_schema` struct."""
    parsed = F.from_json(mark_numbers(text), build_string_schema(paths))
    return bind(parsed, lambda fields: _unmark_fields(fields, paths))


def parse_json_objects(text: ColumnLike, paths: Collection[str]) -> Column:
    """Parse each element of a JSON array, or a single object, like :func:`parse_json_object`.

    Parsing as an array of structs returns null for the whole array if any element is not an
    object. Only those arrays fall back to being split and parsed element by element.
    """
    marked_json = mark_numbers(text)
    schema = build_string_schema(paths)
    parsed_per_element = F.transform(
        F.from_json(marked_json, "array<string>"), lambda e: F.from_json(e, schema)
    )
    parsed = F.coalesce(
        F.from_json(marked_json, f"array<{schema}>"), parsed_per_element
    )
    return F.transform(parsed, lambda fields: _unmark_fields(fields, paths))


def value_at(document: ColumnLike, path: str) -> Column:
    """Return the variant at a dotted path. A missing path is SQL null, but a JSON null is not."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def blank_if_absent(text: ColumnLike, document: ColumnLike, path: str) -> Column:
    """Return the ``text`` parsed from a path, or ``''`` if it is missing. JSON null stays null."""
    return F.coalesce(text, F.when(F.isnull(value_at(document, path)), ""))


def is_object(document: ColumnLike, path: str | None = None) -> Column:
    """Return whether the document, or its value at a dotted path, is a JSON object. Never null."""
    return F.isnotnull(
        F.try_variant_get(document, f"$.{path}" if path else "$", "struct<>")
    )


def array_elements(document: ColumnLike) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.try_variant_get(document, "$", "array<variant>")


def member_types(text: ColumnLike) -> Column:
    """Return the ``field_name`` and ``json_type`` of each member of a JSON object.

    The type is ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``. Strings are
    prefixed with ``s`` before parsing, so each value's first character identifies its type.
    """

    def describe_member(member: Column) -> Column:
        first_char = F.substring(member.value, 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        field_name = F.substr(member.key, F.lit(2))
        return F.struct(field_name.alias("field_name"), json_type.alias("json_type"))

    tagged_json = F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    members = F.map_entries(F.from_json(tagged_json, "map<string,string>"))
    return F.sort_array(F.transform(members, describe_member))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, including null fields so consumers can distinguish null from missing."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _group_paths_by_first_key(paths: Iterable[str]) -> dict[str, list[str]]:
    """Map the first key of each dotted path to its remaining subpaths."""
    subpaths_by_key = defaultdict(list)
    for path in paths:
        key, *subpaths = path.split(".", 1)
        subpaths_by_key[key] += subpaths
    return subpaths_by_key


def _unmark_fields(fields: Column, paths: Iterable[str]) -> Column:
    restored = [
        (
            _unmark_fields(fields[key], subpaths)
            if subpaths
            else unmark_numbers(fields[key])
        ).alias(key)
        for key, subpaths in _group_paths_by_first_key(paths).items()
    ]
    return F.when(fields.isNotNull(), F.struct(*restored))
