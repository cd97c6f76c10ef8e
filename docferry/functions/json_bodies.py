"""Project and drop members of JSON text, preserving value types and numeric precision."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_replace,
    transform,
    when,
)

from docferry.functions.expressions import let
from docferry.functions.field_paths import PathTree
from docferry.functions.json_values import (
    STRING_MAP,
    NUMBER_TOKEN,
    STRING_TOKEN,
    JsonValue,
    parse_object,
    quote_json_string,
)


def project_json_paths(body: Column, tree: PathTree) -> Column:
    """Project a JSON object string to the paths in a non-empty ``tree``.

    Paths traverse objects only. Parents with no matching members are omitted, and text that is not
    a single JSON object is treated as an empty object.
    """
    root = JsonValue(parse_object(body, STRING_MAP, exact_numbers=True), STRING_MAP)
    return coalesce(_project_object(root, tree), lit("{}"))


def _project_object(value: JsonValue, tree: PathTree) -> Column:
    def project_member(parent: JsonValue, name: str) -> Column:
        child = parent.member(name)
        if tree[name]:
            text = _project_object(child, tree[name])
        else:
            text = when(parent.has(name), child.json_text())
        return concat(lit(json.dumps(name) + ":"), text)

    def project_members(members: Column) -> Column:
        parent = JsonValue(members, STRING_MAP)
        return concat_ws(",", *[project_member(parent, name) for name in tree])

    projected = let(value.opened(STRING_MAP).parsed, project_members)
    return let(projected, lambda members: when(members != "", _wrap_in_braces(members)))


def drop_json_member(text: Column, name: str) -> Column:
    """Remove a top-level member from a valid JSON object string. ``name`` must be an ASCII word.

    The member is usually first or last, so a regex can strip it. Otherwise the object is rebuilt.
    """
    member_pattern = rf'\s*+"{name}"\s*+:\s*+(?:{STRING_TOKEN}|{NUMBER_TOKEN})\s*+'
    root = JsonValue(parse_object(text, STRING_MAP, exact_numbers=True), STRING_MAP)
    other_members = F.filter(
        root.members(JsonValue.json_text), lambda entry: entry["key"] != name
    )
    serialized = transform(
        other_members, lambda e: concat_ws(":", quote_json_string(e["key"]), e["value"])
    )
    rebuilt = _wrap_in_braces(array_join(serialized, ","))
    hex_codes = "|".join(f"{ord(char):02x}" for char in name)

    def try_strip_member(pattern: str, brace: str) -> Column:
        def null_unless_removed(stripped: Column) -> Column:
            may_contain_member = stripped.rlike(f'"{name}"') | stripped.rlike(
                rf"\\u00(?i:{hex_codes})"
            )
            return when(~may_contain_member, stripped)

        return let(regexp_replace(text, pattern, brace), null_unless_removed)

    return coalesce(
        try_strip_member(rf"\A\s*+\{{{member_pattern},", "{"),
        try_strip_member(rf",{member_pattern}\}}\s*+\z", "}"),
        rebuilt,
    )


def _wrap_in_braces(members: Column) -> Column:
    return concat(lit("{"), members, lit("}"))


def count_scalars(text: Column) -> Column:
    """Count the strings, numbers, booleans and nulls at any depth in valid JSON text."""
    punctuation = r"[\s,{}\[\]]*+"
    keys_pattern = rf"{punctuation}(?:{STRING_TOKEN}\s*+:{punctuation})*+"
    return regexp_count(
        text, lit(rf"\G{keys_pattern}(?:{STRING_TOKEN}|[^,}}\]]++)")
    ).cast("long")
