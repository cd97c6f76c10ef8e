"""Project nested fields by dotted path, such as ``profile.address.city``, without flattening."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    exists,
    get,
    lit,
    map_filter,
    size,
    split,
    struct,
    transform,
    transform_values,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from docferry.functions.expressions import column_named, let

# Maps each member name to its selected subpaths. An empty tree selects the whole value.
PathTree = dict[str, "PathTree"]
FieldList = str | Iterable[str] | None


def build_path_tree(fields: FieldList) -> PathTree:
    """Build a path tree from an iterable of paths or a comma-separated string.

    Surrounding spaces and empty items are ignored. Selecting a path includes all its descendants.
    """
    items = fields.split(",") if isinstance(fields, str) else fields or ()
    paths = [tuple(item.strip(" ").split(".")) for item in items if item.strip(" ")]
    selected_paths = set(paths)
    tree: PathTree = {}
    for path in paths:
        if not any(path[:depth] in selected_paths for depth in range(1, len(path))):
            subtree = tree
            for name in path:
                subtree = subtree.setdefault(name, {})
    return tree


def parse_field_list(field_list: Column) -> Column:
    """Parse a comma-separated column into distinct paths. An empty array means all fields."""
    items = transform(
        split(coalesce(field_list, lit("")), ","), lambda item: trim(item)
    )
    return array_distinct(array_remove(items, ""))


def resolve_field(
    schema: StructType, path: str
) -> tuple[Column, DataType] | tuple[None, None]:
    """Resolve a dotted path through structs and maps to (column, type), or (None, None) if absent."""
    value, data_type = None, schema
    for name in path.split("."):
        match data_type:
            case StructType() if name in data_type.names:
                data_type = data_type[name].dataType
            case MapType(keyType=StringType()):
                data_type = data_type.valueType
            case _:
                return None, None
        value = column_named(name) if value is None else value[name]
    return value, data_type


def project_paths(value: Column, data_type: DataType, tree: PathTree) -> Column | None:
    """Project a typed column to the paths in ``tree``. Return None if its type has none of them.

    Paths traverse arrays, and map keys are treated as member names. Null parents stay null.
    """
    if not tree:
        return value
    if not _has_any_path(data_type, tree):
        return None
    match data_type:
        case ArrayType():
            return transform(
                value, lambda item: project_paths(item, data_type.elementType, tree)
            )
        case MapType():
            return mask_paths(value, data_type, lit(_flatten_path_tree(tree)))
    projected = {
        field.name: project_paths(value[field.name], field.dataType, tree[field.name])
        for field in data_type
        if field.name in tree
    }
    fields = [
        column.alias(name) for name, column in projected.items() if column is not None
    ]
    return when(value.isNotNull(), struct(*fields))


def _has_any_path(data_type: DataType, tree: PathTree) -> bool:
    if not tree:
        return True
    match data_type:
        case StructType():
            return any(
                _has_any_path(f.dataType, tree[f.name])
                for f in data_type
                if f.name in tree
            )
        case ArrayType():
            return _has_any_path(data_type.elementType, tree)
        case MapType():
            return any(
                _has_any_path(data_type.valueType, subtree) for subtree in tree.values()
            )
    return False


def _flatten_path_tree(tree: PathTree) -> list[list[str]]:
    return [
        [name, *subpath]
        for name, subtree in tree.items()
        for subpath in _flatten_path_tree(subtree) or [[]]
    ]


def mask_paths(value: Column, data_type: DataType, paths: Column) -> Column:
    """Like ``project_paths``, but with per-row paths, each given as an array of names.

    The data type is preserved: unselected fields become null and unselected map entries are removed.
    """
    match data_type:
        case StructType():
            masked = struct(
                *[
                    mask_member(value[f.name], f.dataType, paths, lit(f.name)).alias(
                        f.name
                    )
                    for f in data_type
                ]
            )
        case ArrayType():
            masked = transform(
                value, lambda item: mask_paths(item, data_type.elementType, paths)
            )
        case MapType():
            filtered_map = map_filter(
                value,
                lambda key, _: _any_path_matches_type(
                    data_type.valueType, _child_paths(paths, key)
                ),
            )
            masked = transform_values(
                filtered_map,
                lambda key, item: mask_member(item, data_type.valueType, paths, key),
            )
        case _:
            return when(_has_empty_path(paths), value)
    return when(_has_empty_path(paths), value).when(
        value.isNotNull() & _any_path_matches_type(data_type, paths), masked
    )


def mask_member(
    value: Column, data_type: DataType, paths: Column, name: Column
) -> Column:
    """Apply ``mask_paths`` to the member ``name``, with ``paths`` relative to its parent."""
    if isinstance(data_type, StructType | ArrayType | MapType):
        return let(
            _child_paths(paths, name),
            lambda subpaths: mask_paths(value, data_type, subpaths),
        )
    return when(array_contains(paths, array(name.cast("string"))), value)


def _child_paths(paths: Column, name: Column) -> Column:
    matching_paths = F.filter(paths, lambda path: get(path, 0) == name.cast("string"))
    return transform(matching_paths, lambda path: F.slice(path, 2, size(path)))


def _has_empty_path(paths: Column) -> Column:
    return exists(paths, lambda path: size(path) == 0)


def _any_path_matches_type(data_type: DataType, paths: Column) -> Column:
    pattern = rf"\A{_path_pattern(data_type)}\z"
    return exists(paths, lambda path: concat_ws(".", lit(""), path).rlike(pattern))


def _path_pattern(data_type: DataType) -> str:
    """Build a regex matching the valid paths of a type, with each name prefixed by a dot."""
    match data_type:
        case StructType():
            alternatives = [
                rf"\Q.{f.name}\E{_path_pattern(f.dataType)}" for f in data_type
            ]
            return f"(?:{'|'.join(alternatives)})?"
        case ArrayType():
            return _path_pattern(data_type.elementType)
        case MapType():
            return rf"(?:\.[^.]*{_path_pattern(data_type.valueType)})?"
    return ""
