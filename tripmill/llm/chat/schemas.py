"""Validate JSON values against JSON Schemas stored in a column.

These keywords are checked, at any depth: ``type``, ``enum``, ``minimum``, ``maximum``,
``minLength``, ``maxLength``, ``required``, ``properties``, ``additionalProperties`` and ``items``.
Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"


def find_schema_violations(
    value: Column, schema: Column, placeholder_pattern: str
) -> Column:
    """Validate a variant against a JSON Schema string; return violations as ``<path>: <keyword>``.

    A string that matches ``placeholder_pattern`` represents an unresolved value and passes
    every check.
    """

    def expand_frontier(state: Column, _: Column) -> Column:
        children = F.flatten(F.transform(state.frontier, _children))
        return F.struct(
            children.alias("frontier"),
            F.concat(state.seen, state.frontier).alias("seen"),
        )

    root = F.array(_make_node(F.lit("$"), value, F.try_parse_json(schema)))
    initial_state = F.struct(root.alias("frontier"), F.slice(root, 1, 0).alias("seen"))
    # The number of opening braces is an upper bound on the schema's nesting depth.
    levels = F.sequence(F.lit(0), F.regexp_count(schema, F.lit("[{]")))
    nodes = F.aggregate(levels, initial_state, expand_frontier).seen
    return F.flatten(
        F.transform(nodes, lambda node: _validate_node(node, placeholder_pattern))
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_schema_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node.schema, f"$.{name}", data_type)


def _children(node: Column) -> Column:
    """Return a node for each object property or array item that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_schema_keyword(node, "properties", _OBJECT), entry.key
        )
        schema = F.coalesce(
            property_schema,
            _get_schema_keyword(node, "additionalProperties", "variant"),
        )
        return _make_node(F.concat_ws(".", node.path, entry.key), entry.value, schema)

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            F.concat_ws(".", node.path, index),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    property_nodes = F.transform(
        F.map_entries(node.value.try_cast(_OBJECT)), make_property_node
    )
    children = F.coalesce(
        property_nodes,
        F.transform(node.value.try_cast(_ARRAY), make_item_node),
        F.array(),
    )
    return F.filter(children, lambda child: child.schema.isNotNull())


def _json_types(value: Column) -> Column:
    """Return the JSON Schema type names that match a variant."""
    first_char = F.substring(F.to_json(value), 1, 1)
    return (
        F.when(first_char == "{", F.lit(["object"]))
        .when(first_char == "[", F.lit(["array"]))
        .when(first_char == '"', F.lit(["string"]))
        .when(first_char.isin("t", "f"), F.lit(["boolean"]))
        .when(first_char == "n", F.lit(["null"]))
        .when(value.try_cast("double") % 1 == 0, F.lit(["number", "integer"]))
        .otherwise(F.lit(["number"]))
    )


def _validate_node(node: Column, placeholder_pattern: str) -> Column:
    types = _json_types(node.value)
    text = F.when(F.array_contains(types, "string"), node.value.cast("string"))
    number = F.when(F.array_contains(types, "number"), node.value.try_cast("double"))
    allowed_types = F.regexp_extract_all(
        _get_schema_keyword(node, "type", "string"), F.lit("([a-z]+)")
    )
    enum_values = F.transform(
        _get_schema_keyword(node, "enum", _ARRAY), lambda value: F.to_json(value)
    )
    present_keys = F.map_keys(node.value.try_cast(_OBJECT))
    failure_conditions = {
        "unexpected": F.to_json(node.schema) == "false",
        "type": ~F.arrays_overlap(allowed_types, types),
        "enum": ~F.array_contains(enum_values, F.to_json(node.value)),
        "minimum": _get_schema_keyword(node, "minimum", "double") > number,
        "maximum": _get_schema_keyword(node, "maximum", "double") < number,
        "minLength": _get_schema_keyword(node, "minLength", "long") > F.length(text),
        "maxLength": _get_schema_keyword(node, "maxLength", "long") < F.length(text),
        "required": F.size(
            F.array_except(
                _get_schema_keyword(node, "required", "array<string>"), present_keys
            )
        )
        > 0,
    }
    violations = (
        F.when(condition, F.concat(node.path, F.lit(f": {name}")))
        for name, condition in failure_conditions.items()
    )
    return F.when(text.rlike(placeholder_pattern), F.array()).otherwise(
        F.array_compact(F.array(*violations))
    )
