"""Traverse JSON documents of unknown schema using Spark's variant functions."""

from pyspark.sql import Column

from feedloom.functions.once import let


def _node_sql(path: str, value: str) -> str:
    """Build the SQL for a node struct holding a path, a value and its object members or array elements."""
    return f"""named_struct(
        'path', {path}, 'value', {value},
        'members', try_variant_get({value}, '$', 'map<string, variant>'),
        'elements', try_variant_get({value}, '$', 'array<variant>'))"""


def _member_nodes_sql(members: str, prefix: str) -> str:
    return f"transform(map_entries({members}), it -> {_node_sql(f'{prefix} || it.key', 'it.value')})"


_CHILDREN_SQL = f"""flatten(transform(walk.level, node -> CASE
    WHEN node.members IS NOT NULL THEN {_member_nodes_sql("node.members", "node.path || '.'")}
    WHEN node.elements IS NOT NULL THEN transform(node.elements, it -> {_node_sql("node.path || '[]'", "it")})
    ELSE array() END))"""

_SCALAR_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
_DESCRIBE_NODES_SQL = f"""transform(walk.level, node -> named_struct(
    'path', node.path,
    'json_type', CASE WHEN node.members IS NOT NULL THEN 'object' WHEN node.elements IS NOT NULL THEN 'array'
        ELSE coalesce(try_element_at({_SCALAR_TYPES}, schema_of_variant(node.value)), 'number') END,
    'value', node.value))"""

_TRAVERSAL_STEP_SQL = f"named_struct('level', {_CHILDREN_SQL}, 'found', concat(walk.found, {_DESCRIBE_NODES_SQL}))"


def flatten_descendants(document: Column) -> Column:
    """Return the `path`, `json_type` and `value` of an object's descendants, breadth-first. Non-objects yield none.

    Keys are joined by dots, and array elements append `[]`. SQL has no unbounded loop, so the traversal uses nested
    32 x 32 loops, which exceeds the maximum variant depth. The inner loop is skipped once no nodes remain.
    """
    root_nodes = _member_nodes_sql(
        "try_variant_get(root, '$', 'map<string, variant>')", "''"
    )
    empty_array = "CAST(array() AS array<struct<path: string, json_type: string, value: variant>>)"
    initial_state = f"named_struct('level', {root_nodes}, 'found', {empty_array})"
    inner_loop = f"aggregate(array_repeat(0, 32), so_far, (walk, step) -> if(size(walk.level) > 0, {_TRAVERSAL_STEP_SQL}, walk))"
    outer_loop = f"aggregate(array_repeat(0, 32), {initial_state}, (so_far, run) -> if(size(so_far.level) > 0, {inner_loop}, so_far))"
    return let(document, f"root -> {outer_loop}.found")
