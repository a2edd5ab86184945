"""Parsing, schema validation and canonical serialization of tool call JSON."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

_MAX_DEPTH = 100
# Supported JSON Schema subset: types, limits, structural keywords and non-validating annotations.
_PYTHON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMIT_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda text, n: len(text) >= n),
    "maxLength": ("string", lambda text, n: len(text) <= n),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, n: len(items) >= n),
    "maxItems": ("array", lambda items, n: len(items) <= n),
    "required": ("object", lambda obj, names: obj.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> Any:
    """Parse JSON text, converting whole numbers to integers regardless of notation.

    Raises ``ValueError`` for input with no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates or excessive nesting.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    level = [value]
    for _ in range(_MAX_DEPTH):
        if not (level := [child for parent in level for child in _children(parent)]):
            canonical_json(value).encode()
            return value
    raise ValueError("The value is nested too deeply")


def canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references_in(value: Any) -> set[str]:
    """Collect ids from ``{"$result": id}`` placeholders, which reference other calls' results."""
    if _is_placeholder(value):
        return {value["$result"]}
    return set().union(*map(references_in, _children(value)))


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for unsupported keywords, which :func:`violations` would ignore."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMIT_CHECKS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unknown)}")
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", []),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def violations(value: Any, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. Placeholders act as wildcards."""
    if schema is False:
        yield f"{path} forbidden"
    if isinstance(schema, bool) or _is_placeholder(value):
        return
    for keyword, constraint in schema.items():
        if not _satisfies_constraint(value, keyword, constraint):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    elif isinstance(value, dict):
        for name, member in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(member, subschema, f"{path}.{name}")


def _satisfies_constraint(value: Any, keyword: str, constraint: Any) -> bool:
    if keyword == "type":
        type_names = [constraint] if isinstance(constraint, str) else constraint
        return any(type(value) in _PYTHON_TYPES[name] for name in type_names)
    if keyword == "enum":
        return value in [
            x for x in constraint if isinstance(x, bool) == isinstance(value, bool)
        ]
    if keyword == "anyOf":
        return any(not any(violations(value, subschema)) for subschema in constraint)
    if keyword in _LIMIT_CHECKS:
        json_type, predicate = _LIMIT_CHECKS[keyword]
        return type(value) not in _PYTHON_TYPES[json_type] or bool(
            predicate(value, constraint)
        )
    return True


def _is_placeholder(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _children(value: Any) -> list:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} isn't a finite number")
    return int(number) if number.is_integer() else number


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    obj = dict(pairs)
    if len(obj) < len(pairs):
        raise ValueError("An object repeats a key")
    return obj
