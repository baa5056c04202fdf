"""Simplify JSON objects of any size or depth so they can be parsed with a flat schema.

Spark's parser rejects some valid JSON: numbers with over 1,000 digits, more than 1,000 levels of
nesting, and duplicate keys in an object that is read as a variant.
"""

import json
import re
import sys
from collections.abc import Collection

from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+ (?:
        (?P<string> " (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ " )
        | (?P<scalar> -? (?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][+-]?[0-9]++)? | true|false|null )
        | (?P<sign> . )
    )""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_TOKENS = {"string", "scalar", *_CLOSING_BRACKETS}
_MAX_NUMBER_LENGTH = 100


def simplify_json(text: str, field_names: Collection[str]) -> str | None:
    """Prune a JSON object to ``field_names``. Return None if ``text`` is not a single JSON object.

    Nested values are replaced with ``[]``, and overlong numbers with the nearest double.
    """
    members = []
    bracket_stack = []
    expected = {"{"}
    key = None
    for match in _TOKEN_PATTERN.finditer(text.rstrip(" \t\n\r")):
        token = match[match.lastgroup]
        token_type = token if match.lastgroup == "sign" else match.lastgroup
        if token_type == "string" and "key" in expected:
            key, expected = token, {":"}
            continue
        if token_type not in expected:
            return None
        if (
            token_type in _VALUE_TOKENS
            and len(bracket_stack) == 1
            and json.loads(key) in field_names
        ):
            members.append(f"{key}:{_plain(token_type, token)}")

        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
            expected = {bracket_stack[-1], *_expected_item_tokens(bracket_stack)}
        elif token_type in (":", ","):
            expected = (
                _VALUE_TOKENS
                if token_type == ":"
                else _expected_item_tokens(bracket_stack)
            )
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    return None if expected else "{" + ",".join(members) + "}"


def _expected_item_tokens(bracket_stack: list[str]) -> set[str]:
    return {"key"} if bracket_stack[-1] == "}" else _VALUE_TOKENS


def _plain(token_type: str, token: str) -> str:
    if token_type in _CLOSING_BRACKETS:
        return "[]"
    if token_type == "scalar" and len(token) > _MAX_NUMBER_LENGTH:
        return repr(float(token)).replace("inf", "1e999")
    return token
