"""Rewrite JSON strings in linear time to fit within the limits of Spark's parser."""

import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# Spark rejects numbers over 1,000 digits, keys over 50,000 characters and nesting deeper than
# 1,000 levels. These thresholds are well below those limits.
LONG_NUMBER, LONG_KEY, DEEP = 300, 8_000, 200
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
TOKEN_REGEX = re.compile(
    rf'(?s)(?:{STRING_PATTERN}|{JSON_NUMBER_PATTERN})(?:{WHITESPACE_PATTERN}:)?+|[^"0-9\[\]{{}}-]++|.'
)


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"Strict JSON has no {what}.")


def _check_duplicate_keys(members: list[tuple]) -> None:
    if len(dict(members)) < len(members):
        _raise_invalid_json("repeated key")


def _shorten_token(token: str) -> str:
    """Quote a long number as a string, or replace a long key with its MD5 hash."""
    if re.fullmatch(JSON_NUMBER_PATTERN, token):
        return f'"{token}"'
    if (
        token[0] == '"'
        and token[-1] == ":"
        and len(key := json.loads(token[:-1])) > LONG_KEY
    ):
        return f'"{hashlib.md5(key.encode(errors="surrogatepass")).hexdigest()}":'
    return token


def _limit_nesting_depth(text: str) -> str:
    """Every ``DEEP`` levels, validate the nested value separately and replace it with ``[]``."""
    tokens, bracket_stack = [], []
    for match in TOKEN_REGEX.finditer(text):
        token = match[0]
        tokens.append(token if len(token) <= LONG_NUMBER else _shorten_token(token))
        if token == '"':
            _raise_invalid_json("open string")
        elif token in ("[", "{"):
            bracket_stack.append(len(tokens) - 1)
        elif token in ("]", "}") and bracket_stack:
            start = bracket_stack.pop()
            if bracket_stack and len(bracket_stack) % DEEP == 0:
                json.loads(
                    "".join(tokens[start:]),
                    object_pairs_hook=_check_duplicate_keys,
                    parse_constant=_raise_invalid_json,
                )
                tokens[start:] = ["[]"]
    if bracket_stack:
        _raise_invalid_json("open bracket")
    return "".join(tokens)


def shrink_json(texts: pa.Array) -> pa.Array:
    """Rewrite JSON strings to fit Spark's parser limits.

    Each output is valid if and only if its input is, and has the same numbers under the same short
    keys.
    """

    def shrink_document(text: bytes | None) -> str | None:
        try:
            return (
                None
                if text is None
                else _limit_nesting_depth(text.decode(errors="replace"))
            )
        except ValueError:
            return ""

    if texts.null_count == len(texts):
        return pa.nulls(len(texts), pa.string())
    return pa.array(map(shrink_document, texts.to_pylist()), pa.string())
