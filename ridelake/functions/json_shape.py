"""Shape of a JSON text: what kind of value it is and the types of its keys.

Spark's JSON reader tolerates trailing text and reports nothing about the
JSON type a field had, so the checks that need to know "is this exactly one
JSON object" or "was this number quoted" use Python's parser over Arrow
batches.  The helper is stateless and per row; all grouping, counting and
joining around it stays in Spark.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

SHAPE_TYPE = StructType(
    [
        StructField("kind", StringType()),
        StructField("keys", ArrayType(StringType())),
        StructField("types", MapType(StringType(), StringType())),
        StructField("strict_error", StringType()),
    ]
)

#: The part of a shape that tells whether a text is valid.
SYNTAX_TYPE = StructType([SHAPE_TYPE["kind"], SHAPE_TYPE["strict_error"]])

#: Texts parsed at a time.
SLICE_ROWS = 500


class _Obj(list):
    """Key/value pairs of one JSON object, duplicates and order kept."""


def _reject_constant(name: str) -> float:
    raise ValueError(f"non-standard JSON literal {name}")


def _any_integer(digits: str) -> int:
    """Only the type counts, and Python turns down numbers of many thousand digits."""
    return 0


def _printable(key: str) -> str:
    """Half of a surrogate pair, which JSON may escape but UTF-8 cannot hold, becomes a question mark."""
    return key.encode("utf-8", "replace").decode()


def decoders() -> tuple[json.JSONDecoder, json.JSONDecoder]:
    """A lenient decoder (NaN and Infinity allowed) and a strict one."""
    lenient = json.JSONDecoder(object_pairs_hook=_Obj, parse_int=_any_integer)
    strict = json.JSONDecoder(object_pairs_hook=_Obj, parse_int=_any_integer, parse_constant=_reject_constant)
    return lenient, strict


def value_type(v: object) -> str:
    if isinstance(v, _Obj):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else "infinity" if math.isinf(v) else "float"
    return "null"


def shape_of(text: str | None, codecs: tuple[json.JSONDecoder, json.JSONDecoder] | None = None) -> dict | None:
    """Kind, keys and value types of ``text``; ``kind`` is 'invalid' if unparseable.

    ``strict_error`` is NULL when the text is exactly one value under strict
    JSON (no NaN or Infinity literals, nothing after the value).
    """
    if text is None:
        return None
    lenient, strict = codecs or decoders()
    strict_error = None
    try:
        value = strict.decode(text)
    except (ValueError, RecursionError) as exc:
        strict_error = str(exc)
        try:
            value = lenient.decode(text)
        except (ValueError, RecursionError) as exc:
            return {"kind": "invalid", "keys": None, "types": None, "strict_error": str(exc)}
    kind = value_type(value)
    if kind != "object":
        return {"kind": kind, "keys": None, "types": None, "strict_error": strict_error}
    keys: list[str] = []
    types: dict[str, str] = {}
    for k, v in ((_printable(k), v) for k, v in value):
        if k not in types:
            keys.append(k)
        types[k] = value_type(v)
    return {"kind": kind, "keys": keys, "types": types, "strict_error": strict_error}


def _by_slice(texts: pa.Array, describe: Callable[[list[str | None], tuple], pa.Array]) -> pa.Array:
    codecs = decoders()
    # only a slice at a time is held as Python objects, which take far more room than the batch
    parts = [describe(texts.slice(at, SLICE_ROWS).to_pylist(), codecs) for at in range(0, len(texts), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else describe([], codecs)


@F.arrow_udf(SHAPE_TYPE)
def _shape_udf(texts: pa.Array) -> pa.Array:
    return _by_slice(texts, _shapes)


@F.arrow_udf(SYNTAX_TYPE)
def _syntax_udf(texts: pa.Array) -> pa.Array:
    return _by_slice(texts, _syntax)


def _shapes(texts: list[str | None], codecs: tuple[json.JSONDecoder, json.JSONDecoder]) -> pa.Array:
    rows = [shape_of(t, codecs) or {} for t in texts]
    columns = [
        pa.array([r.get("kind") for r in rows], pa.string()),
        pa.array([r.get("keys") for r in rows], pa.list_(pa.string())),
        pa.array([None if r.get("types") is None else list(r["types"].items()) for r in rows], pa.map_(pa.string(), pa.string())),
        pa.array([r.get("strict_error") for r in rows], pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, SHAPE_TYPE.fieldNames())


def _syntax(texts: list[str | None], codecs: tuple[json.JSONDecoder, json.JSONDecoder]) -> pa.Array:
    rows = [shape_of(t, codecs) or {} for t in texts]
    names = SYNTAX_TYPE.fieldNames()
    return pa.StructArray.from_arrays([pa.array([r.get(n) for r in rows], pa.string()) for n in names], names)


# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_shape(text: str | Column) -> Column:
    """STRUCT<kind, keys, types, strict_error> describing a JSON text column."""
    return _shape_udf(F.col(text) if isinstance(text, str) else text)


def json_syntax(text: str | Column) -> Column:
    """STRUCT<kind, strict_error> of ``json_shape``, for checks that need no keys."""
    return _syntax_udf(F.col(text) if isinstance(text, str) else text)
