"""From message bytes to ride columns.

``decode_raw`` is how bronze reads a message (every field as text),
``decode_typed`` how the alert stream reads it (measures DOUBLE, flags INT).
Both use ``from_json`` with a fixed schema, so keys match case-sensitively,
unknown keys vanish and a value that is not exactly one JSON object yields
NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ridelake.functions.schema import FIELD_NAMES, RAW_SCHEMA, TYPED_SCHEMA

# Spark's JSON reader re-serialises non-numeric literals as quoted text; a
# bare NaN or Infinity in a message is that text, as for any other number.
_NON_NUMERIC = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}


def _unquote_non_numeric(c: Column) -> Column:
    out = F.when(c == '"NaN"', F.lit(_NON_NUMERIC['"NaN"']))
    for quoted, bare in list(_NON_NUMERIC.items())[1:]:
        out = out.when(c == quoted, F.lit(bare))
    return out.otherwise(c)


def _text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def _one_object(text: Column, schema: StructType) -> Column:
    """The text's JSON object in an array of one, NULL inside unless the text is exactly one object.

    Spark's reader stops after the first value.  Read as the inside of an
    array, trailing text is an error and a second object a second element.
    """
    several = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    whole = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    return F.transform(F.array(several), lambda a: F.when(whole & (F.size(a) == 1), F.get(a, F.lit(0))))


def decode_raw(df: DataFrame, col: str | Column = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Messages to the 22 text fields; ``keep`` names columns to carry along.

    ``inline`` turns the object into columns, so each message is parsed once
    even if later filters on a field move below other steps.
    """
    parsed = df.select(*keep, F.inline(_one_object(_text(col), RAW_SCHEMA)))
    return parsed.select(*keep, *[_unquote_non_numeric(F.col(n)).alias(n) for n in FIELD_NAMES])


def decode_typed(df: DataFrame, col: str | Column = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Messages to the 22 typed fields; a wrong JSON type nulls only its field.

    The reader takes the quoted texts "NaN" and "Infinity" for numbers; a
    field that is not finite is therefore looked at again.
    """
    text = _text(col)
    parsed = df.select(*keep, text.alias("_text"), F.inline(_one_object(text, TYPED_SCHEMA)))

    def number(name: str) -> Column:
        odd = F.isnan(name) | (F.abs(name) == float("inf"))
        return F.when(odd & F.get_json_object("_text", f"$.{name}").isNotNull(), None).otherwise(F.col(name))

    doubles = {f.name for f in TYPED_SCHEMA.fields if isinstance(f.dataType, DoubleType)}
    return parsed.select(*keep, *[(number(n) if n in doubles else F.col(n)).alias(n) for n in FIELD_NAMES])


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])
