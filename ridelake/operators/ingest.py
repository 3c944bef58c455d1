"""HTTP request bodies to topic messages.

A body is accepted when its whole text is exactly one value under strict
JSON (no NaN or Infinity literals, nothing after the value); a missing body
stands for ``{}``.  Accepted bodies are published unkeyed and unchanged, so
the message parses to the value that was posted.  Everything else is a
reject with an error text and a kind: 'empty', 'nan' (it would parse with
NaN or Infinity allowed) or 'syntax'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_shape import json_syntax

EMPTY_BODY = "{}"


def check_bodies(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Requests with ``message`` (the text to publish), ``accepted``, ``error`` and ``kind``."""
    text = F.coalesce(F.col(body_col), F.lit(EMPTY_BODY))
    shaped = requests.withColumn("message", text).withColumn("_syntax", json_syntax("message"))
    error = F.col("_syntax.strict_error")
    blank = F.col("message").rlike(r"^[ \t\n\r]*$")
    kind = (
        F.when(error.isNull(), F.lit(None).cast("string"))
        .when(blank, "empty")
        .when(F.col("_syntax.kind") != "invalid", "nan")
        .otherwise("syntax")
    )
    return shaped.select(
        *requests.columns, "message", error.isNull().alias("accepted"), error.alias("error"), kind.alias("kind")
    )


def accepted_messages(checked: DataFrame) -> DataFrame:
    return checked.filter("accepted").select("request_id", "received_at", "message")


def rejected_requests(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("accepted")).select("request_id", "received_at", "body", "error", "kind")
