"""Flattening nested jump-event documents.

A jump body nests arrays and objects to varying depth: an array yields each
element, an object with a non-null ``data`` yields that, else one with a
non-null ``basketball`` yields that, and any other object is a leaf event.
Following that rule to any depth is recursion, which built-in expressions
cannot state; each body is therefore walked by a small iterative helper inside
``mapInArrow``, in the task that read it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- any-depth descent

_LEAF_FIELDS = ["response_id", "activity_id", "athlete_id", "landed_at"]
# Characters of leaf text that a task gathers before it hands them on. This, and not the number of bodies, sets its memory.
RUN_CHARS = 1 << 20


def _walk(node) -> Iterator[dict]:
    """Leaf objects of a parsed jump document in body order (iterative, any depth)."""
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, list):
            stack.extend(reversed(n))
        elif isinstance(n, dict):
            if n.get("data") is not None:
                stack.append(n["data"])
            elif n.get("basketball") is not None:
                stack.append(n["basketball"])
            else:
                yield n


def _leaf_texts(bodies: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Row, position and JSON text of each leaf; one body at a time is parsed."""
    for row, body in enumerate(bodies):
        try:
            # NaN and Infinity are no JSON; like a missing number they become null.
            doc = json.loads(body.as_py(), parse_constant=lambda _: None)
        except (TypeError, ValueError, RecursionError):
            continue
        for pos, leaf in enumerate(_walk(doc)):
            yield row, pos, json.dumps(leaf, allow_nan=False)


def _leaf_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context = batch.select(_LEAF_FIELDS)

        def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
            at, pos, text = zip(*found)
            columns = [*context.take(pa.array(at, pa.int32())).columns, pa.array(pos, pa.int32()), pa.array(text, pa.string())]
            return pa.RecordBatch.from_arrays(columns, [*_LEAF_FIELDS, "leaf_position", "leaf_json"])

        found, chars = [], 0
        for one in _leaf_texts(batch.column("body")):
            found.append(one)
            chars += len(one[2])
            if chars >= RUN_CHARS:
                yield rows(found)
                found, chars = [], 0
        if found:
            yield rows(found)


def leaves_any_depth(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per leaf object of each JSON body, following the descent to any depth.

    Bodies are parsed and walked one by one inside their task, which hands its
    leaves on in small runs; Spark partitions the bodies, so no body moves to
    the driver or to another task.
    ``leaf_position`` numbers the leaves of a body 0, 1, ... in body order and
    ``leaf`` is the leaf as a variant. Bodies that are no JSON, or nested deeper
    than the parser's stack, have no leaves.
    """
    schema = "response_id bigint, activity_id string, athlete_id string, landed_at timestamp, leaf_position int, leaf_json string"
    src = df.select(*_LEAF_FIELDS, F.col(body).alias("body"))
    out = src.mapInArrow(_leaf_batches, schema)
    return out.withColumn("leaf", F.try_parse_json("leaf_json"))
