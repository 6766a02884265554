"""Rows in and out of Arrow batches, for steps that go once through sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_KINDS = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, a few hundred at a time as Python values."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 500).columns))


def batches(found: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """``found`` in batches of at most 500 rows or about 16 million characters; ``schema`` is like ``"id long, text string"``."""
    fields = pa.schema([(name, _KINDS[kind]) for name, kind in (column.split() for column in schema.split(", "))])
    pack = lambda held: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
    held, size = [], 0
    for row in found:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 500 or size > 1 << 24:
            yield pack(held)
            held, size = [], 0
    if held:
        yield pack(held)
