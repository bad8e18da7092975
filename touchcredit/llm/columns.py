"""Column functions that run Python over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def per_value(fn: Callable, returns: str | DataType) -> Callable[[Column | str], Column]:
    """A column function applying ``fn`` to one value at a time.

    ``fn`` gets the value (None for null) and returns a value of the type
    ``returns``, a tuple for a struct.  The row's other columns stay in the
    JVM, so only this one is sent to Python.  It is marked nondeterministic so
    that the optimizer never evaluates it twice for one row.
    """
    kind = StructType.fromDDL(f"r {returns}").fields[0].dataType if isinstance(returns, str) else returns
    arrow_kind = to_arrow_type(kind)

    @arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        return pa.array([fn(v.as_py()) for v in values], type=arrow_kind)

    return run.asNondeterministic()


def utf8(column: Column | str) -> Column:
    """A text column as its UTF-8 bytes, which Python reads without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores before it until no column in ``taken`` has it."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name
