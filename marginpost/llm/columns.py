"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TextFunction = Callable[[pa.Array], pa.Array]

_SLICE_BYTES = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = f"_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def map_texts(
    text: Column | str, factory: Callable[[], TextFunction], return_type: str
) -> Column:
    """Apply an Arrow function to a text column. ``factory`` creates the function once per task."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    return F.arrow_udf(map_batches, return_type)(F.make_valid_utf8(text_or_empty(text)))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` to bound task memory. Texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*start_rows.tolist(), len(texts)]))
