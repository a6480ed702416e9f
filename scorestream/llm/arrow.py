"""Arrow-batch helpers shared by the text operators.

Rows pass through Python as Arrow batches, so identifiers keep their exact
type even where they are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes that one step of a vectorised kernel works on. A longer single text is a step of its own.
STEP_BYTES = 2 << 20


def pieces(batch: pa.RecordBatch, column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``step_bytes`` of text each."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    step = (np.cumsum(sizes) - sizes) // step_bytes
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def add_text_columns(
    docs: DataFrame,
    text: str,
    added: StructType,
    compute: Callable[[list[str | None]], Sequence[Sequence]],
) -> DataFrame:
    """Append columns computed from one text column, a bounded run of rows at a time.

    ``compute`` takes the texts of a run and returns one sequence for each
    field of ``added``. A column of ``docs`` that has the name of an added one
    is replaced.
    """
    names = {name.lower() for name in added.names}
    kept = [field for field in docs.schema.fields if field.name.lower() not in names]
    carried = [field.name for field in kept]
    inputs = carried if text in carried else [*carried, text]
    out = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(out)
        for batch in batches:
            for piece in pieces(batch, text):
                values = compute(piece.column(text).to_pylist())
                columns = [piece.column(name) for name in carried]
                columns += [pa.array(v, type=schema.field(f.name).type) for v, f in zip(values, added.fields)]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return docs.select(inputs).mapInArrow(run, out)
