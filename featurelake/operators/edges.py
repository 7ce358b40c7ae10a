"""Lines as tables of their edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurelake.functions.flat import flat_shapes
from featurelake.functions.grid import MOST_DEGREES, edges_of


def line_edges(lines: DataFrame, key: str, geometry: str) -> DataFrame:
    """One row for each distinct edge of each line: line_id, ax, ay, bx, by.  Edges whose coordinates are no degrees are left out."""
    kind = lines.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            shapes = flat_shapes(batch.column(1))
            ring, ends = edges_of(shapes)
            row = shapes.row_of_ring[ring]
            good = (np.abs(ends) <= MOST_DEGREES).all(1)
            columns = [batch.column(0).take(pa.array(row[good])), *[pa.array(c) for c in ends[good].T]]
            yield pa.RecordBatch.from_arrays(columns, names=["line_id", "ax", "ay", "bx", "by"])

    return lines.select(key, geometry).mapInArrow(cut, f"line_id {kind}, ax double, ay double, bx double, by double").distinct()
