"""Vectors in array columns, and in the matrices that tasks work on."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

# Doubles hold every whole number up to this size, and beyond it nothing but whole numbers.
MAX_EXACT_DOUBLE = 2.0**52


def is_finite(vector: Column | str) -> Column:
    """Whether a vector isn't null and holds no null, NaN or infinity."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def quantise(embedding: Column | str, scale: float) -> Column:
    """``floor(scale * x)`` for every component. They are doubles, so that no finite one is too large."""

    def floored(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(
            F.abs(scaled) < MAX_EXACT_DOUBLE, floor(scaled).cast("double")
        ).otherwise(scaled)

    return transform(embedding, floored)


def vectors_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors without null components as rows of ``width``: cut off beyond it, or filled up with zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
