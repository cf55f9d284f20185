"""Column expressions for feature vectors stored as ``array<double>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from deskmill.functions.columns import ColumnOrName, as_column
from deskmill.functions.numbers import is_finite


def is_complete(vector: ColumnOrName, size: int) -> Column:
    """Check whether the vector has exactly ``size`` elements, all of them finite."""
    return F.coalesce(
        (F.size(vector) == size) & F.forall(vector, is_finite), F.lit(False)
    )


def pick_slots(vector: ColumnOrName, slots: Sequence[int]) -> Column:
    """Select the values at the given zero-based indices, returning null for those out of bounds."""
    return F.array(*(F.get(vector, slot) for slot in slots))


def elementwise_product(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Multiply each element by its corresponding weight."""
    return F.zip_with(
        vector,
        F.lit([float(weight) for weight in weights]),
        lambda x, weight: x * weight,
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum a numeric array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of the vector and the weights, summing in index order."""
    return array_sum(elementwise_product(vector, weights))


def argmax(vector: ColumnOrName) -> Column:
    """Return the zero-based index of the largest value, breaking ties by lowest index."""
    return (F.array_position(as_column(vector), F.array_max(vector)) - 1).cast("int")


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector with ``values`` at ``indices``, which must be in ascending order.

    Spark has no function that builds a sparse vector, but it can parse one from JSON without leaving the JVM.
    """
    fields = {"type": F.lit(0), "size": size, "indices": indices, "values": values}
    vector_json = F.to_json(
        F.array(F.struct(*(value.alias(name) for name, value in fields.items())))
    )
    return F.from_json(vector_json, ArrayType(VectorUDT()))[0]
