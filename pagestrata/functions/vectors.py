"""Column expressions for ``features``, an article's unscaled feature vector.

Scaling is applied through per-feature weights instead of rewriting the vector. This lets scaled and
unscaled models share one copy of the data, and keeps equal differences exactly equal after scaling.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vector of constants, or a SQL expression that evaluates to an array.
Vector = Sequence[float] | str


def _element_sql(vector: Vector, index: int) -> str:
    if isinstance(vector, str):
        return f"{vector}[{index}]"
    return f"double('{float(vector[index])!r}')"


def _offsets_sql(origin: Vector, weights: Vector, width: int) -> list[str]:
    """Build one weighted offset expression per feature, since array lambdas bypass codegen."""
    return [
        f"(features[{index}] - {_element_sql(origin, index)}) * {_element_sql(weights, index)}"
        for index in range(width)
    ]


def _squared_offsets_sql(centre: Vector, weights: Vector, width: int) -> list[str]:
    return [f"pow({offset}, 2)" for offset in _offsets_sql(centre, weights, width)]


def _to_double_array(elements: Iterable[str]) -> Column:
    return F.expr(f"cast(array({', '.join(elements)}) AS array<double>)")


def standardised(mean: Vector, weights: Vector, width: int) -> Column:
    """Centre and scale the features; adding 0 normalises -0 to 0 for zero-weight features."""
    return _to_double_array(
        f"{offset} + 0" for offset in _offsets_sql(mean, weights, width)
    )


def distance_terms(centre: Vector, weights: Vector, width: int) -> Column:
    """Return each feature's contribution to the squared distance from a centroid."""
    return _to_double_array(_squared_offsets_sql(centre, weights, width))


def squared_distances(centres: Iterable[Vector], weights: Vector, width: int) -> Column:
    """Return the squared Euclidean distance to each centroid."""
    return _to_double_array(
        " + ".join(_squared_offsets_sql(centre, weights, width)) for centre in centres
    )


def mean_vector(width: int) -> Column:
    """Aggregate feature vectors into their element-wise mean."""
    return _to_double_array(f"avg(features[{i}])" for i in range(width))


def array_argmin(array_col: str) -> Column:
    """Return the zero-based index of the first minimum in an array."""
    return (F.array_position(array_col, F.array_min(array_col)) - 1).cast("int")


def is_finite_vector(array_col: str, width: int) -> Column:
    """Check that an array has exactly ``width`` values and none is null, NaN or infinite."""
    infinity = F.lit(float("inf")).cast("float")
    # array_contains returns null if nothing matches and an element is null. NaN sorts above infinity.
    is_complete = (F.size(array_col) == width) & ~F.array_contains(array_col, infinity)
    return (
        is_complete
        & (F.array_min(array_col) > -infinity)
        & (F.array_max(array_col) < infinity)
    )
