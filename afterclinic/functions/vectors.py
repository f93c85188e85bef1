"""Vector arithmetic on short arrays of doubles."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, lit


def array_literal(values: np.ndarray) -> Column:
    """Encode a vector or matrix as one literal, so generated code is reused across values."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def multiply_by_matrix(vector: str, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a constant matrix, unrolled to enable Spark code generation."""
    dot_products = [
        " + ".join(f"`{vector}`[{n}] * {weight!r}D" for n, weight in enumerate(column))
        for column in matrix.T.tolist()
    ]
    return expr(f"array({', '.join(dot_products)})")


def weighted_sum(vector: str, weight: str, length: int) -> Column:
    """Aggregate vectors of the given length into an element-wise weighted sum."""
    return array(*[F.sum(col(vector)[i] * col(weight)) for i in range(length)])
