"""Vector arithmetic on array columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, zip_with


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Return the dot product, unrolled because higher-order array functions lack codegen support."""
    return expr(
        " + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(length)) or "0D"
    )


def add_scaled_vector(
    vector_col: str, scale: Column, constant_vector: list[float]
) -> Column:
    """Add ``scale`` times ``constant_vector`` to a vector column, element-wise."""
    constant_array = lit(np.array(constant_vector, dtype=float))
    return zip_with(vector_col, constant_array, lambda x, y: x + scale * y)
