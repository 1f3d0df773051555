"""Ridge regression on categorical unknowns by preconditioned conjugate gradients.

Each equation models a target as a sum of unknowns, at most one from each block. Both equations and
unknowns stay in DataFrames; each iteration makes one pass over the equations and collects only a
few aggregates to the driver.

When one block, such as the users, has nearly all the unknowns, the equations are bundled by it once.
The same iterates then need no joins or materialized state; see :mod:`halfstar.operators.bundle_kernel`.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
)

from halfstar.operators.bundle_kernel import (
    STEP_TOTALS,
    UserEquations,
    compute_step_totals,
)
from halfstar.operators.bundles import Bundles, bundle_by_user
from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.operators.skew import repartition_with_salt
from halfstar.sources.scratch import materialize, materialize_with_totals, release

_BYTES_PER_UNKNOWN = 16
# Driver memory per unknown outside the bundled block, in numeric values, for its vectors and table row.
_NUMBERS_PER_UNKNOWN = 64


class SolverIterate(NamedTuple):
    """An approximate solution, valid only until the next iterate is requested.

    Attributes:
        solution: One row of ``block``, ``key`` and ``value`` per unknown.
        last_correction: The largest absolute change from re-solving any single unknown with the
            others fixed, measured before this iteration.
        slopes: One row of ``block``, ``key`` and ``slope`` (half the objective's gradient) per
            unknown. Rows for the largest block may be omitted.
    """

    solution: DataFrame
    last_correction: float
    slopes: DataFrame


def conjugate_gradients(
    equations: DataFrame,
    penalties: Mapping[str, float],
    largest_block: str | None = None,
) -> Iterator[SolverIterate]:
    """Yield successive iterates that minimize the weighted squared error plus an L2 penalty.

    Args:
        equations: A table with ``weight``, ``target`` and one BIGINT column per block, which
            holds the key of the equation's unknown, or null if it has none from that block.
        penalties: The L2 regularization strength for each block column.
        largest_block: The block with the most unknowns, used to partition the equations.
    """
    other_blocks = [block for block in penalties if block != largest_block]
    bundles = (
        bundle_by_user(equations, largest_block, other_blocks, _NUMBERS_PER_UNKNOWN)
        if largest_block and other_blocks
        else None
    )
    materialized = (
        bundles.table
        if bundles
        else materialize(
            repartition_with_salt(equations, largest_block)
            if largest_block
            else equations
        )
    )
    try:
        yield from (
            _solve_with_bundles(bundles, penalties, largest_block)
            if bundles
            else _solve_with_joins(materialized, penalties)
        )
    finally:
        release(materialized)


def _solve_with_bundles(
    bundles: Bundles, penalties: Mapping[str, float], user_block: str
) -> Iterator[SolverIterate]:
    # Each block has a padding slot, fixed at 0, for equations with no unknown from that block.
    counts = np.array([len(keys) for keys in bundles.levels.values()])
    ends = np.cumsum(counts + 1)
    is_unknown = ~np.isin(np.arange(ends[-1]), ends - 1)
    key_columns = {
        "block": np.repeat(list(bundles.levels), counts),
        "key": np.concatenate([*bundles.levels.values()]),
    }
    penalty = np.repeat(
        [float(penalties[block]) for block in bundles.levels], counts + 1
    )
    user_equations = UserEquations(
        user_block,
        penalties[user_block],
        dict(zip(bundles.levels, ends - counts - 1)),
        ends[-1],
    )

    weights, residual = (
        bundles.total(user_equations.start, None).reshape(2, -1) * is_unknown
    )
    diagonal = np.where(is_unknown, weights + penalty, 1.0)
    value, direction = np.zeros(ends[-1]), residual / diagonal
    user_value, user_residual, user_direction = (
        np.append(value, scale) for scale in (0.0, 1.0, 1.0)
    )
    while True:
        padded_direction = np.append(direction, 0.0)
        sums = bundles.total(
            user_equations.step,
            (user_residual, user_direction, padded_direction),
            maxima=1,
        )
        user_totals, matvec = np.split(sums, [len(STEP_TOTALS)])
        curvature = matvec * is_unknown + penalty * direction
        other_totals = compute_step_totals(residual, direction, curvature, diagonal)
        step, momentum = _step_and_momentum(
            dict(zip(STEP_TOTALS, user_totals + other_totals))
        )
        value, user_value = value + step * direction, user_value + step * user_direction
        residual = residual - step * curvature
        user_residual = user_residual - step * (user_direction + padded_direction)
        direction = residual / diagonal + momentum * direction
        user_direction = user_residual + momentum * user_direction

        state = pa.table(
            {**key_columns, "value": value[is_unknown], "slope": -residual[is_unknown]}
        )
        other_state = bundles.table.sparkSession.createDataFrame(state)
        user_solution = bundles.map(
            partial(user_equations.values, user_value), "key BIGINT, value DOUBLE"
        )
        solution = other_state.drop("slope").unionByName(
            user_solution.withColumn("block", lit(user_block))
        )
        yield SolverIterate(
            solution,
            float(max(user_totals[0], other_totals[0])),
            other_state.drop("value"),
        )


def _solve_with_joins(
    equations: DataFrame, penalties: Mapping[str, float]
) -> Iterator[SolverIterate]:
    blocks = list(penalties)
    penalty = get(lit([float(value) for value in penalties.values()]), "block")
    residual = col("residual")
    direction = col("direction")
    diagonal = col("diagonal")
    curvature = col("pull") + penalty * direction

    materialized, counts = materialize_with_totals(
        _per_unknown(
            equations, blocks, col("weight"), expr("weight * target AS moment")
        )
        .groupBy("block", "key")
        .agg(
            (F.sum("weight") + penalty).alias("diagonal"),
            F.sum("moment").alias("residual"),
        ),
        **{block: count_if(col("block") == i) for i, block in enumerate(blocks)},
    )
    state = materialized.withColumns(
        {"value": lit(0.0), "direction": residual / diagonal}
    )
    while True:
        previous = materialized
        materialized, totals = materialize_with_totals(
            _with_matvec_product(
                state, equations, {block: counts[block] for block in blocks}
            ),
            residual_norm=F.sum(residual * residual / diagonal),
            curvature_norm=F.sum(curvature * curvature / diagonal),
            overlap=F.sum(residual * curvature / diagonal),
            bend=F.sum(direction * curvature),
            correction=F.max(F.abs(residual / diagonal)),
        )
        release(previous)
        step, momentum = _step_and_momentum(totals)
        state = materialized.withColumns(
            {
                "value": col("value") + step * direction,
                "residual": residual - step * curvature,
                "direction": (residual - step * curvature) / diagonal
                + momentum * direction,
            }
        ).drop("pull")
        block_name = get(lit(blocks), "block").alias("block")
        slopes = state.select(block_name, "key", (-residual).alias("slope"))
        yield SolverIterate(
            state.select(block_name, "key", "value"),
            totals["correction"] or 0.0,
            slopes,
        )


def _step_and_momentum(totals: dict) -> tuple[float, float]:
    if not totals["bend"]:
        return 0.0, 0.0
    step = totals["residual_norm"] / totals["bend"]
    # Derive the next residual norm from this pass's totals to avoid an extra pass.
    decrease = 2 * step * totals["overlap"] - step**2 * totals["curvature_norm"]
    return step, max(1 - decrease / totals["residual_norm"], 0.0)


def _with_matvec_product(
    state: DataFrame, equations: DataFrame, block_sizes: dict[str, int]
) -> DataFrame:
    """Add ``pull``, the product of the weighted Gram matrix and the ``direction`` vector."""
    lookups = [
        LookupTable(
            state.filter(col("block") == i).selectExpr(
                f"key AS {block}", f"direction AS d{i}"
            ),
            [block],
            size=n_unknowns * _BYTES_PER_UNKNOWN,
        )
        for i, (block, n_unknowns) in enumerate(block_sizes.items())
    ]
    direction_sum = " + ".join(f"coalesce(d{i}, 0)" for i in range(len(block_sizes)))
    matvec_term = expr(f"weight * ({direction_sum}) AS pull")
    contributions = _per_unknown(
        look_up_all(equations, lookups), block_sizes, matvec_term
    )
    # Union each unknown's single state row into the same aggregation to avoid a join.
    state_columns = [name for name in state.columns if name not in ("block", "key")]
    return (
        contributions.unionByName(state, allowMissingColumns=True)
        .groupBy("block", "key")
        .agg(*(F.sum(name).alias(name) for name in [*state_columns, "pull"]))
    )


def _per_unknown(
    equations: DataFrame, blocks: Iterable[str], *values: Column
) -> DataFrame:
    unknowns = posexplode(array(*blocks)).alias("block", "key")
    return equations.select(unknowns, *values).filter(isnotnull("key"))
