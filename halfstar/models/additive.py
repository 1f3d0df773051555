"""The additive-effects model as a Spark ML estimator."""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasRegParam
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from halfstar.models.effects import (
    DEFAULT_PENALTY,
    FIVE_FACTORS,
    Variant,
    factor_name,
    fit_variants,
)
from halfstar.models.persistence import TableModel
from halfstar.operators.joins import LookupTable, look_up_all
from halfstar.sources.tables import literal_table, union_all

COLD_START_POLICIES = ("null", "zero")


class _AdditiveParams(HasLabelCol, HasPredictionCol, HasRegParam):
    factorCols = Param(
        Params._dummy(),
        "factorCols",
        "columns that each get an effect per value, in fitting order",
        TypeConverters.toListString,
    )
    coldStart = Param(
        Params._dummy(),
        "coldStart",
        "what an unseen level does: 'null' leaves the row unscored, 'zero' adds no effect",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            labelCol="rating",
            factorCols=list(FIVE_FACTORS),
            regParam=DEFAULT_PENALTY,
            coldStart="null",
        )

    def getFactorCols(self) -> list[str]:
        return self.getOrDefault(self.factorCols)

    def getColdStart(self) -> str:
        return self.getOrDefault(self.coldStart)


class AdditiveEffects(
    Estimator, _AdditiveParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Models a rating as the global mean plus one regularized effect per factor column.

    The factors are fitted once each, in order; see :mod:`halfstar.models.effects`. Null is treated
    as a separate level. The label must not be null.
    """

    @keyword_only
    def __init__(
        self,
        *,
        factorCols: Sequence[str] = FIVE_FACTORS,
        regParam: float = DEFAULT_PENALTY,
        coldStart: str = "null",
        labelCol: str = "rating",
        predictionCol: str = "prediction",
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "AdditiveEffectsModel":
        variant = Variant(tuple(self.getFactorCols()), self.getRegParam())
        ratings = dataset.select(
            *variant.factors, col(self.getLabelCol()).alias("rating")
        )
        fitted = fit_variants(ratings, [variant])
        model = AdditiveEffectsModel(
            fitted.effects_of(variant), mean=fitted.mean, n=fitted.n
        )
        return self._copyValues(model)


class AdditiveEffectsModel(TableModel, _AdditiveParams):
    """A fitted global mean and, in ``tables``, one table of level, ``n`` and ``effect`` per factor.

    ``transform`` adds an effect column per factor, such as ``movie_effect``, and the unclipped
    prediction. The effect is null for an unseen level, regardless of the cold-start policy.
    """

    @property
    def mean(self) -> float | None:
        """The mean training rating, or None if the training set was empty."""
        return self.constants["mean"]

    @property
    def n(self) -> int:
        """The number of training ratings."""
        return self.constants["n"]

    @property
    def effect_columns(self) -> list[str]:
        """The names of the effect columns added by ``transform``."""
        return [f"{factor_name(factor)}_effect" for factor in self.tables]

    def with_cold_start(self, policy: str) -> "AdditiveEffectsModel":
        """Return a copy of the model with the given cold-start policy."""
        return self.copy({self.coldStart: policy})

    def effects(
        self, level_col: str = "level", level_type: str = "string"
    ) -> DataFrame:
        """Return all effects and the global mean as rows of ``factor``, level, ``n`` and ``effect``."""
        level_effects = union_all(
            table.select(
                lit(factor_name(factor)).alias("factor"),
                col(factor).cast(level_type).alias(level_col),
                "n",
                "effect",
            )
            for factor, table in self.tables.items()
        )
        global_mean = literal_table(
            level_effects.sparkSession,
            [("mean", None, self.n, self.mean)] if self.n else [],
            f"factor STRING, {level_col} {level_type}, n BIGINT, effect DOUBLE",
        )
        return level_effects.unionByName(global_mean)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getColdStart() not in COLD_START_POLICIES:
            raise ValueError(f"coldStart must be one of {COLD_START_POLICIES}.")
        lookups = [
            LookupTable(table.select(factor, col("effect").alias(name)), [factor])
            for (factor, table), name in zip(self.tables.items(), self.effect_columns)
        ]
        get_effect = zeroifnull if self.getColdStart() == "zero" else col
        prediction = sum(
            map(get_effect, self.effect_columns), lit(self.mean).cast("double")
        )
        return look_up_all(dataset, lookups).select(
            *dataset.columns,
            *self.effect_columns,
            prediction.alias(self.getPredictionCol()),
        )


def fit_effects(
    ratings: DataFrame,
    factors: Sequence[str] = FIVE_FACTORS,
    penalty: float = DEFAULT_PENALTY,
) -> AdditiveEffectsModel:
    """Fit an additive model to a table with the standard column names."""
    return AdditiveEffects(factorCols=factors, regParam=penalty).fit(ratings)
