"""Hierarchical additive regression, with one table of per-group effects for each layer.

Suited to high-cardinality features such as routes. Layers are ordered from coarse to fine, and each
is fitted on the residuals of the previous ones. Effects of smaller groups are shrunk more strongly
toward zero, so rare or unseen groups fall back to the coarser layers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from flagfall.functions.keys import row_hash
from flagfall.functions.numbers import collect_scalar
from flagfall.sources.scratch import materialize

Layer = Sequence[str]


@dataclass(frozen=True)
class EffectsModel:
    mean: float
    effects: tuple[tuple[Layer, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, layers: Sequence[Layer], prior_weight: float
    ) -> EffectsModel:
        """Fit on pre-aggregated data with a count (``rows``) and a mean ``target`` per row.

        ``prior_weight`` is the group size at which an observed effect is shrunk by half.
        """
        row_count, target = col("rows"), col("target")
        train_df = materialize(train_df, "cells")
        mean = collect_scalar(train_df, F.sum(row_count * target) / F.sum(row_count))
        effect = F.sum(row_count * (target - col("prediction"))) / (
            F.sum(row_count) + prior_weight
        )
        model = cls(mean)
        for layer in layers:
            grouped = model.predict(train_df).groupBy(row_hash(layer).alias("group"))
            effects_df = materialize(grouped.agg(effect.alias("effect")), "effects")
            model = cls(mean, (*model.effects, (layer, effects_df)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Effect tables are materialized, and broadcast if small."""
        df = df.withColumn("prediction", lit(float(self.mean)))
        for layer, effects_df in self.effects:
            df = (
                df.join(effects_df, row_hash(layer) == col("group"), "left")
                .withColumn("prediction", col("prediction") + zeroifnull("effect"))
                .drop("group", "effect")
            )
        return df
