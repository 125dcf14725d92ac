"""Encode features as numeric vectors, consistently across training and scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ml.specs import ModelSpec
from orderloom.operators.relational import any_null
from orderloom.session import create_local_df

_TERMS, _INDICATORS = "_terms", "_indicators"


def filter_complete_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Drop rows with a null in any model feature. Missing values are not imputed."""
    return df.filter(~any_null(spec.features))


def summarize_completeness(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return a single-row summary of how many rows ``filter_complete_rows`` keeps and drops."""
    total_count = F.count("*")
    dropped_count = F.count_if(any_null(spec.features))
    return df.agg(
        F.lit(spec.name).alias("model_name"),
        total_count.alias("total_rows"),
        (total_count - dropped_count).alias("kept_rows"),
        dropped_count.alias("dropped_rows"),
        F.try_divide(dropped_count, total_count).alias("dropped_share"),
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns in order, followed by one-hot encoded categorical columns.

    Each categorical column's first level in sort order is dropped as the reference level. It encodes
    as all zeros, as does any level unseen during training.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, spec: ModelSpec) -> FeatureLayout:
        """Collect the levels of all categorical columns in one pass. Expects rows with no null features."""
        column_levels = (
            df.unpivot([], list(spec.categorical), "column", "level")
            .distinct()
            .collect()
        )
        levels = {
            name: sorted(level for column, level in column_levels if column == name)[1:]
            for name in spec.categorical
        }
        return cls(list(spec.numeric), levels)

    @classmethod
    def from_json(cls, text: str) -> FeatureLayout:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def entries(self) -> list[tuple[str, str, str | None]]:
        """The feature name, source column and level at each vector position."""
        indicators = [
            (f"{name}_{level}", name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]
        return [(name, name, None) for name in self.numeric] + indicators

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.entries]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the layout as a DataFrame with one row per zero-based vector position."""
        rows = [(position, *entry) for position, entry in enumerate(self.entries)]
        return create_local_df(
            spark,
            rows,
            "position int, feature_name string, source_column string, level string",
        )

    def encode(self, df: DataFrame) -> Column:
        """Encode the features as an array of doubles. Columns missing from ``df`` encode as zeros."""
        numeric_exprs = [
            F.col(name).cast("double") if name in df.columns else F.lit(0.0)
            for name in self.numeric
        ]
        indicators = [
            _one_hot(
                F.col(name) if name in df.columns else F.lit(None).cast("string"),
                levels,
            )
            for name, levels in self.levels.items()
            if levels
        ]
        return F.concat(F.array(*numeric_exprs), *indicators)

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the values of ``encode`` as a sparse MLlib vector, so storage does not grow with cardinality.

        Null numeric values become NaN.
        """
        numeric_exprs = {
            f"_number_{column}": (
                F.col(column).cast("double") if column in df.columns else F.lit(0.0)
            )
            for column in self.numeric
        }
        encoded_df = df.withColumns(numeric_exprs)
        input_cols = list(numeric_exprs)
        if vocabulary := [
            f"{column}={level}"
            for column, levels in self.levels.items()
            for level in levels
        ]:
            terms = [
                F.concat(F.lit(f"{column}="), column)
                for column in self.levels
                if column in df.columns
            ]
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, _TERMS, _INDICATORS
            )
            encoded_df = vectorizer.transform(
                encoded_df.withColumn(_TERMS, F.array(*terms).cast("array<string>"))
            )
            input_cols.append(_INDICATORS)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
        ).transform(encoded_df)
        return assembled_df.withMetadata(output_col, {}).drop(_TERMS, *input_cols)


def _one_hot(value: Column, levels: Sequence[str]) -> Column:
    """One-hot encode ``value`` by slicing a constant zero-padded array so its single 1 is at the level's index.

    This keeps the query plan size constant for any number of levels, unlike one comparison per level.
    """
    num_levels, zero = len(levels), F.lit(0.0)
    padded_array = F.concat(
        F.array_repeat(zero, num_levels - 1),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, num_levels),
    )
    position = F.zeroifnull(F.array_position(F.lit(list(levels)), value)).cast("int")
    return F.slice(padded_array, num_levels + 1 - position, num_levels)
