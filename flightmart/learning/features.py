"""Null-safe features for linear models that scale to large tables and high cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, Predictor
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    lit,
    log2,
    rint,
    zeroifnull,
)

from flightmart.operators.joins import join_skewed

# Maximum size of an MLlib vector.
VECTOR_CAPACITY = 2**31 - 1


@dataclass(frozen=True)
class LinearTerm:
    """A fitted linear predictor: ``base`` plus one coefficient per category, looked up by token."""

    base: Column
    effects: Sequence[tuple[Column, DataFrame]] = ()

    def added_to(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction to ``rows`` as ``output_col``. Unseen category values contribute 0."""
        rows = rows.withColumn(output_col, self.base)
        for token, lookup_df in self.effects:
            joined = join_skewed(
                rows.withColumn("_token", token), lookup_df, "_token", "left"
            )
            rows = joined.withColumn(
                output_col, col(output_col) + zeroifnull("_effect")
            )
            rows = rows.drop(*lookup_df.columns)
        return rows


@dataclass(frozen=True)
class Features:
    """Named feature expressions with few distinct values. Null is treated as its own category."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def group(self, rows: DataFrame, *extra_keys: str) -> GroupedData:
        """Group by all features so each group can be aggregated into one weighted training row.

        Only this aggregation scans every row; the training iterations then run over the groups.
        """
        columns = {**self.categories, **self.numbers}
        return rows.groupBy(
            *(value.alias(name) for name, value in columns.items()), *extra_keys
        )

    def fit(self, estimator: Predictor, grouped_df: DataFrame) -> LinearTerm:
        """Fit a linear model to ``grouped_df``, one-hot encoding the categorical features."""
        tokens = [_category_token(name, col(name)) for name in self.categories]
        stages = [
            CountVectorizer(
                inputCol="tokens", outputCol="indicators", vocabSize=VECTOR_CAPACITY
            ),
            VectorAssembler(
                inputCols=[*self.numbers, "indicators"], outputCol="features"
            ),
            estimator,
        ]
        pipeline_model = Pipeline(stages=stages).fit(
            grouped_df.withColumn("tokens", array(*tokens))
        )
        vectorizer, _, model = pipeline_model.stages

        weights = iter(model.coefficients.toArray().tolist())
        numeric_terms = [value * next(weights) for value in self.numbers.values()]
        token_weights = dict(zip(vectorizer.vocabulary, weights, strict=True))
        lookups = []
        for name, value in self.categories.items():
            vocab = [
                token for token in token_weights if token.partition("=")[0] == name
            ]
            table = pa.table(
                {"_token": vocab, "_effect": [token_weights[token] for token in vocab]}
            )
            lookups.append(
                (
                    _category_token(name, value),
                    grouped_df.sparkSession.createDataFrame(table),
                )
            )
        return LinearTerm(sum(numeric_terms, lit(model.intercept)), lookups)


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index of ``1 + value``. Negative values are treated as 0."""
    return rint(log2(1.0 + greatest(value, lit(0))) * buckets_per_doubling).cast("int")


def _category_token(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value.cast("string"))
