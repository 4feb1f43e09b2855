"""Categorical encoding and numeric scaling, with statistics fitted on training rows only."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, lit, zeroifnull

from forecourt.concurrency import run_concurrently
from forecourt.functions.constants import constant, map_lookup
from forecourt.functions.missing import category, finite_or_null
from forecourt.operators.columns import fill_category, require_columns
from forecourt.sources.tables import collect_at_most

# A vocabulary is part of the model and is sent to every task. Beyond this size, use frequency encoding.
MAX_VOCABULARY = 100_000
# Categories with fewer rows are not target-encoded, because the encoding would leak those rows' own targets.
MIN_TARGET_ENCODING_ROWS = 3
# Each target encoding is shrunk towards the global mean, which is weighted as this many extra rows.
TARGET_ENCODING_SMOOTHING = 2


@dataclass(frozen=True)
class FeatureSpec:
    """The feature, target and key columns. ``key`` identifies a row and determines its fold and training order."""

    categorical: Sequence[str]
    numeric: Sequence[str]
    target: str
    key: str = "record_id"

    @property
    def inputs(self) -> list[str]:
        return [*self.categorical, *self.numeric]


def labelled_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep the rows with a finite target, which can be used for training or evaluation."""
    return df.filter(finite_or_null(spec.target).isNotNull())


@dataclass(frozen=True)
class Vocabulary:
    """Each column's training categories in code point order, mapped to their smoothed target encoding, if any."""

    values: dict[str, dict[str, float | None]]

    def number(self, name: str) -> Column:
        """Return the category's zero-based index in the column's vocabulary, or null if it is unseen."""
        return map_lookup(
            category(name),
            {value: index for index, value in enumerate(self.values[name])},
            "int",
        )

    def figure(
        self, name: str, encodings: Iterable[float | None], default: float
    ) -> Column:
        """Map each category to its entry in ``encodings`` (in vocabulary order), or to ``default`` if it has none."""
        return coalesce(
            map_lookup(
                category(name), dict(zip(self.values[name], encodings)), "double"
            ),
            lit(default),
        )

    def indicator_names(self, drop_first: bool) -> list[str]:
        """Return the ``column=value`` name of every one-hot indicator, ordered by column."""
        return [
            f"{name}={value}"
            for name, categories in self.values.items()
            for value in list(categories)[drop_first:]
        ]

    def active_indicators(self, drop_first: bool) -> list[Column]:
        """Return each column's active index into `indicator_names`, or null for dropped and unseen categories."""
        indices = count()
        return [
            map_lookup(
                category(name), dict(zip(list(categories)[drop_first:], indices)), "int"
            )
            for name, categories in self.values.items()
        ]

    def indicators(self, name: str) -> Column:
        """One-hot encode a column as a dense array, without dropping any category."""
        size = len(self.values[name])
        # Slice a zero-padded array with a single 1 in the middle. For an unseen category, the slice is all zeros.
        template = constant([0.0] * size + [1.0] + [0.0] * size, "array<double>")
        return F.slice(
            template, -size - 1 - coalesce(self.number(name), lit(size)), size
        )


def fit_vocabulary(
    train_df: DataFrame, columns: Sequence[str], target: str | None = None
) -> Vocabulary:
    """Collect each column's distinct values and target encodings. Nulls and empty strings count as one category."""
    values = {name: {} for name in columns}
    if columns:
        labelled_df = fill_category(train_df, columns).withColumn(
            "_target", finite_or_null(target or lit(None))
        )
        by_value = labelled_df.unpivot(
            "_target", list(columns), "name", "value"
        ).groupBy("name", "value")
        stats_df = by_value.agg(
            F.count("_target").alias("rows"),
            zeroifnull(F.sum("_target")).alias("total"),
        )
        category_stats = sorted(
            collect_at_most(stats_df, MAX_VOCABULARY, "distinct categories")
        )
        global_mean = sum(row.total for row in category_stats) / max(
            sum(row.rows for row in category_stats), 1
        )
        for name, value, row_count, target_sum in category_stats:
            encoding = (target_sum + TARGET_ENCODING_SMOOTHING * global_mean) / (
                row_count + TARGET_ENCODING_SMOOTHING
            )
            values[name][value] = (
                encoding if row_count >= MIN_TARGET_ENCODING_ROWS else None
            )
    return Vocabulary(values)


@dataclass(frozen=True)
class ColumnStats:
    """Statistics of a column's finite values. ``deviation`` is the population standard deviation, or 1 if constant."""

    count: int
    mean: float | None
    deviation: float
    low: float | None
    high: float | None


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric columns using their training mean and standard deviation."""

    spreads: dict[str, ColumnStats]

    def scaled(self, name: str) -> Column:
        """Return the standardised value, or null if it is not finite or the column had no training values."""
        stats = self.spreads[name]
        return (finite_or_null(name) - lit(stats.mean).cast("double")) / stats.deviation


def fit_scaler(train_df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Compute summary statistics for all columns in one scan."""
    numeric_df = train_df.select(*map(finite_or_null, columns)).toDF(
        *[f"x{i}" for i in range(len(columns))]
    )
    agg_exprs = [
        f"struct(count({x}), avg({x}), stddev_pop({x}), min({x}), max({x})) AS {x}"
        for x in numeric_df.columns
    ]
    stats = {}
    for name, (row_count, mean, stddev, low, high) in zip(
        columns, numeric_df.selectExpr(*agg_exprs).collect()[0]
    ):
        # Floating-point error can give a constant column an inexact mean and a non-zero standard deviation.
        stats[name] = ColumnStats(
            row_count,
            *((low, 1.0) if low == high else (mean, stddev or 1.0)),
            low,
            high,
        )
    return Scaler(stats)


@dataclass(frozen=True)
class Preprocessor:
    """The feature transformations fitted on the training rows and applied before the regressor."""

    spec: FeatureSpec
    vocabulary: Vocabulary
    scaler: Scaler

    @classmethod
    def from_dict(cls, state: dict) -> Preprocessor:
        """Rebuild a preprocessor from the output of ``dataclasses.asdict``."""
        stats = {
            name: ColumnStats(**fields)
            for name, fields in state["scaler"]["spreads"].items()
        }
        return cls(
            FeatureSpec(**state["spec"]),
            Vocabulary(**state["vocabulary"]),
            Scaler(stats),
        )

    @property
    def target(self) -> ColumnStats:
        return self.scaler.spreads[self.spec.target]

    @cached_property
    def numbers(self) -> dict[str, Column]:
        """The standardised numeric features, with missing values imputed as 0 (the training mean after scaling)."""
        return {
            name: coalesce(self.scaler.scaled(name), lit(0.0))
            for name in self.spec.numeric
        }

    @cached_property
    def indicator_vector(self) -> Column:
        """A feature array of the one-hot encoded categories followed by the standardised numeric features."""
        return concat(
            *map(self.vocabulary.indicators, self.spec.categorical),
            array(*self.numbers.values()),
        )

    @cached_property
    def filled_numbers(self) -> dict[str, Column]:
        """The unscaled numeric features for tree models, with missing values imputed as the training mean."""
        stats = self.scaler.spreads
        return {
            name: coalesce(finite_or_null(name), lit(stats[name].mean or 0.0))
            for name in self.spec.numeric
        }

    @cached_property
    def position_vector(self) -> Column:
        """An array with one entry per feature, with each category encoded as its one-hot index, or -1 if unseen."""
        indices = [
            coalesce(index, lit(-1.0))
            for index in self.vocabulary.active_indicators(False)
        ]
        return array(*indices, *self.filled_numbers.values())

    @cached_property
    def level_vector(self) -> Column:
        """An array with one entry per feature, with categories target-encoded.

        A single split can then separate all expensive makes from all cheap ones, and training cost does not grow with
        the vocabulary. Unseen and very rare categories fall back to the mean training target.
        """
        encodings = self.vocabulary.values
        encoded_columns = [
            self.vocabulary.figure(name, encodings[name].values(), self.target.mean)
            for name in encodings
        ]
        return array(*encoded_columns, *self.filled_numbers.values())


def fit_preprocessor(train_df: DataFrame, spec: FeatureSpec) -> Preprocessor:
    """Fit the vocabulary and the scaler concurrently. They read different feature columns."""
    require_columns(
        train_df, [*spec.inputs, spec.target], "columns needed for training"
    )
    vocabulary, scaler = run_concurrently(
        train_df.sparkSession,
        lambda: fit_vocabulary(train_df, spec.categorical, spec.target),
        lambda: fit_scaler(train_df, [*spec.numeric, spec.target]),
    )
    return Preprocessor(spec, vocabulary, scaler)
