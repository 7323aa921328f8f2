"""Resample a corpus to target proportions using iterative proportional fitting (IPF), also known as raking.

Source, language and topic targets cannot be fitted independently, because each source has its own language and topic
distribution. Raking assigns a factor to every value of every dimension and rescales one dimension at a time until all
marginal token totals match their targets. A document's sampling rate is the product of its factors.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    zeroifnull,
)

from reelrank.llm.corpus import uniform, unique_column_name, with_struct_fields
from reelrank.llm.kernels.text import Texts, map_slices
from reelrank.runtime import materialize

DIMENSIONS = ("source", "lang", "topic")
TOPIC_BITS = 3
MAX_CARDINALITY = 100_000
MAX_LOCAL_CELLS = 1_000_000

_MIN_TOPIC_WORD_BYTES = 5
_MAX_FACTOR = 1e12

_log = logging.getLogger(__name__)

Shares = Mapping[str | None, float]


@dataclass(frozen=True)
class Marginal:
    """A dimension's distinct `values`, with the available, target and expected token counts and the factor of each."""

    values: list[str | None]
    available: np.ndarray
    target: np.ndarray
    expected: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Fitted marginals keyed by column name, and the maximum sampling rate per document."""

    margins: dict[str, Marginal]
    max_epochs: float

    def miss(self) -> float:
        """Return the maximum absolute error between expected and target totals, as a fraction of the mixture."""
        return max(
            _max_relative_error(marginal.expected, marginal.target)
            for marginal in self.margins.values()
        )


def profile_documents(docs: DataFrame, topic_bits: int = TOPIC_BITS) -> DataFrame:
    """Add `n_tokens` (the word count) and `topic` columns to a corpus that has neither.

    The topic is a SimHash of the text's distinct longer words, using `topic_bits` random hyperplanes, so texts with
    similar vocabulary tend to share a topic. Null and empty texts get zero tokens and topic 0.
    """

    def profile_slice(column: pa.Array) -> pa.Array:
        texts = Texts(pc.ascii_lower(column))
        terms = texts.terms()
        vocabulary = (
            texts.hashes(terms).where(terms.lengths >= _MIN_TOPIC_WORD_BYTES).distinct()
        )
        topics = np.zeros(len(texts), np.int64)
        for bit in range(topic_bits):
            topics += (
                2 * vocabulary.sums((vocabulary.values >> bit) & 1 == 1)
                > vocabulary.sizes
            ) << bit
        return pa.StructArray.from_arrays(
            [terms.starts.sizes, topics], ["n_tokens", "topic"]
        )

    @arrow_udf("n_tokens bigint, topic bigint")
    def profile_text(texts: pa.Array) -> pa.Array:
        return map_slices(profile_slice, texts)

    return with_struct_fields(docs, profile_text("text"))


def fit(
    docs: DataFrame,
    targets: Mapping[str, Shares] | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    token_share: float = 0.5,
    exponent: float = 0.5,
    max_epochs: float = 1.0,
    max_sweeps: int = 200,
    tolerance: float = 1e-6,
) -> Mixture:
    """Fit raking factors that sample `token_share` of the total `n_tokens` and match each dimension's targets.

    `targets` maps each dimension to weights keyed by value (cast to string); omitted values get weight 0. A dimension
    without targets is weighted by its current totals raised to `exponent`, which flattens its distribution. Null is
    treated as a regular value, and a null `n_tokens` counts as 0. Sampling rates are capped at `max_epochs`: if a
    value has too few tokens to reach its target, the shortfall is redistributed to the others. Conflicting targets
    get a best-effort fit within `max_sweeps` iterations and log a warning; `Mixture.miss` reports the residual error.

    The corpus is scanned once, into a contingency table of token counts per combination of values.
    """
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    tokens_df = docs.select(
        *(col(name).cast("string") for name in dimensions), "n_tokens"
    ).toDF(*names, "tokens")
    cells = materialize(
        tokens_df.groupBy(names).agg(
            zeroifnull(F.sum("tokens")).cast("double").alias("tokens")
        )
    )
    values, compute_totals = (
        _rake_locally if cells.count() <= MAX_LOCAL_CELLS else _rake_in_spark
    )(cells, names)
    if max(map(len, values)) > MAX_CARDINALITY:
        raise ValueError(
            f"a dimension has over {MAX_CARDINALITY} values; group them before mixing"
        )

    factors = [np.ones(len(categories)) for categories in values]
    available = [compute_totals(factors, axis, np.inf) for axis in range(len(names))]
    target_totals = []
    for dimension, categories, counts in zip(dimensions, values, available):
        shares = (targets or {}).get(dimension)
        weights = (
            counts**exponent
            if shares is None
            else np.array([shares.get(value, 0.0) for value in categories])
        )
        target_totals.append(
            _allocate_with_caps(
                weights, counts * max_epochs, token_share * counts.sum()
            )
        )
    token_budget = min(target.sum() for target in target_totals)
    target_totals = [
        target * token_budget / (target.sum() or 1) for target in target_totals
    ]

    factors[0] *= min(token_share, max_epochs)
    for _ in range(max_sweeps):
        errors = []
        for axis, target in enumerate(target_totals):
            totals = compute_totals(factors, axis, max_epochs)
            errors.append(_max_relative_error(totals, target))
            correction = np.divide(
                target, totals, out=np.ones(len(target)), where=totals > 0
            )
            factors[axis] = np.minimum(factors[axis] * correction, _MAX_FACTOR)
        if max(errors) <= tolerance:
            break

    expected = [compute_totals(factors, axis, max_epochs) for axis in range(len(names))]
    mixture = Mixture(
        dict(
            zip(
                dimensions,
                map(Marginal, values, available, target_totals, expected, factors),
            )
        ),
        max_epochs,
    )
    if mixture.miss() > 0.01:
        _log.warning(
            "the targets cannot all be met: one is missed by %.1f%% of the mixture",
            100 * mixture.miss(),
        )
    return mixture


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling `rate` and a sampled `n_copies` with mean `rate`. Requires no shuffle.

    Values not seen during fitting get rate 0. Sampling is deterministic given `seed`, `doc_id` and `text`, so task
    retries and duplicate rows produce the same result.
    """
    marginals = mixture.margins
    values = [m.values for m in marginals.values()]
    factors = [m.factors for m in marginals.values()]
    rates_df = _with_rate(docs, list(marginals), values, factors, mixture.max_epochs)
    return rates_df.withColumn(
        "n_copies", ceil(col("rate") - uniform(seed, "doc_id", "text")).cast("int")
    )


def sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the resampled corpus: each `sample_mixture` row repeated `n_copies` times, with a zero-based `epoch`."""
    sampled_df = sample_mixture(docs, mixture, seed).where("n_copies > 0")
    return sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), col("n_copies") - 1))
    )


def _allocate_with_caps(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap to the uncapped entries."""
    is_capped = (weights <= 0) | (caps <= 0)
    allocations = np.zeros(len(weights))
    while not is_capped.all():
        allocations[~is_capped] = (
            (total - allocations[is_capped].sum())
            * weights[~is_capped]
            / weights[~is_capped].sum()
        )
        exceeds_cap = allocations > caps
        if not exceeds_cap.any():
            break
        allocations[exceeds_cap], is_capped = caps[exceeds_cap], is_capped | exceeds_cap
    return allocations


def _max_relative_error(totals: np.ndarray, target: np.ndarray) -> float:
    return float(np.abs(totals - target).max(initial=0) / (target.sum() or 1))


def _sort_nulls_first(values: Sequence[str | None]) -> list[str | None]:
    return sorted(values, key=lambda value: (value is not None, value))


def _rake_locally(
    cells: DataFrame, names: list[str]
) -> tuple[list[list], Callable[..., np.ndarray]]:
    """Collect `cells` to the driver; return each dimension's values and a function that computes marginal totals."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in names])
    values = [_sort_nulls_first(table[name].unique().to_pylist()) for name in names]
    codes = [
        pc.index_in(table[name], pa.array(categories, pa.string())).to_numpy()
        for name, categories in zip(names, values)
    ]

    def compute_totals(
        factors: list[np.ndarray], axis: int, max_rate: float
    ) -> np.ndarray:
        rates = np.minimum(
            np.prod(
                [factor[indices] for factor, indices in zip(factors, codes)], axis=0
            ),
            max_rate,
        )
        return np.bincount(
            codes[axis], rates * table["tokens"].to_numpy(), len(values[axis])
        )

    return values, compute_totals


def _rake_in_spark(
    cells: DataFrame, names: list[str]
) -> tuple[list[list], Callable[..., np.ndarray]]:
    """Like `_rake_locally`, but compute the totals with Spark aggregations when `cells` is too large to collect."""
    values = [
        _sort_nulls_first(
            [row[0] for row in cells.select(name).distinct().take(MAX_CARDINALITY + 1)]
        )
        for name in names
    ]

    def compute_totals(
        factors: list[np.ndarray], axis: int, max_rate: float
    ) -> np.ndarray:
        rates_df = _with_rate(cells, names, values, factors, max_rate)
        totals = dict(
            rates_df.groupBy(names[axis]).agg(expr("sum(rate * tokens)")).collect()
        )
        return np.array([totals[value] for value in values[axis]])

    return values, compute_totals


def _with_rate(
    df: DataFrame,
    dimensions: list[str],
    values: list[list],
    factors: list[np.ndarray],
    max_rate: float,
) -> DataFrame:
    """Add `rate` by broadcast-joining each dimension's factor lookup table (at most `MAX_CARDINALITY` rows)."""
    rate, temp_cols = lit(1.0), []
    for dimension, categories, factor in zip(dimensions, values, factors):
        lookup_cols = value_col, factor_col = unique_column_name(
            df, "value"
        ), unique_column_name(df, "factor")
        lookup_df = df.sparkSession.createDataFrame(
            pa.table([pa.array(categories, pa.string()), factor], lookup_cols)
        )
        df = df.join(
            broadcast(lookup_df),
            col(dimension).cast("string").eqNullSafe(col(value_col)),
            "left",
        )
        rate = rate * zeroifnull(factor_col)
        temp_cols = [*temp_cols, *lookup_cols]
    return df.withColumn("rate", least(rate, lit(float(max_rate)))).drop(*temp_cols)
