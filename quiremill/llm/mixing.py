"""Corpus sampling to target token shares by iterative proportional fitting, or raking (Deming and Stephan, 1940).

Targets are marginal distributions per *dimension*, such as source, language and topic. A *cell* is a combination of
dimension values. Raking finds one factor per listed value, so that sampling each cell's documents with probability
equal to the product of their factors matches all marginals at once. Sampling is without replacement, so
probabilities are capped at 1.

Spark aggregates token counts per cell over all documents. The number of cells is bounded by the combinations of
listed values regardless of corpus size, and only that table is fitted in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiremill.llm.documents import materialize_shared, unique_column_name
from quiremill.llm.expressions import text_or_empty, deterministic_uniform, split_words

Targets = Mapping[str, Mapping[str | None, float]]
"""Target weights by dimension and value. `None` is the catch-all bucket for nulls and unlisted values."""

# Default targets raise the observed shares to this power: 1 leaves them unchanged, 0 makes them uniform.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
# Maximum ratio of a default share to the observed one. Without it, one tiny source would shrink the whole sample.
MAX_BOOST = 1.5

# For corpora without a topic column: a text gets the first topic with a matching keyword, or "general" otherwise.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "code": (' = "', "();", "def ", "import "),
    "web": ("@", "://"),
}

MAX_CELLS = 1_000_000
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000
_BUDGET_PRECISION = 1.01


@dataclass(frozen=True)
class Mixture:
    targets: Targets
    cells: pa.Table
    """One row per observed `cell`, with its `tokens` and sampling `probability`."""
    tokens: float
    """The expected sample size in tokens."""
    largest_miss: float
    """The maximum absolute error between an expected share and its target. Zero unless the targets conflict."""


def classify_topic(
    text: Column, keywords: Mapping[str, tuple[str, ...]] = TOPIC_KEYWORDS
) -> Column:
    matches = [
        F.when(text.contains(term), topic)
        for topic, terms in keywords.items()
        for term in terms
    ]
    return F.coalesce(*matches, F.lit("general"))


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add the columns needed to mix a text-only table: a keyword-based `topic` and the word count as `n_tokens`."""
    text = text_or_empty()
    return docs.withColumns(
        {
            "topic": classify_topic(text),
            "n_tokens": F.size(split_words(text)).cast("long"),
        }
    )


def count_tokens(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Sum `n_tokens` grouped by `dimensions` and materialize the result."""
    group_cols = [F.col(dim).cast("string") for dim in dimensions]
    return materialize_shared(
        docs.groupBy(*group_cols).agg(
            F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens")
        ),
        "token-counts",
    )


def _capped_shares(weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Normalize `weights` to shares, redistributing any excess over `caps` among the uncapped shares."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        shares = np.where(
            is_capped,
            caps,
            weights * (1 - caps[is_capped].sum()) / (weights[~is_capped].sum() or 1),
        )
        if (shares <= caps).all():
            return shares
        is_capped |= shares > caps


def _cardinality_limits(counts: DataFrame, dimensions: list[str]) -> dict[str, int]:
    """Return how many values each dimension may list within `MAX_CELLS`. Unused capacity goes to the others."""
    agg_exprs = [F.count_distinct(dim).alias(dim) for dim in dimensions]
    cardinalities = counts.filter("n_tokens > 0").agg(*agg_exprs).first().asDict()
    # Only observed combinations are raked, but every possible one needs a 64-bit cell id.
    if (
        counts.count() < MAX_CELLS
        and math.prod(count + 1 for count in cardinalities.values()) < 2**63
    ):
        return cardinalities
    limits, capacity = {}, MAX_CELLS
    for dim in sorted(dimensions, key=cardinalities.get):
        limits[dim] = min(
            cardinalities[dim],
            int(capacity ** (1 / (len(dimensions) - len(limits)))) - 1,
        )
        capacity //= limits[dim] + 1
    return limits


def tempered_targets(
    counts: DataFrame, exponents: Mapping[str, float] = EXPONENTS
) -> Targets:
    """Build targets that flatten the observed shares. Rare values are pooled only if the cell limit is reached."""
    limits = _cardinality_limits(counts, list(exponents))
    targets = {}
    counts = counts.filter("n_tokens > 0")
    for dim, exponent in exponents.items():
        totals = counts.groupBy(F.col(dim).alias("own")).agg(
            F.sum("n_tokens").alias("tokens")
        )
        top_values = totals.dropna().orderBy(F.desc("tokens"), "own").limit(limits[dim])
        pooled = totals.join(
            top_values.select("own", F.col("own").alias("value")), "own", "left"
        ).groupBy("value")
        pooled = (
            pooled.agg(F.sum("tokens"), F.sum(F.col("tokens") ** exponent))
            .toArrow()
            .sort_by("value")
        )
        tokens = pooled[1].to_numpy()
        weights = pooled[2].to_numpy()
        shares = _capped_shares(weights, MAX_BOOST * tokens / max(tokens.sum(), 1))
        targets[dim] = dict(zip(pooled["value"].to_pylist(), shares.tolist()))
    return targets


def _named(weights: Mapping[str | None, float]) -> list[str]:
    return sorted(value for value in weights if value is not None)


def _with_lookup(
    df: DataFrame, key: Column, lookup_table: pa.Table, name: str
) -> DataFrame:
    """Add a struct column `name` with the `lookup_table` row whose first column equals `key`, or null if none does."""
    lookup_df = df.sparkSession.createDataFrame(lookup_table).select(
        F.struct("*").alias(name)
    )
    return df.join(
        F.broadcast(lookup_df), key == F.col(name)[lookup_table.column_names[0]], "left"
    )


def _with_cell(df: DataFrame, targets: Targets, name: str) -> DataFrame:
    """Encode each row's dimension values as one cell id. The catch-all bucket has code 0, and listed values follow."""
    df = df.withColumn(name, F.lit(0).cast("long"))
    lookup_col = unique_column_name(df, "entry")
    for dim, weights in targets.items():
        values = pa.array([None, *_named(weights)], pa.string())
        codes = pa.table({"value": values, "code": pa.arange(0, len(values))})
        cell_id = F.col(name) * len(values) + F.coalesce(
            F.col(lookup_col)["code"], F.lit(0)
        )
        df = (
            _with_lookup(df, F.col(dim).cast("string"), codes, lookup_col)
            .withColumn(name, cell_id)
            .drop(lookup_col)
        )
    return df


def rake(
    tokens: np.ndarray, codes: list[np.ndarray], totals: list[np.ndarray], cap: float
) -> tuple[np.ndarray, bool]:
    """Fit cell weights of at most `cap` to the marginal token `totals`. Return them and whether the fit converged."""
    weights = np.ones(len(tokens))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for code, target in zip(codes, totals):
            marginal = np.bincount(code, tokens * np.minimum(weights, cap), len(target))
            max_error = max(max_error, np.abs(marginal - target).max() / target.sum())
            weights *= np.divide(
                target, marginal, out=(target > 0).astype(float), where=marginal > 0
            )[code]
        if max_error < _TOLERANCE or weights.max() > 1e100:
            break
    return np.minimum(weights, cap), max_error < _TOLERANCE


def calibrate(
    tokens: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray], budget: float
) -> np.ndarray:
    """Return sampling probabilities for the largest sample within `budget` tokens that matches the target shares."""
    weights, _ = rake(tokens, codes, shares, np.inf)
    if not (tokens * weights).any():
        return np.zeros(len(tokens))
    # The fitted marginals equal the targets, or their closest compromise if the targets conflict.
    shares = [
        np.bincount(code, tokens * weights, len(share))
        for code, share in zip(codes, shares)
    ]
    for code, share in zip(codes, shares):
        budget = min(
            budget,
            (np.bincount(code, tokens, len(share))[share > 0] / share[share > 0]).min(),
        )

    # A sample small enough that no probability reaches 1 is always feasible. Larger ones are found by bisection.
    feasible_size = min(budget, 1 / weights[tokens > 0].max())
    best, trial_size = np.minimum(weights * feasible_size, 1.0), budget
    while budget > feasible_size * _BUDGET_PRECISION:
        probs, converged = rake(
            tokens, codes, [trial_size * share for share in shares], 1.0
        )
        best, feasible_size, budget = (
            (probs, trial_size, budget)
            if converged
            else (best, feasible_size, trial_size)
        )
        trial_size = math.sqrt(feasible_size * budget)
    return best


def fit_mixture(
    counts: DataFrame, targets: Targets, budget: float = math.inf
) -> Mixture:
    """Rake the output of `count_tokens` to the targets, redistributing the weight of values that have no tokens."""
    shape = [len(_named(weights)) + 1 for weights in targets.values()]
    if any(weight < 0 for weights in targets.values() for weight in weights.values()):
        raise ValueError("a target weight can't be negative")
    if max(shape) > MAX_CELLS:
        raise ValueError(f"the targets name over {MAX_CELLS} values of one dimension")
    cells = (
        _with_cell(counts, targets, "cell")
        .groupBy("cell")
        .agg(F.sum("n_tokens").cast("double").alias("tokens"))
    )
    if math.prod(shape) > MAX_CELLS and cells.count() > MAX_CELLS:
        raise ValueError(
            f"the targets name values that occur in over {MAX_CELLS} combinations"
        )
    cells = cells.toArrow().sort_by("cell")
    tokens = cells["tokens"].to_numpy()
    codes = list(np.unravel_index(cells["cell"].to_numpy(), shape))

    shares = []
    for code, weights in zip(codes, targets.values()):
        target_weights = np.array(
            [weights.get(value, 0.0) for value in [None, *_named(weights)]], float
        )
        target_weights *= np.bincount(code, tokens, len(target_weights)) > 0
        shares.append(target_weights / (target_weights.sum() or 1))
    can_sample = all(share.any() for share in shares)
    probs = (
        calibrate(tokens, codes, shares, budget)
        if can_sample
        else np.zeros(len(tokens))
    )

    expected = tokens * probs
    marginals = [
        np.bincount(code, expected, len(share)) / (expected.sum() or 1)
        for code, share in zip(codes, shares)
    ]
    max_error = max(
        np.abs(marginal - share).max() for marginal, share in zip(marginals, shares)
    )
    return Mixture(
        targets,
        cells.append_column("probability", pa.array(probs)),
        expected.sum(),
        float(max_error),
    )


def draw(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `probability` and `sampled` to every row. Sampling is deterministic, using a hash of seed, id and text."""
    cell_col = unique_column_name(docs, "cell")
    fitted_col = unique_column_name(docs, "fitted")
    joined = _with_lookup(
        _with_cell(docs, mixture.targets, cell_col),
        F.col(cell_col),
        mixture.cells,
        fitted_col,
    )
    probability = F.coalesce(F.col(fitted_col)["probability"], F.lit(0.0))
    sampled = deterministic_uniform(F.lit(seed), "doc_id", "text") < probability
    return joined.withColumns({"probability": probability, "sampled": sampled}).drop(
        cell_col, fitted_col
    )


def mix(
    docs: DataFrame,
    targets: Targets | None = None,
    budget: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated `probability` and a `sampled` flag to every row of `docs`, without shuffling the text.

    `docs` must have `n_tokens` and the target dimensions; `with_mixing_columns` can add `n_tokens` and `topic`.
    By default, the targets are the observed shares of source, language and topic, flattened by `EXPONENTS`. The
    sample is as large as the shares and the token `budget` allow.

    Null values go to their dimension's catch-all bucket, and null or negative token counts are treated as zero.
    A value with no tokens or no weight gets probability 0, as does a corpus with no tokens. Duplicate rows are each
    counted and get the same sampling decision. Other columns pass through, but existing `probability` and `sampled`
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    counts = count_tokens(docs, list(targets or EXPONENTS))
    return draw(
        docs, fit_mixture(counts, targets or tempered_targets(counts), budget), seed
    )
