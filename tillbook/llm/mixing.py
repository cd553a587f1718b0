"""Resample a corpus to target token shares by domain and source, using only DataFrame operations.

Each document has soft domain memberships, given by a classifier's posteriors, and exactly one
source. Its sampling *rate*, the expected number of copies, is found by minimizing::

    sum over targets of (sum over documents of rate * tokens * membership - target)^2 / supply

with projected gradient descent, where ``supply`` is the target's token total at rate 1. Each step
is one distributed aggregation. Documents with equal memberships get the same updates and are
pre-aggregated, so a huge source costs no more than a small one. Per-source weights, targets and
updates stay in DataFrames, so there can be any number of sources.
"""

import json
import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import document_key, draw, unique_column_name
from tillbook.llm.domains import DomainClassifier, domain_posteriors
from tillbook.storage.folders import materialize

# Catch-all key in ``MixtureConfig.sources`` for unlisted and null sources.
OTHER_SOURCES = None

# The gradient's Lipschitz constant is at most 2, so any step size below 1 converges.
_STEP_SIZE = 0.8


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and solver settings for a mixture.

    ``domains`` and ``sources`` each give relative token weights. The weight of an entry with no
    tokens is redistributed, and a source without a weight has a target of zero. If ``sources`` is
    omitted, only domains are balanced. ``size`` is the mixture's token total as a multiple of the
    corpus's, and ``max_rate`` caps the sampling rate. Fitting converges once every total is within
    ``tolerance`` of its target, relative to its supply.

    ``sources`` may also be a DataFrame of ``source`` and ``weight``; duplicate sources are summed.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | DataFrame = field(
        default_factory=lambda: {OTHER_SOURCES: 1.0}
    )
    size: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 2e-3
    max_steps: int = 60

    def __post_init__(self) -> None:
        source_weights = (
            () if isinstance(self.sources, DataFrame) else self.sources.values()
        )
        values = [*self.domains.values(), *source_weights, self.size, self.max_rate]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, size and max_rate must be finite and not negative"
            )


def compute_smoothed_source_weights(
    docs: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Return each ``source`` with a ``weight`` of its document count raised to ``exponent``."""
    weight = F.pow(F.count("*"), float(exponent)).alias("weight")
    return docs.groupBy(_source().alias("source")).agg(weight)


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and
    ``n_copies``. ``n_copies`` is the rate, stochastically rounded by a hash of seed, id and text,
    so duplicate rows get the same value and each counts toward the totals. Null and empty texts
    have no tokens, and their rate is based on the domain priors. Infeasible targets produce the
    closest fit and a warning.
    """
    domains = _array_literal(classifier.domains, "array<string>")
    rates_df = _compute_sampling_rates(docs, classifier, config)
    return rates_df.select("*", F.explode(F.sequence(F.lit(1), "n_rows"))).select(
        "key.doc_id",
        F.col("group").alias("source"),
        "n_tokens",
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        "n_copies",
    )


def sample_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return each input row unchanged, repeated ``n_copies`` times (see ``plan_mixture``)."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    sampled_df = _compute_sampling_rates(docs, classifier, config).filter(
        "n_copies > 0"
    )
    join_key = F.struct(document_key().alias("key"), _source().alias("group"))
    return (
        docs.withColumn(key_col, join_key)
        .join(
            sampled_df.select(F.struct("key", "group"), "n_copies").toDF(
                key_col, copies_col
            ),
            key_col,
        )
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _source() -> Column:
    return F.col("source").cast("string")


def _compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Compute rates. ``group`` is the source; ``pool`` is the source if configured, else null."""
    weights_df = _build_pool_weights(docs.sparkSession, config)
    posteriors_df = materialize(
        domain_posteriors(docs, classifier, _source()), "members"
    )
    posteriors_df = posteriors_df.join(
        weights_df.select("pool"), F.col("group") == F.col("pool"), "left"
    )
    tokens = F.sum(F.col("n_tokens") * F.col("n_rows")).alias("tokens")
    profiles_df = materialize(
        posteriors_df.groupBy("pool", "posteriors").agg(tokens), "profiles"
    )
    domain_updates, pool_updates_df = _run_descent(
        profiles_df, weights_df, classifier.domains, config
    )
    rate = _rate(domain_updates, len(classifier.domains), config)
    rates_df = _join_pools(posteriors_df, pool_updates_df).withColumn("rate", rate)
    return rates_df.withColumn(
        "n_copies", F.floor(F.col("rate") + draw(F.lit(config.seed), "key"))
    )


def _build_pool_weights(spark: SparkSession, config: MixtureConfig) -> DataFrame:
    sources = config.sources
    if not isinstance(sources, DataFrame):
        rows = [
            {"source": name, "weight": float(weight)}
            for name, weight in sources.items()
        ]
        rows_literal = _array_literal(
            rows, "array<struct<source string, weight double>>"
        )
        sources = spark.range(1, numPartitions=1).select(F.inline(rows_literal))
    weight = F.col("weight").cast("double")
    is_valid = weight.isNotNull() & (weight >= 0) & (weight < math.inf)
    agg_exprs = F.sum(weight).alias("weight"), F.every(is_valid).alias("is_valid")
    weights_df = materialize(
        sources.groupBy(_source().alias("pool")).agg(*agg_exprs), "weights"
    )
    if not weights_df.filter("NOT is_valid").isEmpty():
        raise ValueError("weights must be finite and not negative")
    return weights_df.drop("is_valid")


def _join_pools(df: DataFrame, pools_df: DataFrame) -> DataFrame:
    join_condition = F.col("pool").eqNullSafe(F.col("other"))
    return df.join(
        pools_df.withColumnRenamed("pool", "other"), join_condition, "left"
    ).drop("other")


def _run_descent(
    profiles_df: DataFrame,
    weights_df: DataFrame,
    domains: list[str],
    config: MixtureConfig,
) -> tuple[list[list[float]], DataFrame]:
    """Run gradient descent. Return per-step domain updates and each pool's updates (``moves``)."""
    domain_cols = [f"domain_{n}" for n in range(len(domains))]
    residual = F.col("gap")

    def sum_expected_tokens(df: DataFrame, rate: Column) -> DataFrame:
        expected_df = df.select(
            "pool", "posteriors", (F.col("tokens") * rate).alias("drawn")
        )
        domain_sums = [
            F.sum(F.col("drawn") * F.col("posteriors")[n]) for n in range(len(domains))
        ]
        return (
            expected_df.groupBy("pool")
            .agg(F.sum("drawn"), *domain_sums)
            .toDF("pool", "total", *domain_cols)
        )

    supply_df = materialize(
        _join_pools(sum_expected_tokens(profiles_df, F.lit(1.0)), weights_df), "supply"
    )
    effective_weight = F.coalesce(
        F.when(F.col("total") > 0, F.col("weight")), F.lit(0.0)
    )
    sums = supply_df.agg(*map(F.sum, [effective_weight, "total", *domain_cols])).first()
    total_weight, total_tokens, *supply = (value or 0.0 for value in sums)
    token_budget = config.size * total_tokens
    targets = _targets(
        [config.domains.get(name, 0) for name in domains], supply, token_budget
    )
    pools_df = supply_df.select(
        "pool",
        F.col("total").alias("supply"),
        (token_budget * effective_weight / (total_weight or 1)).alias("target"),
        F.lit(math.inf).alias("earlier"),
        F.array().cast("array<double>").alias("moves"),
    )
    pool_residual = (F.col("target") - F.col("total")) / F.greatest(
        "supply", F.lit(1.0)
    )
    agg_exprs = (
        F.max(F.abs(residual)),
        F.sqrt(F.sum((residual - F.col("earlier")) ** 2)),
        *map(F.sum, domain_cols),
    )
    appended_updates = F.array_append("moves", F.round(_STEP_SIZE * residual, 9)).alias(
        "moves"
    )
    domain_updates, residuals = [], [math.inf] * len(domains)
    while True:
        pool_updates_df = pools_df.select("pool", "moves")
        prev_residuals = residuals
        totals_df = sum_expected_tokens(
            _join_pools(profiles_df, pool_updates_df),
            _rate(domain_updates, len(domains), config),
        )
        residuals_df = materialize(
            _join_pools(totals_df, pools_df).withColumn("gap", pool_residual), "pools"
        )
        max_pool_residual, pool_change, *totals = (
            value or 0.0 for value in residuals_df.agg(*agg_exprs).first()
        )
        residuals = [
            (target - actual) / (available or 1)
            for target, actual, available in zip(targets, totals, supply)
        ]
        max_residual = max([max_pool_residual, *map(abs, residuals)])
        if max_residual <= config.tolerance:
            return domain_updates, pool_updates_df
        change = math.hypot(pool_change, math.dist(residuals, prev_residuals))
        if len(domain_updates) == config.max_steps or change < config.tolerance / 20:
            warnings.warn(
                f"a target is missed by {max_residual:.1%} of its supply", stacklevel=4
            )
            return domain_updates, pool_updates_df
        domain_updates.append(
            [round(_STEP_SIZE * domain_residual, 9) for domain_residual in residuals]
        )
        pools_df = residuals_df.select(
            "pool", "supply", "target", residual.alias("earlier"), appended_updates
        )


def _targets(
    weights: list[float], supply: list[float], token_budget: float
) -> list[float]:
    effective_weights = [
        weight if tokens else 0 for weight, tokens in zip(weights, supply)
    ]
    return [
        token_budget * weight / (sum(effective_weights) or 1)
        for weight in effective_weights
    ]


def _rate(
    domain_updates: list[list[float]], n_domains: int, config: MixtureConfig
) -> Column:
    """Return a row's rate after its domain and pool updates, clipped to range at each step."""

    def compute_delta(update: Column, pool_update: Column) -> Column:
        return sum(
            (F.col("posteriors")[n] * update[n] for n in range(n_domains)), pool_update
        )

    def apply_delta(rate: Column, delta: Column) -> Column:
        return F.least(
            F.greatest(rate + delta, F.lit(0.0)), F.lit(float(config.max_rate))
        )

    deltas = F.zip_with(
        _array_literal(domain_updates, "array<array<double>>"), "moves", compute_delta
    )
    return F.aggregate(
        deltas, F.lit(float(min(config.size, config.max_rate))), apply_delta
    )


def _array_literal(values: list, schema: str) -> Column:
    """Encode a long list as a single JSON literal to avoid one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), schema)
