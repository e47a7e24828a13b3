"""Allow or block URLs by rule, falling back to logistic regression on hashed character n-grams.

Training and scoring use column expressions, so no Python runs on executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    deterministic_sample,
    numeric_array_literal,
    expand_struct,
    valid_text,
)
from regatlas.storage.scratch import scratch_scope, materialize

NGRAM_SIZES = (3, 4, 5)
MOMENTUM = 0.8
EXAMPLES_PER_TASK = 5_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket. Positive log-odds favour blocking."""

    weights: np.ndarray
    bias: float

    def risk(self, buckets: Column) -> Column:
        """Return the probability that a URL should be blocked, given the hash buckets of its n-grams."""
        weights = numeric_array_literal(self.weights)
        weight_sum = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-self.bias - weight_sum * _ngram_weight(buckets)))


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_buckets: int = 1 << 14,
    num_steps: int = 25,
    learning_rate: float = 0.5,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a model to at most `max_examples` distinct rows of `(url, blocked)`.

    Each step aggregates the gradient of the L2-regularised log loss in Spark and updates the weights using AdaGrad
    with momentum. Rows containing nulls are dropped. With no training rows, every URL gets a risk of 0.5.
    """
    examples = deterministic_sample(
        labelled_df.select("url", F.col("blocked").cast("int")).dropna(), max_examples
    )
    parameters, velocity, squared_gradient_sum = np.zeros((3, num_buckets + 1))
    with scratch_scope(labelled_df.sparkSession):
        num_examples = examples.count()
        parsed = parse_urls(examples.repartition(num_examples // EXAMPLES_PER_TASK + 1))
        features = materialize(
            parsed.select("blocked", _ngram_buckets(num_buckets).alias("buckets"))
        )
        for _ in range(num_steps if num_examples else 0):
            gradient = (
                _compute_gradient(
                    features, UrlModel(parameters[:-1], float(parameters[-1]))
                )
                / num_examples
            )
            gradient[:-1] += l2_penalty * parameters[:-1]
            squared_gradient_sum += gradient**2
            velocity = MOMENTUM * velocity - learning_rate * gradient / np.sqrt(
                squared_gradient_sum + 1e-6
            )
            parameters = parameters + velocity
    return UrlModel(parameters[:-1], float(parameters[-1]))


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    url_col: str = "url",
    max_risk: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, a `verdict` of allow or block, and the model's `risk`.

    The longest matching rule takes precedence, with ties going to a block rule. If no rule matches, a URL is blocked
    when its risk exceeds `max_risk`. Rows are classified independently, so duplicates get the same verdict.
    A null or empty URL has an empty host and path, and URLs are never truncated. Empty input gives empty output,
    and output columns overwrite columns of the same name.
    """
    host, path = F.col("host"), F.col("path")
    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name), reverse=True
    )
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in ranked_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in ranked_rules
    ]

    hashed = parse_urls(df, url_col).withColumn(
        "risk", _ngram_buckets(len(model.weights))
    )
    return hashed.withColumn("risk", model.risk(F.col("risk"))).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(
                *rule_verdicts,
                F.when(F.col("risk") > max_risk, "block"),
                F.lit("allow"),
            ),
        }
    )


def parse_urls(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the `host` after the first `://`, with A-Z lower-cased, and the `path` up to any query or fragment.

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(valid_text(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return expand_struct(
        df,
        F.struct(
            F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
            path.alias("path"),
        ),
    )


def _ngram_buckets(num_buckets: int) -> Column:
    """Return the distinct hash buckets of the n-grams of `host` and `path`.

    A regex lookahead extracts all overlapping n-grams of a given size in one pass over the text.
    """

    def hash_ngrams(column: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(column), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
                for size in NGRAM_SIZES
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(column), ngram), F.lit(num_buckets)),
        )

    return F.array_union(hash_ngrams("host"), hash_ngrams("path"))


def _ngram_weight(buckets: Column) -> Column:
    """Return the per-bucket feature value that gives the feature vector unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _compute_gradient(features: DataFrame, model: UrlModel) -> np.ndarray:
    """Return the summed log-loss gradient, with the bias term last. Collects one row per bucket to the driver."""
    bias_index = len(model.weights)
    buckets = F.col("buckets")
    errors = features.select(
        buckets, (model.risk(buckets) - F.col("blocked")).alias("error")
    )
    terms = errors.withColumns(
        {"value": _ngram_weight(buckets), "slots": F.array_append(buckets, bias_index)}
    )
    gradient_sums = (
        terms.select("error", "value", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(
            F.sum(
                F.col("error")
                * F.when(F.col("slot") == bias_index, 1.0).otherwise(F.col("value"))
            )
        )
    )
    gradient = np.zeros(bias_index + 1)
    for index, total in gradient_sums.collect():
        gradient[index] = total
    return gradient
