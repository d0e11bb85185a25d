"""Corpus mixing to target weights on several margins, using iterative proportional fitting.

Sampling each source to its target would skew the language distribution, and vice versa. Instead,
token counts are aggregated into *cells*, one per combination of values, and the cell weights are
*raked*: scaled to fit each margin in turn until they converge (Deming and Stephan, 1940). A
document's sampling rate is its cell's weight divided by the cell's token count.

Only the cells are iterated over. The documents are read twice, and are not shuffled as long as the
cells are small enough to broadcast. Uses only built-in Spark functions.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.tasks import pack_rows, unpack_rows
from ladderlens.llm.words import SPACED_WORD, extract_words
from ladderlens.operators.joins import estimate_row_bytes, size_aware_join
from ladderlens.sources.scratch import IterationMaterializer, materialize_with_metrics

Target = Mapping[str | None, float] | float

_RANDOM_BITS = 53


def word_count(text: Column) -> Column:
    """Count words as a proxy for tokens when no tokenizer counts are available."""
    return F.regexp_count(text, F.lit(SPACED_WORD)).cast("long")


def lexical_topic(text: Column, n_topics: int = 8) -> Column:
    """Assign a proxy topic from a MinHash of the long words when no classifier label is available.

    The more long words two texts share, the more likely they are to get the same topic. Texts with
    no word of eight or more letters get topic 0, as a small separate topic would be oversampled.
    """
    long_words = extract_words(text, r"\p{L}{8,}")
    min_hash = F.array_min(
        F.transform(long_words, lambda word: F.xxhash64(F.lower(word)))
    )
    return F.pmod(F.zeroifnull(min_hash), F.lit(n_topics)).cast("int")


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    tokens: str = "n_tokens",
    token_fraction: float = 0.5,
    max_epochs: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Sample ``token_fraction`` of the tokens to match each column's distribution in ``targets``.

    A target is either a mapping from column values (as strings) to weights, with 0 for unlisted
    values, or an exponent applied to the current proportions: 1 preserves them and 0 makes them
    uniform. Weights are normalized over the values that have tokens. Null is a regular value.

    Adds ``rate``, the expected number of copies of the document, and ``n_copies``, the number
    sampled. The rate is capped at ``max_epochs``, so by default it is a probability. The random
    draw depends only on the seed, id and text, so it is the same across runs and duplicate rows.

    If targets conflict, later ones take precedence, and a value with too few tokens stays below
    its target. Raking stops when a sweep reallocates at most ``tolerance`` of the tokens, or with a
    warning after ``max_sweeps``. Documents with null or non-positive ``tokens`` are never sampled.
    """
    if not targets or token_fraction < 0 or max_epochs <= 0 or max_sweeps < 1:
        raise ValueError(
            "mixing needs a target, a fraction from 0, some epochs and a sweep"
        )
    margins = {f"margin_{i}": target for i, target in enumerate(targets.values())}
    join_keys = {
        margin: _null_safe_key(F.col(name)) for margin, name in zip(margins, targets)
    }
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    token_count = F.greatest(F.col(tokens).cast("double"), F.lit(0.0))
    packed_df = pack_rows(
        docs, **join_keys, tokens=token_count, draw=random_bits / 2**_RANDOM_BITS
    )

    cells_df = (
        packed_df.groupBy(*margins)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    cells_df, metrics = materialize_with_metrics(
        cells_df,
        total=F.zeroifnull(F.sum("tokens")),
        n_bytes=F.zeroifnull(F.sum(estimate_row_bytes(cells_df))),
    )
    raking = _Raking(token_fraction * metrics["total"], max_epochs, metrics["n_bytes"])
    for margin, target in margins.items():
        cells_df = raking.with_goal(cells_df, margin, target)
    cells_df = cells_df.withColumn("weight", token_fraction * F.col("tokens"))
    cells_df = raking.fit(cells_df, list(margins), tolerance, max_sweeps)

    rates_df = cells_df.select(
        *margins, (F.col("weight") / F.col("tokens")).alias("rate")
    )
    packed_df = size_aware_join(
        packed_df,
        rates_df,
        list(margins),
        "left",
        n_bytes=raking.n_bytes,
        spread_by="draw",
    )
    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(0.0)
    return unpack_rows(
        packed_df, rate=rate, n_copies=F.ceil(rate - F.col("draw")).cast("int")
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each document ``n_copies`` times, adding a 1-based ``copy`` number."""
    sampled_df = mixed_df.filter(F.col("n_copies") > 0)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))


class _Raking:
    """Fits cell weights to a token ``budget``.

    ``n_bytes`` is the size of the cell table, which is also an upper bound for any margin table.
    """

    def __init__(self, budget: float, max_epochs: float, n_bytes: int):
        self.budget = budget
        self.max_epochs = max_epochs
        self.n_bytes = n_bytes

    def with_goal(self, cells_df: DataFrame, margin: str, target: Target) -> DataFrame:
        """Add the target token total for each cell's value of ``margin``."""
        weights_df = cells_df.groupBy(margin).agg(
            _target_weight(F.col(margin), target).alias("wish")
        )
        weights_df, metrics = materialize_with_metrics(weights_df, total=F.sum("wish"))
        target_tokens = F.col("wish") * (self.budget / (metrics["total"] or 1))
        return self._join(
            cells_df,
            weights_df.select(margin, target_tokens.alias(f"{margin}_goal")),
            margin,
        )

    def fit(
        self, cells_df: DataFrame, margins: list[str], tolerance: float, max_sweeps: int
    ) -> DataFrame:
        materializer = IterationMaterializer()
        cells_df = materializer.store(cells_df)
        weight_delta = F.zeroifnull(F.sum(F.abs(F.col("weight") - F.col("before"))))
        for _ in range(max_sweeps):
            cells_df = cells_df.withColumn("before", F.col("weight"))
            for margin in margins:
                cells_df = self._scale(cells_df, margin)
            cells_df, metrics = materializer.store_measured(
                cells_df, moved=weight_delta
            )
            if metrics["moved"] <= tolerance * self.budget:
                return cells_df
        relative_delta = metrics["moved"] / self.budget
        warnings.warn(
            f"sweep {max_sweeps} still moved {relative_delta:.2%} of the tokens",
            stacklevel=3,
        )
        return cells_df

    def _scale(self, cells_df: DataFrame, margin: str) -> DataFrame:
        totals_df = cells_df.groupBy(margin).agg(F.sum("weight").alias("total"))
        factor = F.zeroifnull(F.try_divide(f"{margin}_goal", "total"))
        weight = F.least(F.col("weight") * factor, self.max_epochs * F.col("tokens"))
        return (
            self._join(cells_df, totals_df, margin)
            .withColumn("weight", weight)
            .drop("total")
        )

    def _join(
        self, cells_df: DataFrame, margin_df: DataFrame, margin: str
    ) -> DataFrame:
        return size_aware_join(
            cells_df, margin_df, [margin], n_bytes=self.n_bytes, spread_by="tokens"
        )


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _target_weight(key: Column, target: Target) -> Column:
    """Build the aggregate expression for a value's unnormalized target weight."""
    if not isinstance(target, Mapping):
        return F.pow(F.sum("tokens"), float(target))
    if not target or min(target.values()) < 0:
        raise ValueError("a target needs weights, and none of them below 0")
    target_keys = F.array(*(_null_safe_key(F.lit(value)) for value in target))
    weights = F.lit([float(weight) for weight in target.values()])
    return F.max(
        F.zeroifnull(F.try_element_at(F.map_from_arrays(target_keys, weights), key))
    )
