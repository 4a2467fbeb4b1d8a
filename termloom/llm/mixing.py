"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with full epochs first. For the remainder, each document gets an
exponentially distributed sampling key divided by its quality, and documents are selected in key order
until their cumulative word count reaches the target. This reduces each source's quota to three numbers,
so the mix can be applied without sorting the texts.

Only built-in functions are used, and neither sources nor documents are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import WORD_PATTERN, null_safe_key, pack_row, sanitize_text
from termloom.operators.joins import skew_join
from termloom.operators.numbering import add_row_numbers, add_exclusive_running_total
from termloom.sources.scratch import materialize

# Matches anything other than letters, whitespace and sentence punctuation.
NON_PROSE_PATTERN = r"""[^a-zA-Z .,\p{L}\p{M}\s;:'"?()-]+"""
# Lower bound on a document's sampling weight.
MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Either a mapping from source name to weight (unlisted sources default to 1), or a
            sequence of weights assigned round-robin to sources in code point order, nulls last.
        budget: Target word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of copies of any document. Budget that a source can't fill is
            redistributed to the other sources by weight.
        seed: Random seed for document sampling.
    """

    weights: Sequence[float] | Mapping[str, float] = (5, 2, 1)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) <= 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs positive weights, a budget of 0 or more and at least one epoch"
            )


def prose_quality(text: Column) -> Column:
    """Return a sampling weight that is 1 for plain prose and drops sharply with the fraction of digits and symbols."""
    return F.pow(
        F.try_divide(
            F.length(F.regexp_replace(text, NON_PROSE_PATTERN, "")), F.length(text)
        ),
        4,
    )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix includes.

    Documents are never split, and each source is within half a document of its target. The random draw
    depends only on the seed, ID and text, so results are deterministic regardless of partitioning. Rows
    with the same ID and text tie, and are selected or dropped together. Null and empty texts have size 0
    and are never selected. Null sources form a single source, and null IDs are treated like any other ID.
    Other columns are ignored, texts are not truncated, and empty input produces empty output.

    Args:
        quality: Per-document sampling weight. Defaults to ``prose_quality``. Null, NaN and values
            below 0.01 are treated as 0.01.

    Returns:
        A DataFrame with ``doc_id``; ``size`` in words; the source's ``source_size`` and ``target``;
        ``taken``, the number of words the document contributes, including repeats; and ``copies``.
    """
    keys_df = materialize(_add_sampling_keys(docs, config, quality))
    joined_df = skew_join(keys_df, _compute_quotas(keys_df, config), "source")
    return joined_df.select(
        "doc_id", "size", "source_size", "target", _copy_count()
    ).selectExpr("* EXCEPT (copies)", "copies * size AS taken", "copies")


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` as specified by ``plan_mix``, keeping all columns."""
    keys_df = materialize(_add_sampling_keys(docs, config, quality))
    joined_df = skew_join(
        _add_sampling_keys(docs, config, quality, pack_row()),
        _compute_quotas(keys_df, config),
        "source",
        probe=keys_df,
    )
    return joined_df.select(
        F.explode(F.array_repeat("row", _copy_count())).alias("row")
    ).select("row.*")


def _add_sampling_keys(
    docs: DataFrame, config: MixConfig, quality: Column | None, *extra_cols: Column
) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    text = sanitize_text()
    quality = prose_quality(text) if quality is None else quality.cast("double")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), doc_id, text), 12) + 0.5
    ) / 2**52
    return docs.select(
        doc_id.alias("doc_id"),
        null_safe_key("source").alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (
            -F.log(uniform)
            / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
        ).alias("draw"),
        *extra_cols,
    )


def _copy_count() -> Column:
    return F.expr(
        "if(size = 0, 0, epochs + int((draw <= last_draw) IS TRUE)) AS copies"
    )


def _compute_quotas(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last_draw``, the largest sampling key that gets an extra copy."""
    sources_df = _allocate_budget(keys_df, config).withColumn(
        "epochs", F.expr("int(coalesce(try_divide(target, source_size), 0))")
    )
    key_sizes_df = (
        keys_df.filter("size > 0")
        .groupBy("source", "draw")
        .agg(F.expr("sum(size) AS size"))
    )
    cutoffs_df = (
        skew_join(
            add_exclusive_running_total(
                key_sizes_df, "source", ["draw"], "size", "before"
            ),
            sources_df,
            "source",
            probe=keys_df,
        )
        .filter("before + size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.expr("max(draw) AS last_draw"))
    )
    return materialize(sources_df.join(cutoffs_df, "source", "left"))


def _allocate_budget(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, iteratively capping sources at ``max_epochs`` and redistributing the excess."""
    sizes_df = keys_df.groupBy("source").agg(F.expr("sum(size) AS source_size"))
    sources_df = _assign_weights(sizes_df, config.weights).withColumn(
        "most", F.col("source_size") * float(config.max_epochs)
    )
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation >= F.col("most")
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or uncapped_weight is None:
            return sources_df.select(
                "source",
                "source_size",
                F.least(allocation, F.col("most")).alias("target"),
            )
        allocation = (
            (config.budget * total_words - capped_words)
            * F.col("weight")
            / uncapped_weight
        )
        prev_num_capped = num_capped


def _assign_weights(
    sizes_df: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source") == null_safe_key(F.lit(name)), float(value))
            for name, value in weights.items()
        ]
        return materialize(
            sizes_df.withColumn("weight", F.coalesce(*cases, F.lit(1.0)))
        )
    weight_array = F.array(*(F.lit(float(value)) for value in weights))
    numbered_df = add_row_numbers(sizes_df, ["source"], "turn", first=0)
    return numbered_df.withColumn(
        "weight", weight_array[(F.col("turn") % len(weights)).cast("int")]
    )
