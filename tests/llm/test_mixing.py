"""Test source mixing against exact fractional targets and check its sampling distribution."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from termloom.llm.columns import WORD_PATTERN
from termloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import to_multiset


def exact_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        scale = Fraction(
            sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not capped_targets:
            return sizes, targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_targets
        }


def make_corpus():
    rng = random.Random(3)
    doc_counts = {
        "Z": 2,
        "a": 900,
        "b": 40,
        "c": 120,
        "é": 150,
        "￿": 1,
        "🙂": 200,
        "": 30,
        "~": 30,
        None: 90,
    }
    docs = [
        (prose(rng, rng.randint(1, 120)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return [
        (doc_id, *doc) for doc_id, doc in enumerate([*docs, (None, "wordless")])
    ] + make_edge_case_rows()


def test_sources_meet_targets_using_full_epochs_first(shuffling_spark):
    rows = make_corpus()
    sizes, targets = exact_targets(rows)
    plan = plan_mix(make_documents_df(shuffling_spark, rows)).collect()
    assert to_multiset(row[:2] for row in plan) == to_multiset(
        (doc_id, len(re.findall(WORD_PATTERN, text or ""))) for doc_id, text, _ in rows
    )
    assert len(set(sizes.values())) == len(sizes)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source_size == sizes[source]]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert {
            row.copies - target // sizes[source] for row in source_rows if row.size
        } <= {0, 1}


def test_mixed_corpus_matches_plan_regardless_of_partitioning(spark):
    rows = make_corpus()
    plan = plan_mix(make_documents_df(spark, rows)).collect()
    docs_df = make_documents_df(spark, rows[::-1], partitions=7)
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_sampling_is_weighted_by_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 20000, 'big', 'other') AS source"
    )
    quality = F.expr("array(1, 0.25, NULL, double('nan'))[int(doc_id % 4)]")
    sampled_rows = (
        plan_mix(docs_df, MixConfig({"big": 4}, budget=0.1), quality)
        .filter("copies = 1 AND doc_id < 20000")
        .collect()
    )
    high_quality_rate, low_quality_rate, *unscored_rates = (
        sum(row.doc_id % 4 == bucket for row in sampled_rows) / 5000
        for bucket in range(4)
    )
    assert len(sampled_rows) == 2400 and max(unscored_rates) < 0.01
    # A sampling key exceeds the threshold t with probability exp(-quality * t).
    assert 1 - high_quality_rate == pytest.approx((1 - low_quality_rate) ** 4, abs=0.05)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert plan_mix(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        MixConfig(weights=[1, 0])
