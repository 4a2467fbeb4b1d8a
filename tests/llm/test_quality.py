"""Test line-frequency quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termloom.llm.columns import WORD_PATTERN
from termloom.llm.quality import (
    MAX_BROADCAST_LINES,
    BoilerplateThresholds,
    clean_documents,
    evaluate_quality,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import to_multiset

LIMITS = BoilerplateThresholds(min_documents=3, max_documents=8, max_share=0.3)


def normalised(line):
    return re.sub("[0-9]+", "0", " ".join(re.findall(WORD_PATTERN, line)).lower())


def brute_force(rows, limits):
    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text or "")
        for line in filter(None, map(normalised, (text or "").split("\n"))):
            texts_by_line[host, line].add(text)
    for doc_id, text, host in rows:
        words, lines = re.findall(WORD_PATTERN, text or ""), (text or "").split("\n")
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_word_count = len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        )
        nonblank_lines = list(filter(normalised, lines))
        frequency_threshold = max(
            limits.min_documents - 1,
            min(limits.max_documents, limits.max_share * len(texts_by_host[host])),
        )
        removed_indices = [
            n
            for n, line in enumerate(lines)
            if len(texts_by_line[host, normalised(line)]) > frequency_threshold
        ]
        removed_word_count = sum(
            len(re.findall(WORD_PATTERN, lines[n])) for n in removed_indices
        )
        fails_rules = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
        too_few_words_left = removed_word_count and len(
            words
        ) - removed_word_count < max(
            limits.min_kept_words, limits.min_kept_share * len(words)
        )
        symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
        statistics = (
            len(words),
            sum(map(len, words)),
            symbol_count,
            len(nonblank_lines) - len(set(nonblank_lines)),
            repeated_word_count,
        )
        yield doc_id, *statistics, fails_rules, not (
            fails_rules or too_few_words_left
        ), tuple(removed_indices), removed_word_count


def make_corpus():
    rng = random.Random(1)
    banner = prose(rng, 30)
    article = prose(rng, 60)
    phrase = prose(rng, 9)
    docs = [
        (f"Page {n} of  {n * 7}\n{prose(rng, 40)}\n\n ALL rights\treserved ", "big")
        for n in range(40)
    ]
    docs += [
        (f"{banner}\n{prose(rng, word_count)}", "big") for word_count in range(2, 40, 3)
    ]
    docs += [
        (f"{prose(rng, 30)}\nAll rights reserved", host)
        for host in ["rare"] * 2 + ["small", None] * 3
    ]
    docs += [(article, "big")] * 20
    docs += [
        (f"{phrase} {prose(rng, word_count)} {phrase}", "big")
        for word_count in (41, 42, 43)
    ]
    docs += [
        ("a " * 30, "big"),
        ("# x\n \n# x\n \n# x \n<$%&|*>", "big"),
        (phrase, "big"),
    ]
    return [(doc_id, *doc) for doc_id, doc in enumerate(docs)] + make_edge_case_rows()


def collect_quality_results(df):
    return to_multiset(
        (*row[:-2], tuple(row.removed_lines), row[-1]) for row in df.collect()
    )


def test_quality_results_match_brute_force(shuffling_spark):
    rows = make_corpus()
    expected = list(brute_force(rows, LIMITS))
    assert collect_quality_results(
        evaluate_quality(make_documents_df(shuffling_spark, rows), limits=LIMITS)
    ) == to_multiset(expected)
    assert {(row[6], row[7], row[9] > 0) for row in expected} >= {
        (False, True, True),
        (False, False, True),
    }


@pytest.mark.parametrize("broadcast_lines", [MAX_BROADCAST_LINES, 0])
def test_cleaning_removes_lines_and_documents_and_preserves_columns(
    spark, capsys, broadcast_lines
):
    rows = make_corpus()
    docs_df = make_documents_df(spark, rows)
    cleaned_df = clean_documents(docs_df, F.upper("source"), LIMITS, broadcast_lines)
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert ("Join" in plan, plan.count("EvalPython")) == (
        (False, 1) if broadcast_lines else (True, 0)
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in quality_result[8]
            ),
            source,
            "extra",
        )
        for (doc_id, text, source), quality_result in zip(
            rows, brute_force(rows, LIMITS)
        )
        if quality_result[7]
    ]
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "source", "kept")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
    assert clean_documents(make_documents_df(spark, [])).collect() == []
