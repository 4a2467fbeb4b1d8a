"""Rule-based licence detection.

Each text is split into sentences, which are normalised and replaced with the IDs of the sentence
patterns they match. The ordered rules in ``license_rules`` are then matched against this short
ID sequence, so similar licences are distinguished by the clauses they contain.

The scan is a single projection of built-in functions, so it needs no shuffle and runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from termloom.llm.columns import select_id_and_text
from termloom.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Split on terminal punctuation (except in "v. 2.0" and SPDX tags) and on lines that are blank or only comment markers.
SENTENCE_END = r"""[.!?:](?<![ ,]v\.|identifier:)["')]?\s|\n[\t\r #*/;-]*+\n"""
# Fallback IDs for unmatched sentences: UNKNOWN if the sentence mentions licensing, otherwise OTHER.
UNKNOWN, OTHER = "unknown", "other"
# Maximum number of unmatched sentences allowed between consecutive sentences of a rule.
MAX_GAP = 1


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared in each row of ``docs`` (``doc_id``, ``text``).

    Matching ignores case, punctuation, line breaks and comment markers within a sentence. Merely
    mentioning a licence is not a declaration. Null and empty texts have no licences. Each input row
    produces one output row based only on its text, regardless of its ID. Other columns are ignored,
    texts are not truncated, and empty input produces empty output.

    Returns:
        A DataFrame with ``doc_id``; ``licenses``, deduplicated and in order of appearance; ``category``,
        the most restrictive category found, or null; ``matches``, each with ``license``, ``category``
        and zero-based ``first_sentence`` and ``last_sentence``; and ``n_unknown_sentences``, the number
        of sentences that mention licensing but match no pattern and may need manual review.
    """
    patterns = [_rule_pattern(rule) for rule in RULES]
    when_clauses = " ".join(
        f"WHEN found RLIKE {_quote_sql_string(f'^{pattern}$')} THEN ('{rule.license}' AS license, '{rule.category}' AS category)"
        for rule, pattern in zip(RULES, patterns)
    )
    first_sql, last_sql = (
        f"int(regexp_extract(found, '{regex}', 1))"
        for regex in ("@([0-9]+)", "@([0-9]+);$")
    )
    matches_sql = f"regexp_extract_all(sequence, {_quote_sql_string('(?<![a-z_])(?:' + '|'.join(patterns) + ')')}, 0)"
    known_id_pattern = _quote_sql_string(f"(?:^|;)(?!{OTHER}|{UNKNOWN})[a-z]")
    categories_sql = "array({})".format(", ".join(map(_quote_sql_string, CATEGORIES)))
    return (
        select_id_and_text(docs)
        .selectExpr("doc_id", f"{_identifier_sequence_sql()} AS sequence")
        .selectExpr(
            "doc_id",
            f"""transform(
                    if(sequence RLIKE {known_id_pattern}, {matches_sql}, array()),
                    found -> (CASE {when_clauses} END AS rule, {first_sql} AS first_sentence, {last_sql} AS last_sentence)
                ) AS hits""",
            f"bigint(regexp_count(sequence, '{UNKNOWN}@')) AS n_unknown_sentences",
        )
        .selectExpr(
            "doc_id",
            "array_distinct(hits.rule.license) AS licenses",
            f"get(array_intersect({categories_sql}, hits.rule.category), 0) AS category",
            "transform(hits, h -> (h.rule.license, h.rule.category, h.first_sentence, h.last_sentence)) AS matches",
            "n_unknown_sentences",
        )
    )


def _identifier_sequence_sql() -> str:
    """Build SQL that encodes a text as ``id@sentence_index;...``, skipping sentences without letters, such as "1."."""
    separator_pattern = _quote_sql_string(r"(?<![0-9])\.|\.(?![0-9])|[^a-z0-9.]+")
    normalized_sql = f"regexp_replace(regexp_replace(replace(raw, 'licenc', 'licens'), {separator_pattern}, ' '), '  +', ' ')"
    matched_ids_sql = ", ".join(
        f"if(sentence RLIKE {_quote_sql_string(_with_word_boundaries(pattern))}, '{name}@;', '')"
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    fallback_sql = f"CASE WHEN contains(sentence, 'licens') THEN '{UNKNOWN}@;' ELSE '{OTHER}@;' END"
    sentences_sql = f"""transform(
        split(lower(text), {_quote_sql_string(SENTENCE_END)}),
        raw -> CASE WHEN raw RLIKE '{LICENSE_KEYWORDS}' THEN {normalized_sql} WHEN raw RLIKE '[a-z]{{2}}' THEN '' END
    )"""
    identifiers_sql = f"""transform({sentences_sql}, (sentence, number) -> replace(
        CASE WHEN sentence = '' THEN '{OTHER}@;'
             WHEN sentence != '' THEN regexp_replace(concat({matched_ids_sql}), '^$', {fallback_sql}) END,
        '@', concat('@', number)
    ))"""
    return f"if(text RLIKE '(?i){LICENSE_KEYWORDS}', array_join({identifiers_sql}, ''), '')"


def _rule_pattern(rule: LicenseRule) -> str:
    """Build a regex that matches ``rule`` within an ID sequence."""
    gap = f"(?:(?:{OTHER}|{UNKNOWN})@[0-9]+;){{0,{MAX_GAP}}}"
    pattern, seen_required = "", False
    for pattern_id in f"{PREAMBLE} {rule.sentences}".split():
        token = f"{pattern_id.removesuffix('?')}@[0-9]+;"
        if pattern_id.endswith("?"):
            pattern += f"(?:{gap}{token})?" if seen_required else f"(?:{token}{gap})?"
        else:
            pattern += gap + token if seen_required else token
            seen_required = True
    return pattern


def _with_word_boundaries(pattern: str) -> str:
    return rf"\b(?:{pattern})\b"


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
