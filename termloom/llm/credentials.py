"""Secret detection and redaction that links the parts of a credential.

High-confidence patterns are always reported. Others, such as a username, a host or a random-looking
string, are reported only near a counterpart. For each of these low-confidence candidates, an interval
join finds nearby complementary parts in the same scope: a paragraph or a configuration section.

Uses only built-in functions, and shuffles only match positions to find the spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import select_id_and_text, pack_row, sanitize_text
from termloom.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"

ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
# Config keys that hold credential parts, and URL schemes of services that require credentials.
SECRET_NAMES = (
    "password|passwd|passphrase|pass|pwd|secret|secret_?(?:access_?)?key|account_?key"
)
IDENTIFIER_NAMES = (
    "user(?:_?name|_?id)?|uid|login|client_?id|account_?(?:id|name|sid)|access_?key_?id"
)
ENDPOINT_NAMES = "host(?:name)?|server|endpoint(?:_?url)?"
SERVICE_SCHEMES = r"postgres(?:ql)?|mysql|mssql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3a?"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one part of a credential.

    Attributes:
        certain: Whether a match is high-confidence, meaning it is reported even without a counterpart.
        accepted: A validation regex searched within each match. Failing matches are dropped but still consume text.
    """

    name: str
    role: str
    pattern: str
    certain: bool = False
    accepted: str = ""


# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        SECRET_ASSIGNMENT_PATTERN,
        certain=True,
        accepted=r"""^[^:=]*[:=]\x20*+["']?+.{8}""",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", certain=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{32,}", certain=True),
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i)(?<![a-z])(?:{SECRET_NAMES}){ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{4,}}",
    ),
    CredentialPattern(
        "key",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        accepted="^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9]).{32,88}$",
    ),
    CredentialPattern(
        "identifier",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{IDENTIFIER_NAMES}){ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{2,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:(?:{ENDPOINT_NAMES}){ASSIGNMENT_PATTERN}|(?:{SERVICE_SCHEMES})://|https?://api\.){VALUE_CHAR_PATTERN}{{3,}}",
    ),
    CredentialPattern("scope", BOUNDARY, r"\n[\t\r ]*(?:\n|\[[^\]\n]{1,80}\])"),
)
HIGH_CONFIDENCE_KINDS = [kind.name for kind in CREDENTIAL_PATTERNS if kind.certain]


def find_secrets(docs: DataFrame, max_gap: int = 300) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs`` (``doc_id``, ``text``).

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. Matches
    of one kind are leftmost and non-overlapping; spans are sorted by start, then in ``CREDENTIAL_PATTERNS``
    order. A low-confidence secret requires an identifier or endpoint, and vice versa, within ``max_gap``
    code points in the same scope. Low-confidence matches ending inside a high-confidence match are dropped.

    Null and empty texts have no spans. Rows with a null or duplicate id each get the spans of their
    own text. Other columns are ignored, texts are scanned in full, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, _row_key())
    spans = materialize(
        _find_secret_spans(texts.filter(_may_contain_secret(F.col("text"))), max_gap)
    )
    return texts.join(spans, "row_key", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", max_gap: int = 300
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``placeholder``, preserving all rows and columns.

    Texts without secrets, including nulls, are unchanged. Rows without any candidate aren't shuffled.
    """
    is_candidate = _may_contain_secret(sanitize_text())
    candidates = materialize(docs.filter(is_candidate).select(pack_row(), _row_key()))
    texts = candidates.select("row_key", sanitize_text("row.text").alias("text"))
    merged_spans = materialize(
        _merge_overlapping_spans(_find_secret_spans(texts, max_gap))
    )
    redacted = _replace_spans(
        sanitize_text("row.text"), F.col("stretches"), placeholder
    )
    row = F.col("row").withField(
        "text", F.when(F.isnull("stretches"), F.col("row.text")).otherwise(redacted)
    )
    redacted_docs = (
        candidates.join(merged_spans, "row_key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~is_candidate).union(redacted_docs)


def _row_key() -> Column:
    """Build a join key from the id and text hash. Wrapping them in a struct makes the id comparison null-safe."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(sanitize_text()).alias("text")
    ).alias("row_key")


def _may_contain_secret(text: Column) -> Column:
    """Prefilter for a high-confidence match or a low-confidence secret, since every finding requires one.

    Assignment patterns run only after a cheap check for ``:`` or ``=``.
    """
    patterns = [
        kind.pattern
        for kind in CREDENTIAL_PATTERNS
        if kind.certain or kind.role == SECRET
    ]
    has_assignment = reduce(
        or_,
        (text.rlike(pattern) for pattern in patterns if ASSIGNMENT_PATTERN in pattern),
    )
    has_bare_token = reduce(
        or_,
        (
            text.rlike(pattern)
            for pattern in patterns
            if ASSIGNMENT_PATTERN not in pattern
        ),
    )
    return F.when(text.rlike("[:=]") & has_assignment, True).otherwise(has_bare_token)


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each accepted match with its offsets and scope. Offsets are running sums of match and gap lengths."""
    matches_by_kind = [
        F.struct(
            F.lit(kind_index).alias("kind"),
            F.lit(kind.role).alias("role"),
            F.lit(kind.certain).alias("certain"),
            F.zip_with(
                F.split("text", kind.pattern),
                F.regexp_extract_all("text", F.lit(kind.pattern), 0),
                _make_match_measurer(kind),
            ).alias("matches"),
        )
        for kind_index, kind in enumerate(CREDENTIAL_PATTERNS)
    ]
    frame = "ROWS UNBOUNDED PRECEDING"
    return (
        texts.select("row_key", F.inline(F.array(*matches_by_kind)))
        .selectExpr("* EXCEPT (matches)", "posexplode(matches) AS (number, match)")
        .filter("match.length > 0")
        .distinct()
        .selectExpr(
            "*",
            f"sum(match.gap + match.length) OVER (PARTITION BY row_key, kind ORDER BY number {frame}) AS end",
        )
        .filter("match.accepted")
        .selectExpr(
            "row_key", "kind", "role", "certain", "end - match.length AS start", "end"
        )
        .selectExpr(
            "*",
            f"count_if(role = '{BOUNDARY}') OVER (PARTITION BY row_key ORDER BY start {frame}) AS scope",
        )
        .filter(f"role != '{BOUNDARY}'")
    )


def _make_match_measurer(kind: CredentialPattern) -> Callable[[Column, Column], Column]:
    return lambda gap, match: F.struct(
        F.length(gap).alias("gap"),
        F.length(match).alias("length"),
        match.rlike(kind.accepted).alias("accepted"),
    )


def _find_secret_spans(texts: DataFrame, max_gap: int) -> DataFrame:
    matches = materialize(_find_matches(texts))
    kind_names = "array({})".format(
        ", ".join(f"'{kind.name}'" for kind in CREDENTIAL_PATTERNS)
    )
    sorted_spans = "sort_array(collect_list(struct(start, kind, end)))"
    return (
        matches.filter("certain")
        .select("row_key", "kind", "start", "end")
        .union(_find_paired_candidates(matches, max_gap))
        .groupBy("row_key")
        .agg(
            F.expr(
                f"transform({sorted_spans}, s -> struct({kind_names}[s.kind] AS kind, s.start, s.end)) AS spans"
            )
        )
    )


def _find_paired_candidates(matches: DataFrame, max_gap: int) -> DataFrame:
    """Find low-confidence candidates that have a counterpart, using a binned interval join.

    Matches of one kind don't overlap, so the number per bin is bounded and the join scales linearly.
    """
    width = max(max_gap, 64)
    bins_expr = f"explode(sequence(greatest(start - {max_gap}, 0) div {width}, (end + {max_gap}) div {width})) AS bin"
    binned_matches = matches.selectExpr(
        "row_key",
        "scope",
        f"explode(sequence(start div {width}, end div {width})) AS bin",
        "struct(role, certain, start, end) AS other",
    )
    gap = "greatest(other.start - end, start - other.end)"
    is_complementary = f"(role = '{SECRET}') != (other.role = '{SECRET}')"
    return (
        matches.filter("NOT certain")
        .selectExpr("*", bins_expr)
        .join(binned_matches, ["row_key", "scope", "bin"])
        .filter(f"{gap} <= {max_gap}")
        .groupBy("row_key", "kind", "start", "end")
        .agg(
            F.expr(f"any({gap} >= 0 AND {is_complementary}) AS linked"),
            F.expr(
                "any(other.certain AND other.start < end AND end <= other.end) AS covered"
            ),
        )
        .filter("linked AND NOT covered")
        .drop("linked", "covered")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping spans and sort them by start offset."""
    window_prefix = (
        "PARTITION BY row_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr("row_key", "inline(spans)")
        .selectExpr(
            "*",
            f"start >= coalesce(max(end) OVER ({window_prefix} 1 PRECEDING), 0) AS opens",
        )
        .selectExpr(
            "*", "count_if(opens) OVER (PARTITION BY row_key ORDER BY start) AS stretch"
        )
        .groupBy("row_key", "stretch")
        .agg(F.expr("min(start) AS start"), F.expr("max(end) AS end"))
        .groupBy("row_key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(start) AS start, int(end) AS end))) AS stretches"
            )
        )
    )


def _replace_spans(
    text: Column, spans: Column, placeholder: str, chunk_size: int = 256
) -> Column:
    """Replace each span with the placeholder. Spans must be sorted and non-overlapping.

    Locating a code point takes a linear scan, so substrings are extracted from short chunks of the text.
    """

    def redact_chunks(chunks: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            first_chunk = (start / chunk_size).cast("int")
            last_chunk = (end / chunk_size).cast("int")
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substring(chunk_text, start % chunk_size + 1, end - start)

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, extract_substring), placeholder)

    # Bind the chunks to a lambda argument so they are computed once rather than once per substring.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_size}}}"), 0)),
        redact_chunks,
    )[0]
