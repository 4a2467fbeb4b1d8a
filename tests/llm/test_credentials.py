"""Tests for secret scanning, using Python regexes as the reference. All keys, passwords and hosts are fake."""

import random
import re
from hashlib import sha256

from termloom.llm.credentials import find_secrets, redact_secrets
from termloom.llm.jobs import secret_scan
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import to_multiset

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0EXAMPLE12"
FAKE_SECRET_KEY = "MadeUp0Key/" + "ForTests1" * 3 + "Zz"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = ["assign", "access", "hex"]


def find_base_spans(text):
    matches_by_kind = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32],
    ]
    sorted_spans = sorted(
        (match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted_spans]


def test_high_confidence_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(4)
    fragments = "password Token secret API_key apikey ſecret = = : \" ' AKIA ABCDEF123456 abcdef12 1234567".split()
    fragments += [
        "🙂",
        "é",
        ",",
        "user",
        " ",
        "\n",
        "\n\n",
        "0123456789abcdef" * 2,
        "token=",
        "secret: ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += ["token=secret: abcdefgh12", f"🙂 {FAKE_ACCESS_KEY_ID} " * 3000]
    rows = [
        (doc_id, text, "s") for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    rows += [
        (7, FAKE_ACCESS_KEY_ID, "s"),
        (7, FAKE_ACCESS_KEY_ID, "s"),
        (None, f"x {FAKE_ACCESS_KEY_ID}", None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_scan(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, _ in rows:
        spans = find_base_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    base_spans = (
        ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_KINDS
        )
        for row in actual
    )
    assert to_multiset(
        (*row[:5], spans) for row, spans in zip(actual, base_spans)
    ) == to_multiset(expected)


def test_low_confidence_candidates_require_nearby_counterpart_in_same_scope(
    shuffling_spark,
):
    cases = {
        f"a lone {FAKE_SECRET_KEY} string": [],
        "user=alice host=db.example.com": [],
        f"pwd=hunter2 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_SECRET_KEY}{' ' * 300}{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 301}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}{'🙂' * 300}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "[one]\nuser=alice\n[two]\npwd=hunter2": [],
        "Host=db1;Uid=bob;Pwd=x!2y;": [
            ("endpoint", "Host=db1"),
            ("identifier", "Uid=bob"),
            ("password", "Pwd=x!2y"),
        ],
        "redis://cache:6379 password=abcdefgh": [
            ("endpoint", "redis://cache:6379"),
            ("assign", "password=abcdefgh"),
        ],
        f"{FAKE_ACCESS_KEY_ID} {'lowercaseonly' * 3}": [("access", FAKE_ACCESS_KEY_ID)],
    }
    texts = list(cases)
    actual = find_secrets(
        make_documents_df(
            shuffling_spark, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
        )
    ).collect()
    assert {
        texts[doc_id]: [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in actual
    } == cases


def test_redaction_replaces_only_secret_spans(spark):
    cases = {
        f"token = {'ab12' * 10} é🙂 {FAKE_ACCESS_KEY_ID}": "# é🙂 #",
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}\nrest": "#\n#\nrest",
        f"only {FAKE_SECRET_KEY}": f"only {FAKE_SECRET_KEY}",
        f"{'🙂' * 255} {FAKE_ACCESS_KEY_ID} " * 400: f"{'🙂' * 255} # " * 400,
    }
    rows = [
        (doc_id, text, "s") for doc_id, text in enumerate(cases)
    ] * 2 + make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text", "source")) == to_multiset(
        (doc_id, cases.get(text, text), source) for doc_id, text, source in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
