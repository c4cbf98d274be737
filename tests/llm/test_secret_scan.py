"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import re

import pytest

from opstally.llm import queries, trigrams
from opstally.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    redact_secrets,
    with_secrets,
)
from opstally.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    read_column_by_id,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

SAMPLES = {
    "assign": "API_Key' : 'zzzzzzzzzzzz",
    "access": "AKIA" + "Z" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
    "jwt": "eyJzzzzzzzz.eyJzzzzzzzz.zzzzzzzz",
    "url_credentials": "://kim:zzzzzz@",
    "authorization": "Authorization: Bearer " + "z" * 16,
    "aws_session_key": "ASIA" + "Z" * 16,
    "azure_storage_key": "AccountKey=" + "z" * 86 + "==",
    "google_api_key": "AIza" + "z" * 35,
    "github_token": "ghp_" + "z" * 36,
    "gitlab_token": "glpat-" + "z" * 20,
    "npm_token": "npm_" + "z" * 36,
    "pypi_token": "pypi-AgE" + "z" * 50,
    "slack_token": "xoxb-" + "z" * 20,
    "stripe_key": "sk_live_" + "z" * 20,
}


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def search_candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern))
    return TrigramIndex(texts, query.trigrams()).search(query).tolist()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("abcd", [0, 1]),
        ("abc.*xyz", [2]),
        ("(abc|xyz)+!", [0, 1, 2, 3]),
        ("x[yw]z", [2, 3]),
        ("ab?cd", [0, 1, 4]),
        ("abc|x", [0, 1, 2, 3, 4, 5]),
        ("(abc)*", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_trigram_index_prunes_candidates(pattern, expected):
    assert (
        search_candidates(
            pattern, ["ABCD", "bcd abc", "xyz abc", "xyz", "acd ab", "cd"]
        )
        == expected
    )


def test_trigrams_are_indexed_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(trigrams, "_BYTES_AT_ONCE", 7)
    assert search_candidates(
        "abc", ["x" * length + "abc" for length in range(20)]
    ) == list(range(20))


def test_trigram_index_has_no_false_negatives():
    atoms = "a b k abc Kb é [ab] [^a] . b? (ab|c) (abc|bca)+ (?:ab){2} a* (?i:kb) (?i:É) \\b (?!a)"
    texts = generate_fragment_texts(
        1, ["a", "b", "c", "abc", "k", "K", "\u212a", "é", "É", " "], 300
    )
    for pattern in generate_fragment_texts(2, atoms.split(), 300, longest=6):
        matching_indices = {
            i for i, text in enumerate(texts) if re.search(pattern, text)
        }
        assert matching_indices <= set(search_candidates(pattern, texts)), pattern


def test_only_hex_rule_requires_full_scan():
    scanner = SecretScanner(DEFAULT_RULES)
    rule_queries = zip(scanner.rules, scanner.queries)
    assert [rule.kind for rule, query in rule_queries if query == MATCH_ALL] == ["hex"]


def test_every_rule_matches_its_sample():
    actual = SecretScanner(DEFAULT_RULES).spans(
        [f"é {sample} é" for sample in SAMPLES.values()]
    )
    assert list(SAMPLES) == [rule.kind for rule in DEFAULT_RULES]
    assert actual == [[(kind, 2, 2 + len(sample))] for kind, sample in SAMPLES.items()]


def test_generic_rules_match_reference_regexes():
    key_names = ["toKen", "toKen", "secret", "apikey"]
    fragments = [*"=:\"' 😀", *key_names, "AKIA", "0123456", "ABCDEFG"]
    texts = generate_fragment_texts(3, fragments, 20_000)
    assert SecretScanner(DEFAULT_RULES).spans(texts) == [
        reference_spans(text) for text in texts
    ]


def test_scans_repetitive_text_in_linear_time():
    fragments = ["eyJ", "token ", "://a:", "-----BEGIN PRIVATE KEY-----", "f"]
    actual = SecretScanner(DEFAULT_RULES).spans(
        [fragment * 100_000 + ".eyJ" for fragment in fragments]
    )
    assert [len(spans) for spans in actual] == [0, 0, 0, 100_000, 1]


def test_handles_edge_case_rows(spark):
    secret_text = f"😀 token={SAMPLES['hex']} and {SAMPLES['access']}."
    rows = [
        (1, secret_text),
        (1, secret_text),
        (None, "clean"),
        *((2, blank) for blank in BLANK_TEXTS),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    assert_rows_equal(
        with_secrets(docs).select("doc_id", "secrets.kind"),
        [
            (doc_id, ["assign", "hex", "access"] * (text == secret_text))
            for doc_id, text in rows
        ],
    )
    assert redact_secrets(docs).columns == docs.columns
    assert_rows_equal(
        redact_secrets(docs).select("doc_id", "text"),
        [
            (doc_id, "😀 [REDACTED] and [REDACTED]." if text == secret_text else text)
            for doc_id, text in rows
        ],
    )
    assert with_secrets(docs.limit(0)).collect() == []


def test_report_matches_reference_spans(spark, data_dir):
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        spans = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(queries.secrets(spark, data_dir), expected)
