"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

from opstally.llm import queries
from opstally.llm.identifiers import (
    SEED_KINDS,
    extract_context_patterns,
    mentions,
    find_seed_spans,
)
from opstally.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    read_column_by_id,
    make_documents,
    collect_in_id_order,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def reference_seed_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = "".join(
            str(d * (1 + n % 2)) for n, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 12 <= len(extract_digits(card)) <= 19 and is_luhn_valid(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_marked_spans(spark, texts, config=BootstrapConfig()):
    spans_per_doc = collect_in_id_order(
        find_personal_data(make_documents(spark, texts), config), "spans"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_seed_spans_match_reference_regexes():
    numbers = ["0.0", ".255", ".256", ".0007", "4111 1111 1111 1111", "+12345"]
    fragments = [*"@.-+ _(é😀1", "a@b.c", *numbers]
    texts = generate_fragment_texts(1, fragments, 20_000)
    assert {span.kind for text in texts for span in find_seed_spans(text)} == set(
        SEED_KINDS
    )
    assert [find_seed_spans(text) for text in texts] == [
        reference_seed_spans(text) for text in texts
    ]


def test_scans_repetitive_text_in_linear_time():
    for fragment in "a", "7", "1.", "1 ", "a@", "+1", "a at b dot ":
        assert mentions(fragment * 100_000 + ", x@y.zz")[0][0] == "email"


def test_context_patterns_normalize_case_and_numbers():
    assert extract_context_patterns("Room 12, Tel: X today.", 14, 15) == [
        ": <>",
        ": <> today",
        "<> today .",
        "tel : <>",
    ]


def test_bootstrapping_learns_new_contexts_from_discovered_identifiers(spark):
    texts = [
        *(f"call me on +1 202 555 01{n:02} today" for n in range(30)),
        *(f"call me on 555-02{n:02} today" for n in range(10)),
        *(f"our hotline 555-02{n:02} is open" for n in range(10)),
        "our hotline 0800 555 999 is open",
        "I wrote 555-0203 on my hand",
        "order number 555-0999 has shipped",
    ]
    *_, learned_context_spans, known_identifier_spans, unrelated_spans = (
        collect_marked_spans(spark, texts)
    )
    assert learned_context_spans == [("likely_phone", "0800 555 999")]
    assert known_identifier_spans == [("likely_phone", "555-0203")]
    assert unrelated_spans == []
    assert collect_marked_spans(spark, texts, BootstrapConfig(iterations=1))[-3:] == [
        [],
        known_identifier_spans,
        [],
    ]


def test_bootstrapping_ignores_duplicates_and_ambiguous_contexts(spark):
    texts = [
        *(f"write to user{n}@example.com please" for n in range(8)),
        *["ring up +1 202 555 0100"] * 50,
        *(f"see the 10.0.0.{n}" for n in range(20)),
        *(f"see the u{n}@example.org" for n in range(20)),
        "ring up 555-0777",
        "see the AB-123456",
        "write to kim at example dot com please",
    ]
    assert collect_marked_spans(spark, texts)[-3:] == [
        [],
        [],
        [("likely_email", "kim at example dot com")],
    ]


def test_mismatched_identifier_format_requires_higher_context_confidence(spark):
    texts = [
        *(f"just by chance u{n}@example.com" for n in range(7)),
        *(f"my login is v{n}@example.com" for n in range(20)),
        "just by chance kim(at)example(dot)com",
        "just by chance RX-78000",
        "just by chance 555-0777",
        "my login is kim_1987",
    ]
    obfuscated_email_spans, code_spans, number_spans, login_spans = (
        collect_marked_spans(spark, texts)[-4:]
    )
    assert obfuscated_email_spans == [("likely_email", "kim(at)example(dot)com")]
    assert code_spans == number_spans == []
    assert login_spans == [("likely_email", "kim_1987")]


def test_handles_edge_case_rows(spark):
    pii_text = "😀 a@b.cc 1.2.3.4@x.yy"
    expected_spans = [("email", 2, 8), ("email", 9, 21), ("ip", 9, 16)]
    rows = [
        (1, pii_text),
        (1, pii_text),
        (1, "clean"),
        (None, pii_text),
        *((2, blank) for blank in BLANK_TEXTS),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_personal_data(docs).collect()
    ]
    redacted = redact_personal_data(docs)

    assert sorted(actual, key=repr) == sorted(
        ((doc_id, expected_spans * (text == pii_text)) for doc_id, text in rows),
        key=repr,
    )
    assert redacted.columns == docs.columns
    assert_rows_equal(
        redacted.select("doc_id", "text"),
        [
            (doc_id, "😀 [REDACTED] [REDACTED]" if text == pii_text else text)
            for doc_id, text in rows
        ],
    )
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_report_matches_reference_spans(spark, data_dir):
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        spans = sorted(reference_seed_spans(text or ""), key=lambda span: span[1])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in SEED_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(queries.personal_data(spark, data_dir), expected)
