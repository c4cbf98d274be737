import random
import re
from re import _parser as regex_syntax

from pyspark.sql.functions import size

from opstally.llm import queries
from opstally.llm.license_signatures import CORE_PHRASES, SIGNATURES, Signature
from opstally.llm.licenses import with_licenses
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


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_detections(text, signatures=SIGNATURES):
    """Detect licenses by brute force, matching every signature and resolving overlaps pairwise."""
    normalized = " ".join(split_words(text))
    candidates = []
    for priority, signature in enumerate(signatures):
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        ):
            start = normalized.count(" ", 0, match.start())
            candidates.append(
                (set(range(start, start + match[0].count(" ") + 1)), priority)
            )
    detections = [
        (min(span), max(span) + 1, signatures[priority].label)
        for span, priority in candidates
        if not any(span < other for other, _ in candidates)
        if not any(
            span & other and not other < span and other_priority < priority
            for other, other_priority in candidates
        )
    ]
    return sorted(detections)


def example(nodes, rng):
    """Generate a random string that matches the parsed regex."""
    text = ""
    for opcode, value in nodes:
        match opcode.name:
            case "LITERAL":
                text += chr(value)
            case "RANGE":
                text += chr(rng.randint(*value))
            case "IN":
                text += example([rng.choice(value)], rng)
            case "BRANCH":
                text += example(rng.choice(value[1]), rng)
            case _:
                min_repeats, max_repeats, subpattern = value
                count = rng.randint(min_repeats, min(max_repeats, min_repeats + 2))
                text += "".join(example(subpattern, rng) for _ in range(count))
    return text


def generate_signature_examples(signature, count):
    rng = random.Random(0)
    return [example(regex_syntax.parse(signature.pattern), rng) for _ in range(count)]


def collect_detections(spark, texts, signatures=SIGNATURES):
    detections_per_doc = collect_in_id_order(
        with_licenses(make_documents(spark, texts), signatures), "licenses.detections"
    )
    return [
        [(d.start, d.end, d.label) for d in detections]
        for detections in detections_per_doc
    ]


def test_every_signature_match_contains_a_keyword():
    assert len(SIGNATURES) >= 200
    for signature in SIGNATURES:
        for text in generate_signature_examples(signature, 200):
            assert set(text.split()) & set(signature.keywords), (signature.label, text)


def test_detects_common_license_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "the GNU Lesser General\n * Public License, v2.1": ["lgpl-2.1"],
        "the GNU Affero General Public License as published by the Free Software Foundation,"
        " either version 3 of the License": ["agpl-3.0"],
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
        "Copyright (c) 2021 Example. Released under the MIT License.": [
            "copyright",
            "mit",
        ],
        "Er kommt mit.\nLicensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Tous droits réservés.": ["reserved"],
        "Ich fahre mit dem Bus; the poet took artistic license with the apache helicopter.": [],
    }
    actual = collect_detections(spark, notices)
    assert [[label for *_, label in detections] for detections in actual] == list(
        notices.values()
    )


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    phrases = [
        f"{text} "
        for signature in SIGNATURES
        for text in generate_signature_examples(signature, 2)
    ]
    texts = phrases + generate_fragment_texts(1, phrases, 100, 5)
    assert collect_detections(spark, texts) == [
        reference_detections(text) for text in texts
    ]


def test_dense_overlap_resolution_matches_brute_force(spark):
    patterns = ["a b", "b a", "a(?: b)+ c", "b", "a b", "c a b a b a", "b c"]
    signatures = [
        Signature(str(n), ("b",), pattern, 0.5) for n, pattern in enumerate(patterns)
    ]
    texts = generate_fragment_texts(2, ["a ", "b ", "a b ", "c "], 200, 120)
    assert collect_detections(spark, texts, signatures) == [
        reference_detections(t, signatures) for t in texts
    ]


def test_handles_edge_case_rows(spark):
    rows = [(1, "CC-BY"), (1, "CC-BY"), (None, "écc by"), (3, "cc by-nc, " * 30_000)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows + [(2, t) for t in BLANK_TEXTS])
    )
    actual = with_licenses(docs).select("doc_id", "licenses.*")
    assert_rows_equal(
        actual.select("doc_id", "n_words", size("core"), size("detections"), "score"),
        [(1, 2, 1, 1, 0.8)] * 2
        + [(None, 2, 0, 0, 0.0), (3, 90_000, 30_000, 30_000, 0.95)]
        + [(2, 0, 0, 0, 0.0)] * 3,
    )
    assert with_licenses(docs.limit(0)).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        words = split_words(text)
        labels_by_offset = {
            start: phrase.label
            for phrase in CORE_PHRASES
            for start in range(len(words))
            if words[start : start + phrase.pattern.count(" ") + 1]
            == phrase.pattern.split()
        }
        core_labels = set(labels_by_offset.values())
        is_notice = core_labels or "licen" in " ".join(words)
        all_labels = (
            core_labels | {label for *_, label in reference_detections(text)}
            if is_notice
            else core_labels
        )
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        serialized_labels = (
            ",".join(sorted(labels)) for labels in (core_labels, all_labels)
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                *serialized_labels,
            )
        )
    assert_rows_equal(queries.licenses(spark, data_dir).drop("score"), expected)
