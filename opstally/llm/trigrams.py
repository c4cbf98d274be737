"""Regex search prefiltering with an inverted index of trigrams.

A regex is converted to a Boolean query over the trigrams that any match must contain (Cox,
"Regular expression matching with a trigram index", 2012). Trigrams are three bytes of UTF-8 with
A-Z lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np

# A subexpression that matches more distinct strings than this is treated as unknown text.
MAX_EXACT_STRINGS = 16

_BYTES_AT_ONCE = 2**20


class Query(NamedTuple):
    """A Boolean AND or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        trigram_sets = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def all_of(terms: Iterable[Query | bytes]) -> Query:
    terms = frozenset(terms) - {MATCH_ALL}
    return Query(True, terms)


def any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


ExactStrings = set[bytes]


def _as_query(part: ExactStrings | Query) -> Query:
    if isinstance(part, Query):
        return part
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _analyze_char_class(members: Sequence[tuple], flags: int) -> ExactStrings | Query:
    characters = []
    for kind, value in members:
        if kind.name == "LITERAL":
            characters.append(chr(value))
        elif kind.name == "RANGE" and value[1] - value[0] < MAX_EXACT_STRINGS:
            characters += map(chr, range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    # Unicode case folding equates letters that the index distinguishes, e.g. k and the Kelvin sign.
    if flags & re.IGNORECASE and not flags & re.ASCII:
        if any(char in "IKSiks" or not char.isascii() for char in characters):
            return MATCH_ALL
    exact_strings = {char.encode().lower() for char in characters}
    return exact_strings if len(exact_strings) < MAX_EXACT_STRINGS // 2 else MATCH_ALL


def _analyze_node(kind: str, value: object, flags: int) -> ExactStrings | Query:
    """Return a node's set of exact matches if it is small, else a query that they all satisfy."""
    match kind, value:
        case "LITERAL", code:
            return _analyze_char_class([(regex_syntax.LITERAL, code)], flags)
        case "IN", members:
            return _analyze_char_class(members, flags)
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return {b""}
        case "SUBPATTERN", (_, added_flags, removed_flags, nodes):
            removed_flags |= re.ASCII if added_flags & re.UNICODE else 0
            return _analyze_sequence(nodes, (flags | added_flags) & ~removed_flags)
        case "BRANCH", (_, branches):
            parts = [_analyze_sequence(nodes, flags) for nodes in branches]
            if all(isinstance(part, set) for part in parts):
                return set().union(*parts)
            return any_of(map(_as_query, parts))
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_repeats, max_repeats, nodes),
        ):
            part = _analyze_sequence(nodes, flags)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(part, set):
                return part | {b""}
            return _as_query(part) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> ExactStrings | Query:
    required, exact_strings = [], {b""}
    for kind, value in nodes:
        part = _analyze_node(kind.name, value, flags)
        if isinstance(part, Query):
            required, exact_strings = [*required, exact_strings, part], {b""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def build_trigram_query(regex: re.Pattern) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    nodes = regex_syntax.parse(regex.pattern, regex.flags)
    return _as_query(_analyze_sequence(nodes, regex.flags))


class TrigramIndex:
    """Inverted index mapping each of ``trigrams`` to a sorted posting list of ``texts`` indices."""

    def __init__(self, texts: Sequence[str], trigrams: Iterable[bytes]):
        self.size = len(texts)
        sorted_trigrams = sorted(trigrams)
        codes = np.array(
            [int.from_bytes(trigram) for trigram in sorted_trigrams], np.int64
        )
        is_indexed = np.zeros(2**24, bool)
        is_indexed[codes] = True

        # The 0xFF separator never occurs in UTF-8, so no indexed trigram can span two texts.
        encoded = [text.encode().lower() + b"\xff" for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        end_offsets = np.cumsum([len(text) for text in encoded])
        entries = np.empty(0, np.int64)
        for start in range(0, len(data), _BYTES_AT_ONCE):
            chunk = data[start : start + _BYTES_AT_ONCE + 2].astype(np.int32)
            chunk_codes = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
            match_offsets = np.flatnonzero(is_indexed[chunk_codes])
            text_indices = end_offsets.searchsorted(start + match_offsets, "right")
            entries = np.union1d(
                entries,
                chunk_codes[match_offsets].astype(np.int64) << 32 | text_indices,
            )
        posting_lists = np.split(
            entries & 0xFFFFFFFF, entries.searchsorted(codes[1:] << 32)
        )
        self.postings = dict(zip(sorted_trigrams, posting_lists))

    def search(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of texts matching the query, merging shorter posting lists first."""
        if isinstance(query, bytes):
            return self.postings[query]
        if query == MATCH_ALL:
            return np.arange(self.size)
        posting_lists = sorted(map(self.search, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)
