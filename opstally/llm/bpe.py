"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. So among the tokens that are suffixes of a given prefix, exactly one can follow
the last token of the preceding bytes. The *prefix table* stores that token for every byte (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024). Backtracking through the table
yields the encoding, appending only adds entries, and an edit changes only nearby entries.

Batch encoding is vectorized across the distinct pre-tokenized pieces: each step extends the table
of every piece by one byte.
"""

import base64
import math
import weakref
from collections.abc import Mapping, Sequence
from functools import cached_property
from os.path import commonprefix
from types import MethodType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from opstally.llm.pieces import split, pretokenize

# The start of a whitespace run is always a piece boundary, and the two sides split independently.
_NEXT_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)

_NO_TOKEN = -1
_ID_LIMIT = 2**31 - 1
_MAX_CACHE_ENTRIES = 600_000
# Longer pieces are rare enough that finishing them one at a time is faster than vectorizing.
_MAX_VECTORIZED_BYTES = 128


class _BoundedCache(dict):
    """A memoization cache for a bound method that evicts all entries when full."""

    def __init__(self, method: MethodType):
        # Avoid a reference cycle with the owner so memory is freed as soon as a task ends.
        self.compute = MethodType(method.__func__, weakref.proxy(method.__self__))

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


class _TokenSuffixTree:
    """A trie of all token suffixes, where a node's parent is its suffix minus the first byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        suffixes = {token[start:] for token in ranks for start in range(len(token))}
        # This node order keeps the (parent, byte) edge keys sorted for binary search.
        sorted_suffixes = [
            b"",
            *sorted(sorted(suffixes, key=lambda suffix: suffix[::-1]), key=len),
        ]
        self.nodes = {suffix: node for node, suffix in enumerate(sorted_suffixes)}
        self.edges = np.array(
            [
                -1,
                *(
                    self.nodes[suffix[1:]] << 8 | suffix[0]
                    for suffix in sorted_suffixes[1:]
                ),
            ]
        )
        self.lengths = np.array([len(suffix) for suffix in sorted_suffixes])
        self.tokens = np.array(
            [ranks.get(suffix, _NO_TOKEN) for suffix in sorted_suffixes]
        )

    def parents(self, nodes: np.ndarray) -> np.ndarray:
        return self.edges[nodes] >> 8

    def longest(
        self, data: np.ndarray, last_indices: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the node of the longest suffix match in ``data`` at each of ``last_indices``."""
        # Single-byte nodes come directly after the root.
        nodes = data[last_indices].astype(np.int64) + 1
        active = np.arange(len(last_indices))
        for depth in range(1, max_length):
            edges = nodes[active] << 8 | data[last_indices[active] - depth]
            children = self.edges.searchsorted(edges)
            exists = self.edges.take(children, mode="clip") == edges
            if not len(active := active[exists]):
                break
            nodes[active] = children[exists]
        return nodes


class BytePairCodec:
    """A BPE encoder and decoder. ``ranks`` maps tokens to ids, which are also merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._is_encoding = _BoundedCache(self._merges_into)

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load one Base64 token and its rank per line. Only the calling process reads the file."""
        with open(path, "rb") as vocab_file:
            entries = (line.split() for line in vocab_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return type(self), (self.ranks,)

    @cached_property
    def _endings(self) -> _TokenSuffixTree:
        return _TokenSuffixTree(self.ranks)

    @cached_property
    def _by_id(self) -> pa.Array:
        return pa.array(
            map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary()
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        return pc.binary_length(self._by_id).fill_null(0).to_numpy()

    def _merges_into(self, pair: int) -> bool:
        """Check whether two adjacent tokens are the BPE encoding of their concatenated bytes.

        ``pair`` packs the ids as ``left * _ID_LIMIT + right``. The left id may be ``_NO_TOKEN``.
        """
        tokens = [
            self.tokens[token]
            for token in divmod(pair, _ID_LIMIT)
            if token != _NO_TOKEN
        ]
        get_rank = self.ranks.get
        data = b"".join(tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        merge_ranks = [
            get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i > 0:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == tokens

    def _last_token(self, piece: bytes, table: Sequence[int]) -> int:
        """Compute the next entry of the partial prefix table for ``piece``."""
        end = len(table) + 1
        suffixes = self._endings.nodes
        candidates = []
        for start in range(end - 2, -1, -1):
            if (suffix := piece[start:end]) not in suffixes:
                break
            if (token := self.ranks.get(suffix)) is not None:
                candidates.append((start, token))
        for start, token in reversed(candidates):
            if self._is_encoding[
                (table[start - 1] if start else _NO_TOKEN) * _ID_LIMIT + token
            ]:
                return token
        # One candidate is always valid, so the single-byte fallback needs no check.
        return self.ranks[piece[end - 1 : end]]

    def _piece_table(
        self, piece: bytes, partial_table: Sequence[int] = ()
    ) -> list[int]:
        """Build the prefix table for one piece, resuming from ``partial_table``."""
        table = list(partial_table)
        while len(table) < len(piece):
            table.append(self._last_token(piece, table))
        # A piece in the vocabulary is encoded as one token, even if no merge sequence produces it.
        table[-1] = self.ranks.get(piece, table[-1])
        return table

    def _fill(
        self, table: np.ndarray, data: np.ndarray, last_indices: np.ndarray, length: int
    ) -> None:
        """Vectorized ``_last_token`` for all ``length``-byte prefixes ending at ``last_indices``."""
        suffix_tree = self._endings
        nodes = suffix_tree.longest(data, last_indices, length)
        while len(last_indices):
            tokens = suffix_tree.tokens[nodes]
            widths = suffix_tree.lengths[nodes]
            is_valid = widths == 1
            needs_check = (widths > 1) & (tokens != _NO_TOKEN)
            prev_tokens = np.where(
                widths < length, table[last_indices - widths], _NO_TOKEN
            ).astype(np.int64)
            pairs, inverse = np.unique(
                (prev_tokens * _ID_LIMIT + tokens)[needs_check], return_inverse=True
            )
            is_valid_pair = np.fromiter(
                map(self._is_encoding.__getitem__, pairs.tolist()), bool
            )
            is_valid[needs_check] = is_valid_pair[inverse]
            table[last_indices[is_valid]] = tokens[is_valid]
            last_indices = last_indices[~is_valid]
            nodes = suffix_tree.parents(nodes[~is_valid])

    def _piece_tables(
        self, pieces: Sequence[bytes], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the concatenated prefix tables of all pieces (see ``_piece_table``)."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        table = np.zeros(len(data), np.int32)
        lengths = ends - starts
        for length in range(1, min(lengths.max(initial=0), _MAX_VECTORIZED_BYTES) + 1):
            self._fill(table, data, starts[lengths >= length] + length - 1, length)
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
            piece_table = table[starts[i] : ends[i]]
            piece_table[:] = self._piece_table(
                pieces[i], piece_table[:_MAX_VECTORIZED_BYTES].tolist()
            )
        table[ends - 1] = list(map(self.ranks.get, pieces, table[ends - 1].tolist()))
        return table

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = np.append(0, lengths.cumsum())
        starts, ends = offsets[:-1], offsets[1:]
        table = self._piece_tables(
            pieces.to_numpy(zero_copy_only=False).tolist(), starts, ends
        )
        is_token_end = np.zeros(len(table), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._widths[table[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        token_ends = np.flatnonzero(is_token_end)
        return pa.LargeListArray.from_arrays(
            token_ends.searchsorted(offsets), table[token_ends]
        )

    def read(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a prefix table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text, encoding each distinct piece only once."""
        pieces = pretokenize(texts)
        distinct = pieces.values.dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.take(pieces.offsets).to_numpy()
        )[1:-1]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: Sequence[int | None]) -> bytes | None:
        """Decode token ids to bytes. Return None if any id is null or unknown."""
        try:
            tokens = self._by_id.take(pa.array(ids, pa.int64()))
        except pa.ArrowIndexError:
            return None
        _, _, data_buffer = tokens.buffers()
        return None if tokens.null_count else data_buffer.to_pybytes()

    def prefix_table(self, text: str) -> list[int]:
        """Return, for each byte of the text, the last token of the piece prefix ending there."""
        return [
            token
            for piece in split(text)
            for token in self._piece_table(piece.encode())
        ]

    def edit_table(
        self, text: str, table: Sequence[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the updated prefix table after replacing ``text[start:end]``.

        Only entries from the edit to the next whitespace are recomputed; the rest are reused.
        """
        prev_boundary = _PREVIOUS_BOUNDARY.search(text, 0, start)
        next_boundary = _NEXT_BOUNDARY.search(text, end)
        left = prev_boundary.start() + 1 if prev_boundary else 0
        right = next_boundary.start() + 1 if next_boundary else len(text)
        new_table = list(table[: len(text[:left].encode())])
        old_pieces = map(str.encode, split(text[left:right]))
        edited_span = text[left:start] + replacement + text[end:right]
        for piece in map(str.encode, split(edited_span)):
            old_piece = next(old_pieces, b"")
            prefix_length = len(commonprefix([old_piece[:-1], piece]))
            new_table += self._piece_table(
                piece, table[len(new_table) : len(new_table) + prefix_length]
            )
            if old_piece != piece:
                old_pieces = iter(())
        return new_table + list(table[len(text[:right].encode()) :])
