"""Fast tokenization of whole Arrow batches.

Tokenizers split a text at word borders before they merge characters, so a
word's ids never depend on its neighbours.  Each batch is cut into words, every
different word is encoded once by the ``tokenizers`` library, and the ids are
put together again by numpy.  The result equals encoding each text as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space other than a plain space, or a space before white space or a text's end.
_ODD_SPACES = r" ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, with the library's own settings."""
    return Tokenizer.from_file(path)


#: Marks that never join a letter or digit before them.
TAIL_MARKS = ".,;:!?*$%&#|"
CACHED_PIECES = 1_000_000  # pieces whose ids a Python worker remembers, about 40 MB


@dataclass
class _Remembered:
    """Pieces with the ids of all of them in order and the number of each piece's ids."""

    pieces: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


@lru_cache(maxsize=4)
def _remembered(path: str) -> _Remembered:
    return _Remembered(pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64))


def _encode_pieces(path: str, pieces: pa.Array, remember: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of known pieces in order, the number of each one's ids, and where among them the given pieces are."""
    known = _remembered(path)
    found = pc.index_in(pieces, value_set=known.pieces)
    new = pieces.filter(found.is_null())
    ids, sizes = [known.ids], [known.sizes]
    for at in range(0, len(new), 20_000):
        encoded = load_tokenizer(path).encode_batch_fast(new[at : at + 20_000].to_pylist(), add_special_tokens=False)
        lists = [e.ids for e in encoded]
        ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
    ids, sizes = np.concatenate(ids), np.concatenate(sizes)
    places = found.fill_null(-1).to_numpy().copy()
    places[places < 0] = np.arange(len(known.pieces), len(sizes))
    if len(sizes) <= remember:
        known.pieces, known.ids, known.sizes = pa.concat_arrays([known.pieces, new]), ids, sizes
    return ids, sizes, places


def _encode_words(path: str, words: pa.Array, remember: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode_pieces``, with the marks at a word's end encoded apart, so that fewer pieces differ."""
    stems = pc.utf8_rtrim(words, TAIL_MARKS)
    splits = pc.match_substring_regex(stems, r"[\p{L}\p{N}]$")
    # a further offset inside each word parts its stem from its tail, without a copy
    _, bounds, data = words.buffers()
    edges = np.frombuffer(bounds, np.int32)[words.offset : words.offset + len(words) + 1]
    cuts = np.repeat(edges, 2)[:-1]
    cuts[1::2] = edges[:-1] + pc.binary_length(pc.if_else(splits, stems, words)).to_numpy()
    both = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), data).dictionary_encode()
    ids, sizes, places = _encode_pieces(path, both.dictionary, remember)
    joined, total = _gather(ids, sizes, places[both.indices.to_numpy()])
    return joined, np.diff(total[::2])


def _part_lines(words: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut words at line ends between two visible characters, which are tokens of their own, so that fewer words differ."""
    _, bounds, data = words.buffers()
    if not data:
        return words, offsets
    edges = np.frombuffer(bounds, np.int32)[words.offset : words.offset + len(words) + 1]
    text = np.frombuffer(data, np.uint8)[: edges[-1]]
    at = np.flatnonzero(text[edges[0] + 1 : -1] == ord("\n")) + edges[0] + 1
    before, after = text[at - 1], text[at + 1]
    # 0xC3 begins the accented Latin letters; other characters may be white space
    at = at[(before > 0x20) & (before < 0x7F) & (after > 0x20) & ((after < 0x7F) | (after == 0xC3))]
    cuts = np.stack([at, at + 1], 1).reshape(-1).astype(np.int32)
    parts = np.insert(edges, np.searchsorted(edges, cuts, side="right"), cuts)
    return pa.StringArray.from_buffers(len(parts) - 1, pa.py_buffer(parts), data), offsets + np.searchsorted(cuts, edges[offsets])


def _gather(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every coded word in order, and the running number of ids."""
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    lengths = sizes[codes]
    total = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts[codes] - total[:-1], lengths) + np.arange(total[-1])
    return ids[at], total


def encode_texts(
    texts: pa.Array, path: str, spaces_matter: bool, lower: bool = False, remember: int = CACHED_PIECES
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a batch in order, and each text's offsets into them.

    ``spaces_matter`` tells whether the tokenizer encodes a word together with
    the space before it (byte-level vocabularies) or drops white space;
    ``lower`` that it puts letters in lower case anyway.  ``remember`` bounds the
    pieces whose ids the worker keeps for later batches.
    """
    if spaces_matter:
        odd = pc.match_substring_regex(texts, _ODD_SPACES).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        words = lists.flatten()
        offsets -= offsets[0]
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        words, offsets = _part_lines(pc.if_else(pa.array(first), words, pc.binary_join_element_wise(" ", words, "")), offsets)
    else:
        odd = np.zeros(len(texts), bool)
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = lists.flatten()
    coded = words.dictionary_encode()
    ids, sizes = _encode_words(path, coded.dictionary, remember)
    found, total = _gather(ids, sizes, coded.indices.to_numpy())
    edges = total[offsets]
    if odd.any():
        # runs of white space join across words, so these texts are encoded as they are
        whole = iter(load_tokenizer(path).encode_batch_fast(texts.filter(pa.array(odd)).to_pylist(), add_special_tokens=False))
        parts = [
            np.array(next(whole).ids, np.uint32) if o else found[a:b] for o, a, b in zip(odd, edges, edges[1:])
        ]
        found, edges = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    return found, edges
