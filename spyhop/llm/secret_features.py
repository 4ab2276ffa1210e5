"""Tokenization and shape, context and file-level features for the secret tagger.

A token is a run of ASCII letters, digits and non-ASCII characters, or one punctuation mark. A
chunk (``stretch`` in the feature names) is a run of adjacent tokens made up only of characters
that can appear in credentials.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spyhop.llm.batches import (
    ASCII_WHITESPACE,
    hash_spans,
    hash_words,
    concat_utf8,
    lengths_to_offsets,
)

# Keywords that typically precede a credential.
SECRET_KEYWORDS = (
    "password passwd pwd pass passphrase secret token key apikey auth authorization bearer "
    "credential credentials"
).split()
# Prefixes of well-known credentials, and keywords that indicate other kinds of value.
CONTEXT_KEYWORDS = (
    "ghp gho xoxb xoxp sk glpat live is http https www com org id name version".split()
)

_CHAR_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(128, 256)),
    bytes(set(string.ascii_letters.encode()) - set(string.hexdigits.encode())),
)
_DIGIT_BIT = 1 << 2
_CLASS_BITS = bytes(
    sum((byte in members) << bit for bit, members in enumerate(_CHAR_CLASSES))
    for byte in range(256)
)
_IS_VISIBLE = bytes(byte not in ASCII_WHITESPACE for byte in range(256))
_IS_CREDENTIAL_BYTE = np.array(
    [bool(_CLASS_BITS[byte]) or byte in b"+/_.-" for byte in range(256)]
)
_LENGTH_BUCKET = np.searchsorted([2, 4, 8, 12, 16, 24, 32], np.arange(33), "right")

# Cardinality of word ids and shapes. A word id identifies a punctuation mark or keyword, or is 0.
_NUM_WORD_IDS = 129 + len(SECRET_KEYWORDS) + len(CONTEXT_KEYWORDS)
_NUM_SHAPES = 2 ** len(_CHAR_CLASSES) * 8 * 4
_TEMPLATE_SIZES = {
    "shape": _NUM_SHAPES,
    "classes_and_gap": 2 ** len(_CHAR_CLASSES) * 3,
    "word_and_gaps": _NUM_WORD_IDS * 9,
    "next_word": _NUM_WORD_IDS * 3,
    "previous_word": _NUM_WORD_IDS * 3,
    "stretch_shape": _NUM_SHAPES,
    "stretch_length_and_mixing": 8 * 4 * 2,
    "stretch_opening": _NUM_WORD_IDS,
    "word_before_stretch": _NUM_WORD_IDS,
    "second_word_before_stretch": _NUM_WORD_IDS,
    "word_after_stretch": _NUM_WORD_IDS,
    "announcement": 6 * 2 * 2 * 2,
    "file_kind": 3 * 2 * 4,
}
FEATURE_COUNT = sum(_TEMPLATE_SIZES.values())


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored as byte spans of ``data``.

    ``texts`` holds each text's byte offset and ``offsets`` the index of its first token.
    ``features`` has one array per feature template.
    """

    data: bytes
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: list[np.ndarray]


def _encode_shape(
    classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Encode character classes, length and the number of digit/letter transitions as a shape id."""
    transition_bucket = np.minimum((transitions + 1) // 2, 3)
    return (
        classes * 8 + _LENGTH_BUCKET[np.minimum(lengths, 32)]
    ) * 4 + transition_bucket


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize ``texts`` and extract per-token features. Features never cross text boundaries."""
    data, text_starts = concat_utf8(texts)
    class_bits = np.frombuffer(data.translate(_CLASS_BITS), np.uint8)
    is_visible = np.frombuffer(data.translate(_IS_VISIBLE), bool)
    in_word = class_bits > 0
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero(is_visible & ~continues_word)
    ends = np.flatnonzero(is_visible & ~np.roll(continues_word, -1)) + 1
    offsets = np.searchsorted(starts, text_starts)

    is_digit = class_bits == _DIGIT_BIT
    transition_positions = np.flatnonzero(
        continues_word & (is_digit != np.roll(is_digit, 1))
    )
    transitions = np.bincount(
        np.searchsorted(ends, transition_positions, "right"), minlength=len(starts)
    )
    classes = np.bitwise_or.reduceat(class_bits, starts).astype(np.int64)
    raw_bytes = np.frombuffer(data, np.uint8)
    word_ids = np.where(
        classes > 0, _lookup_keyword_ids(data, starts, ends), raw_bytes[starts] + 1
    )
    gap = np.where(is_visible[starts - 1], 0, 1 + (raw_bytes[starts - 1] == ord("\n")))
    is_joinable = _IS_CREDENTIAL_BYTE[raw_bytes[starts]]
    is_chunk_start = (gap > 0) | ~is_joinable | ~np.roll(is_joinable, 1)

    template_values = _extract_features(
        word_ids, gap, is_chunk_start, classes, ends - starts, transitions, offsets
    )
    template_offsets = lengths_to_offsets(list(_TEMPLATE_SIZES.values()))
    features = [
        template_values[name] + base
        for name, base in zip(_TEMPLATE_SIZES, template_offsets)
    ]
    return Tokens(data, text_starts, starts, ends, offsets, features)


def _lookup_keyword_ids(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    keyword_hashes, _ = hash_words(
        pa.array(SECRET_KEYWORDS + CONTEXT_KEYWORDS), ASCII_WHITESPACE
    )
    token_hashes = hash_spans(data.lower(), starts, ends)
    sort_order = np.argsort(keyword_hashes)
    candidates = sort_order[
        np.searchsorted(keyword_hashes[sort_order][:-1], token_hashes)
    ]
    return np.where(keyword_hashes[candidates] == token_hashes, 129 + candidates, 0)


def _extract_features(
    word_ids, gap, is_chunk_start, classes, lengths, transitions, offsets
) -> dict[str, np.ndarray]:
    """Compute each template's value per token. ``gap`` is 0 (none), 1 (space) or 2 (newline)."""
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Zero-pad between texts, so that a neighbour lookup across a text boundary returns 0.
    context_size = 5
    positions = np.arange(len(word_ids)) + context_size * (text_ids + 1)
    padded_ids = np.zeros(len(word_ids) + context_size * len(offsets), np.int64)
    padded_ids[positions] = word_ids

    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    chunk_classes = np.bitwise_or.reduceat(classes, chunk_starts)
    chunk_shape = _encode_shape(
        chunk_classes,
        np.add.reduceat(lengths, chunk_starts),
        np.add.reduceat(transitions, chunk_starts),
    )[chunk_ids]
    chunk_positions = positions[chunk_starts]

    is_secret_keyword = (padded_ids >= 129) & (padded_ids < 129 + len(SECRET_KEYWORDS))
    is_assignment_op = (padded_ids == ord("=") + 1) | (padded_ids == ord(":") + 1)
    keyword_distance = np.zeros(len(chunk_starts), np.int64)
    for lookback in range(context_size, 0, -1):
        keyword_distance[is_secret_keyword[chunk_positions - lookback]] = lookback
    is_assigned = (
        is_assignment_op[chunk_positions - 1] | is_assignment_op[chunk_positions - 2]
    )
    keyword_context = (keyword_distance * 2 + is_assigned) * 2 + (
        chunk_classes & _DIGIT_BIT > 0
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[mask], minlength=len(offsets) - 1)

    # Classify each file as prose, config or mixed, and by whether it contains a secret keyword.
    assignment_counts = count_per_text(is_assignment_op[positions])
    line_counts = count_per_text(gap == 2)
    layout = np.sign(assignment_counts) + (
        2 * assignment_counts > np.maximum(line_counts, 2)
    )
    file_kind = layout * 2 + np.sign(count_per_text(is_secret_keyword[positions]))

    gap_after = np.append(gap[1:], 2)[: len(gap)]
    gap_after[offsets[1:][np.diff(offsets) > 0] - 1] = 2
    return {
        "shape": _encode_shape(classes, lengths, transitions),
        "classes_and_gap": classes * 3 + gap,
        "word_and_gaps": (word_ids * 3 + gap) * 3 + gap_after,
        "next_word": padded_ids[positions + 1] * 3 + gap_after,
        "previous_word": padded_ids[positions - 1] * 3 + gap,
        "stretch_shape": chunk_shape,
        "stretch_length_and_mixing": (chunk_shape & 31) * 2 + is_chunk_start,
        "stretch_opening": word_ids[chunk_starts][chunk_ids],
        "word_before_stretch": padded_ids[chunk_positions - 1][chunk_ids],
        "second_word_before_stretch": padded_ids[chunk_positions - 2][chunk_ids],
        "word_after_stretch": padded_ids[
            chunk_positions + np.diff(chunk_starts, append=len(word_ids))
        ][chunk_ids],
        "announcement": (keyword_context * 2 + (chunk_classes > 0))[chunk_ids],
        "file_kind": file_kind[text_ids] * 4 + (chunk_shape & 3),
    }
