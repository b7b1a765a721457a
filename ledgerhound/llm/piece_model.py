"""A SentencePiece BPE model parser and an exact backtracking encoder.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair, re-encoded on its own,
yields the same two pieces (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The
encoder therefore takes the longest matching piece, tries shorter ones until one is compatible with the
previous piece, and backtracks when none is, memoizing the positions that failed.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

SPACE_MARKER = "▁"
# Piece types in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BOS_ID = 41
_EOS_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_MERGE_TYPE = 2

_ID_BYTES = 4
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_NO_MERGE = float("-inf")
_WORD_CACHE_SIZE = 400_000
# Very long words are unlikely to recur, and caching them would exhaust worker memory.
_MAX_CACHED_WORD_CHARS = 40
_PAIR_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces, their types and their merge scores, indexed by token id."""

    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    scores: tuple[float, ...]
    bos_id: int
    eos_id: int
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file, raising ``ValueError`` if its encoding cannot be reproduced exactly."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        requirements = {
            "be of the merge (BPE) type": trainer.get(_MODEL_TYPE) == _MERGE_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "mark spaces before words": normalizer.get(_ESCAPE_SPACES, 1)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "keep the text as it is": not (
                normalizer.get(_CHARACTER_MAP)
                or normalizer.get(_REMOVE_EXTRA_SPACES, 1)
            ),
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model must {' and '.join(unmet)}.")
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            kinds=kinds,
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            bos_id=trainer.get(_BOS_ID, 1),
            eos_id=trainer.get(_EOS_ID, 2),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def surfaces(self) -> Iterator[bytes]:
        """Yield the decoded bytes of each token, in id order."""
        for piece, kind in zip(self.pieces, self.kinds):
            if kind == BYTE:
                yield bytes([int(piece.strip("<>"), 16)])
            else:
                yield {UNKNOWN: self.unknown_surface, CONTROL: ""}.get(
                    kind, piece.replace(SPACE_MARKER, " ")
                ).encode()


class BacktrackingEncoder:
    """A BPE encoder for one model, with bounded LRU caches for short words and pair compatibility checks.

    Texts are split into words between any two bytes that are never adjacent within a piece. No merge
    can cross such a boundary, so a word's token ids do not depend on its context.
    """

    def __init__(self, model: PieceModel):
        self._prefix = " " * model.dummy_prefix
        self._byte_ids = {}
        self._ids = {}
        self._scores = {}
        byte_pairs = set()
        self._matcher = ahocorasick.Automaton()
        for token_id, (surface, kind, score) in enumerate(
            zip(model.surfaces(), model.kinds, model.scores)
        ):
            if kind == BYTE:
                self._byte_ids[surface[0]] = struct.pack("i", token_id)
            elif kind == NORMAL:
                piece = surface.decode()
                self._ids[piece], self._scores[piece] = (
                    struct.pack("i", token_id),
                    score,
                )
                if len(piece) > 1:
                    self._matcher.add_word(piece, piece)
                    byte_pairs.update(pairwise(surface))
        self._matcher.make_automaton()
        self._separable = np.ones((256, 256), bool)
        self._separable[:, _CONTINUATION_BYTES] = self._separable[
            tuple(zip(*byte_pairs))
        ] = False
        self._packed_word = lru_cache(_WORD_CACHE_SIZE)(self._pack)
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Return each text's token ids (empty for null or empty text), encoding each distinct word only once."""
        utf8_texts = [
            (self._prefix + text.replace(SPACE_MARKER, " ")).encode() if text else b""
            for text in texts
        ]
        words, text_offsets = self._split(utf8_texts)
        pack_cached = self._packed_word
        pack = self._pack
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            pack_cached(word) if len(word) <= _MAX_CACHED_WORD_CHARS else pack(word)
            for word in unique_words
        ]
        ids = pa.ListArray.from_arrays(
            _compute_offsets(packed) // _ID_BYTES,
            np.frombuffer(b"".join(packed), np.int32),
        )
        ids = ids.take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def close(self) -> None:
        """Clear the caches, which form a reference cycle with the encoder and would linger in a reused worker."""
        self._packed_word.cache_clear()
        self._fits.cache_clear()

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts in order, and each text's offset into that array."""
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = _compute_offsets(texts)
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = self._separable[content[:-1], content[1:]]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
        )
        return words.dictionary_encode(), starts.searchsorted(text_starts)

    def _pack(self, word: str) -> bytes:
        return b"".join(
            [
                self._ids.get(piece) or self._as_bytes(piece)
                for piece in self._segment(word)
            ]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _segment(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece."""
        longest_matches = list(word)
        for match_end, match in self._matcher.iter(word):
            longest_matches[match_end + 1 - len(match)] = match
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._fits(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces[1:]
                position, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = piece[:-1]
                while len(piece) > 1 and piece not in self._ids:
                    piece = piece[:-1]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` (highest score first, then leftmost) yields the same two pieces."""
        parts = list(left + right)
        boundary = len(left) - 1
        get_score = self._scores.get
        merge_scores = [
            get_score(first + second, _NO_MERGE) for first, second in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
            idx = merge_scores.index(best_score)
            if idx == boundary:
                return False
            boundary -= idx < boundary
            parts[idx] += parts.pop(idx + 1)
            del merge_scores[idx]
            if idx > 0:
                merge_scores[idx - 1] = get_score(
                    parts[idx - 1] + parts[idx], _NO_MERGE
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(parts[idx] + parts[idx + 1], _NO_MERGE)
        return parts == ([left, right] if left else [right])


def _compute_offsets(parts: list[bytes]) -> np.ndarray:
    """Return each part's start offset in the concatenated bytes, followed by the total length."""
    return np.cumsum([0, *map(len, parts)])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a Protocol Buffers message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value - (value >> 63 << 64), position + i + 1
    raise ValueError("This is not a SentencePiece model.")
