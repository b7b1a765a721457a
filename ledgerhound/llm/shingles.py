"""Extract and hash word shingles from UTF-8 text.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields a single shingle of all its words; a text without words yields none.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from ledgerhound.llm.set_sketch import splitmix64


def extract_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles as tuples of words."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct shingles as sorted 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
