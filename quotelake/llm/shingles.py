"""Word shingles of a text as 64-bit hashes, and their Circulant MinHash signature."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers of the two 32-bit permutations and of the 64-bit mixer.
FIRST_PERMUTATION = (0x85EBCA6B, 0xC2B2AE35)
SECOND_PERMUTATION = (0x7FEB352D, 0x846CA68B)
MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers whose output looks random."""
    for factor in MIX:
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(tokens: list[bytes], size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.

    A text of fewer words has one shingle, the whole sequence; no words, none.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(size, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for at in range(size):
        runs = runs * STEP + hashes[at : at + len(runs)]
    return np.unique(mix64(runs))


def _permute(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, applied in place."""
    shifted = x >> np.uint32(16)
    x ^= shifted
    x *= np.uint32(factors[0])
    np.right_shift(x, np.uint32(13), out=shifted)
    x ^= shifted
    x *= np.uint32(factors[1])
    np.right_shift(x, np.uint32(16), out=shifted)
    x ^= shifted
    return x


def signature(hashes: np.ndarray, coordinates: int, block: int = 1024) -> np.ndarray:
    """Circulant MinHash of a non-empty shingle set.

    The first permutation breaks up the order of the shingles. Coordinate k is
    the least value of the second permutation, circularly shifted by k, over
    the set; two permutations thus serve any number of coordinates.
    """
    places = _permute((hashes >> np.uint64(32)).astype(np.uint32), FIRST_PERMUTATION)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), block):
        np.minimum(least, _permute(places[None, at : at + block] - shifts, SECOND_PERMUTATION).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit key per band of ``rows`` coordinates; keys of different bands differ."""
    bands = least.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix64(keys * STEP + column)
    return keys.view(np.int64)
