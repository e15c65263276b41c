"""Fast similarity sketches of sets.

A sketch has ``size`` coordinates; two sets agree in a coordinate with a probability
equal to their Jaccard similarity. Elements are thrown into the coordinates in rounds.
In the first ``size`` rounds an element goes to a hashed coordinate, in the next
``size`` rounds all elements go to the coordinate of that round, so every coordinate
of a non-empty set is filled in the end, however small the set. A coordinate keeps its
smallest (round, hash) pair. A set stops after the round that fills its last empty
coordinate, which large sets reach within a few rounds; the agreement of two sketches is
then as concentrated as with independent hash functions, at a fraction of their cost.
"""

from __future__ import annotations

import numpy as np

from harvestry.llm.words import mix

_SEED = 0xD1B54A32D192ED03
_EMPTY = np.uint64(2**64 - 1)


def sketch(owner: np.ndarray, element: np.ndarray, owners: int, size: int) -> np.ndarray:
    """Sketches of ``owners`` sets as an (owners, size) array of 64-bit values.
    ``owner`` and ``element`` list the members; an empty set keeps the largest value."""
    out = np.full(owners * size, _EMPTY, dtype=np.uint64)
    active = np.ones(owners, dtype=bool)
    for turn in range(2 * size):
        if not len(element):
            break
        h = mix(element + np.uint64((turn + 1) * _SEED % 2**64))
        place = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        value = (np.uint64(turn) << np.uint64(48)) | (mix(h) >> np.uint64(16))
        np.minimum.at(out, owner * size + place, value)
        active &= (out.reshape(owners, size) == _EMPTY).any(axis=1) if turn < 8 or turn % 8 == 0 else True
        keep = active[owner]
        if not keep.all():
            owner, element = owner[keep], element[keep]
    return out.reshape(owners, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates, as an (owners, bands) array."""
    owners, size = sketches.shape
    parts = sketches.reshape(owners, bands, size // bands)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_SEED), (owners, bands)).copy()
    for k in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, k]) + np.uint64(_SEED)
    return key
