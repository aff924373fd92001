"""PartEnum signatures: sets that are similar enough always share at least one of them.

Two sets with Jaccard similarity ``j`` whose sizes are at most ``u`` differ in at most
``K = 2u(1-j)/(1+j)`` elements. The feature domain is cut into parts, and each part into three
cells. With more than ``K/2`` parts, some part holds at most one of the differing elements, so the
two sets agree there once the right cell is left out. A signature names a size band, a part and a
left-out cell together with the elements that remain.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from martforge.llm.words import mix

CELLS = 3
#: A signature over fewer elements says little; unrelated sets would share it.
LEAST_ELEMENTS = 2
#: Parts beyond the needed number, as a share, so that weak signatures can be left out.
SPARE_PARTS = 0.08


@dataclass(frozen=True)
class PartEnum:
    """Signatures for sets whose Jaccard similarity is at least ``percent`` / 100."""

    percent: int

    @cached_property
    def bands(self) -> np.ndarray:
        """Largest set size of each size band; linked sets lie in one band or in neighbours."""
        ratio, tops = Fraction(100, self.percent) ** 2, [1]
        while tops[-1] < 2**40:
            tops.append(max(tops[-1] + 1, int(tops[-1] * ratio)))
        return np.array(tops)

    def _parts(self, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of parts for sets of at most ``top`` elements, and how many of them are spare."""
        differing = 2 * top * (100 - self.percent) // (100 + self.percent)
        needed = differing // 2 + 1
        spare = np.where(needed > 2, np.ceil(needed * SPARE_PARTS).astype(np.int64) + 1, 0)
        return np.where(differing > 0, needed + spare, 0), spare

    def signatures(self, elements: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signature keys and the set each belongs to.

        ``elements`` are 64-bit keys without repeats within a set, ``owner`` the index of each
        element's set in ascending order, ``sizes`` the number of elements of every set.
        """
        band = np.searchsorted(self.bands, sizes)
        reach = sizes * 100 // self.percent > self.bands[band]
        keys, owners = [], []
        for shift, chosen in ((0, sizes > 0), (1, reach & (sizes > 0))):
            key, of = self._in_band(elements, owner, band + shift, chosen)
            keys.append(key)
            owners.append(of)
        return np.concatenate(keys), np.concatenate(owners)

    def _in_band(self, elements, owner, band, chosen) -> tuple[np.ndarray, np.ndarray]:
        parts, spare = self._parts(self.bands[band])
        parts = np.where(chosen, parts, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        held = parts[owner] > 0
        element, of = elements[held], owner[held]
        part = first[of] + ((element >> np.uint64(20)) % parts[of].astype(np.uint64)).astype(np.int64)
        cell = part * CELLS + (element % np.uint64(CELLS)).astype(np.int64)
        sums = np.zeros(first[-1] * CELLS, np.uint64)
        np.add.at(sums, cell, mix(element))
        counts = np.bincount(cell, minlength=len(sums)).reshape(-1, CELLS)
        sums = sums.reshape(-1, CELLS)
        rest, left = sums.sum(1, dtype=np.uint64)[:, None] - sums, counts.sum(1)[:, None] - counts
        weak = left < LEAST_ELEMENTS
        set_of = np.repeat(np.arange(len(parts)), parts)
        weak_parts = np.bincount(set_of, weights=weak.any(1), minlength=len(parts))
        # A similar pair agrees in more parts than are spare, so if no more than those are weak,
        # one of the agreeing parts is strong, in both sets alike.
        keep = ~weak | (weak_parts > spare)[set_of][:, None]
        place = np.arange(len(set_of)) - first[set_of]
        name = (band[set_of].astype(np.uint64) << np.uint64(48)) | (place.astype(np.uint64) << np.uint64(2))
        key = mix(rest + mix(name[:, None] + np.arange(1, CELLS + 1, dtype=np.uint64)))
        return key[keep], np.broadcast_to(set_of[:, None], key.shape)[keep]
