"""Eigenvectors of a symmetric matrix: a fast rough solution, refined to full precision.

The first vectors come from a solver in 32-bit numbers. Each refinement step of Ogita and Aishima takes
a few matrix products in a wider type and about doubles the number of right digits. Vectors whose
eigenvalues lie too close together to be told apart that way are turned by a small problem of their
own, in which the common part of their eigenvalues is taken off first.
"""

from __future__ import annotations

import numpy as np

WIDE = np.longdouble
MOST_STEPS = 12
#: A correction so small leaves an error of about its square. Eigenvalues this close, next to the matrix, are equal.
LAST_CORRECTION = 1e-10
LEAST_GAP = 1e-17


def _step(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Corrected vectors, their eigenvalues, which neighbours are too close to part, and the correction's size."""
    lack = np.eye(len(matrix), dtype=WIDE) - vectors.T @ vectors
    image = vectors.T @ (matrix @ vectors)
    values = np.diag(image) / (1 - np.diag(lack))
    norm = lambda x: float(np.sqrt((x * x).sum()))
    apart = 2 * (norm(image - np.diag(values)) + norm(matrix) * norm(lack))
    gap = values[None, :] - values[:, None]
    near = np.abs(gap) <= apart
    correction = np.where(near, lack / 2, (image + values[None, :] * lack) / np.where(near, 1, gap))
    return vectors + vectors @ correction, values, near, norm(correction)


def _groups(values: np.ndarray, near: np.ndarray) -> list[np.ndarray]:
    """Runs of eigenvalues, in order of size, of which each is too close to the next."""
    order = np.argsort(values)
    breaks = np.flatnonzero(~near[order[:-1], order[1:]]) + 1
    return [x for x in np.split(order, breaks) if len(x) > 1]


def _part(matrix: np.ndarray, vectors: np.ndarray, group: np.ndarray) -> bool:
    """Turns the vectors of ``group`` within the space they span, so that each fits its own eigenvalue.

    False if the eigenvalues are equal as far as numbers go; any vectors of that space are right then.
    """
    held = vectors[:, group]
    middle = np.einsum("ij,ij->j", held, matrix @ held).mean()
    inner = held.T @ (matrix @ held - middle * held)
    scale = np.abs(inner).max()
    if scale < LEAST_GAP:
        return False
    turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1]
    vectors[:, group] = held @ turn.astype(WIDE)
    return True


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit vectors as columns, in 64-bit numbers.

    The entry of a vector that is largest in size is positive.
    """
    matrix = np.asarray(matrix, WIDE)
    scale = np.abs(matrix).max(initial=0) or WIDE(1)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(WIDE)
    values = np.diag(matrix)
    for _ in range(MOST_STEPS):
        vectors, values, near, size = _step(matrix, vectors)
        turned = size < 1e-3 and any([_part(matrix, vectors, group) for group in _groups(values, near)])
        if size < LAST_CORRECTION and not turned:
            break
    vectors = vectors / np.sqrt((vectors * vectors).sum(0))
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order] * scale, vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(matrix))]) if len(matrix) else 1
    return values.astype(np.float64), (vectors * signs).astype(np.float64)
