"""Leading eigenpairs of a symmetric matrix that is known only by its products with vectors.

Jacobi-Davidson on a block of vectors: the subspace gives approximate eigenpairs by
Rayleigh-Ritz, and each one that is not yet exact asks for a correction, the solution of
its projected correction equation. MINRES solves these equations for the whole block at
once, so a step costs one product whatever the number of pairs. Pairs are locked in the
order of their eigenvalues, once their residual is as small as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EPSILON = float(np.finfo(float).eps)


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that are orthogonal to all bases, as an orthonormal basis."""
    scale = np.linalg.norm(new, axis=0)
    new = new[:, scale > 0] / scale[scale > 0]
    for _ in range(2):  # the second pass removes what rounding left of the bases
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        directions, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = directions[:, sizes > 1e-10]
    return new


def _corrections(product: Callable, near: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int, drop: float) -> np.ndarray:
    """MINRES for ``(I - QQ')(A - value)(I - QQ') t = -residual``, one equation per column, with ``Q = near``."""

    def project(x: np.ndarray) -> np.ndarray:
        return x - near @ (near.T @ x)

    v = project(-residuals)
    beta = eta = np.linalg.norm(v, axis=0)
    goal = drop * beta
    v = v / np.where(beta > 0, beta, 1)
    v_old = w = w_old = x = np.zeros_like(v)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        p = project(product(v) - v * values)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        size = np.hypot(delta, beta_new)
        size = np.where(size > 0, size, 1)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / size, w
        c_old, c, s_old, s = c, delta / size, s, beta_new / size
        x = x + c * eta * w
        eta = -s * eta
        v, v_old, beta = p / np.where(beta_new > 0, beta_new, 1), v, beta_new
        if (np.abs(eta) <= goal).all():
            break
    return x


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = 4, most_blocks: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product(x)`` multiplies the matrix by the columns of ``x``. A pair counts as exact when its residual reaches
    rounding, ``32 * EPSILON`` times the largest eigenvalue, or no longer shrinks near it. The subspace holds
    ``most_blocks * count`` vectors at most before it is cut back to the best ones.
    """
    count = min(count, size)
    start = np.random.default_rng(11).standard_normal((size, min(size, count + 2)))
    locked, values = np.zeros((size, 0)), []
    basis = _orthonormal(start)
    images = product(basis)
    best = np.inf
    while True:
        inner = basis.T @ images
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-theta)
        theta, turn = theta[order], turn[:, order]
        want = count - len(values)
        ritz, image = basis @ turn, images @ turn
        residuals = image[:, :want] - ritz[:, :want] * theta[:want]
        residuals -= locked @ (locked.T @ residuals)
        norms = np.linalg.norm(residuals, axis=0)
        scale = max([abs(theta[0]), *np.abs(values)])
        full = basis.shape[1] + locked.shape[1] >= size
        exact = norms <= 32 * EPSILON * scale
        if full or norms[0] <= 1e4 * EPSILON * scale and norms[0] > best / 2:
            exact[0] = True  # rounding in the products leaves no more to gain
        best = min(best, norms[0])
        done = want if full else int(np.argmin(np.append(exact, False)))
        if done:
            locked = np.hstack([locked, ritz[:, :done]])
            values += theta[:done].tolist()
            best = np.inf
            if len(values) == count:
                order = np.argsort(-np.array(values), kind="stable")
                return np.array(values)[order], locked[:, order]
            basis, images, theta, residuals = ritz[:, done:], image[:, done:], theta[done:], residuals[:, done:]
        elif basis.shape[1] >= most_blocks * count:
            basis, images = ritz[:, : 2 * count], image[:, : 2 * count]
        else:
            basis, images = ritz, image
        want = residuals.shape[1]
        near = np.hstack([locked, basis[:, :want]])
        new = _corrections(product, near, theta[:want], residuals, inner_steps, 1e-3)
        new = _orthonormal(new, locked, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
