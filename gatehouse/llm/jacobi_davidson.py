"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

Each matrix product costs one pass over the data regardless of the number of vectors, so every step operates on a block.
"""

from collections.abc import Callable

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Extra vectors beyond those requested. They widen the spectral gap, so the last requested eigenpairs converge faster.
GUARD_VECTORS = 8
BLOCKS_IN_BASIS = 6
MAX_ITERATIONS = 100
MAX_INNER_STEPS = 40

_EPSILON = np.finfo(np.float64).eps


def residual_tolerance(size: int) -> float:
    """Return the residual, relative to the matrix norm, attributable to rounding error in a product of this size."""
    return 16 * _EPSILON * np.sqrt(size)


def largest_eigenpairs(
    matmul: MatrixProduct, size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``k`` largest eigenpairs of a positive semi-definite matrix.

    Returns the eigenvalues in descending order and the unit eigenvectors as columns.

    Each iteration extracts Ritz pairs from the search space, locks the leading pairs that have converged to double
    precision, and expands the space with a correction for each unconverged pair. Raises ``ArithmeticError`` if the
    solver does not converge.
    """
    k = min(k, size)
    block_size = min(k + GUARD_VECTORS, size)
    eigenvalues = np.empty(0)
    locked = basis = products = np.empty((size, 0))
    corrections = np.random.default_rng(0).standard_normal((size, block_size))
    for iteration in range(1, MAX_ITERATIONS + 1):
        new_vectors = _orthonormalise(corrections, np.hstack([locked, basis]))
        ritz_values, basis, products = _rayleigh_ritz(
            np.hstack([basis, new_vectors]), np.hstack([products, matmul(new_vectors)])
        )
        residuals = _project_out(locked, products - basis * ritz_values)
        matrix_norm = np.abs(np.append(eigenvalues, ritz_values)).max()
        unconverged = (
            np.linalg.norm(residuals, axis=0) > residual_tolerance(size) * matrix_norm
        )

        num_converged = min(
            np.argmax(np.append(unconverged, True)), k - len(eigenvalues)
        )
        eigenvalues = np.append(eigenvalues, ritz_values[:num_converged])
        locked = np.hstack([locked, basis[:, :num_converged]])
        if len(eigenvalues) == k:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked[:, order]

        active = slice(num_converged, num_converged + block_size)
        to_correct = num_converged + np.flatnonzero(unconverged[active])
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            matmul,
            deflation_basis,
            ritz_values[to_correct],
            residuals[:, to_correct],
            iteration,
        )
        restart = slice(
            num_converged, num_converged + (BLOCKS_IN_BASIS - 1) * block_size
        )
        basis = basis[:, restart]
        products = products[:, restart]
    raise ArithmeticError(
        f"Only {len(eigenvalues)} of {k} eigenpairs converged in {MAX_ITERATIONS} iterations."
    )


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalise(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against ``basis``. Householder QR replaces dependent vectors with new directions."""
    return np.linalg.qr(np.hstack([basis, vectors]))[0][:, basis.shape[1] :]


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values in descending order, its Ritz vectors and their matrix products."""
    # Re-orthonormalise, because each rotation loses some orthogonality, which would limit the attainable residual.
    inverse_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = inverse_cholesky.T @ (basis.T @ products) @ inverse_cholesky
    eigenvalues, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    rotation = inverse_cholesky @ eigenvectors[:, ::-1]
    return eigenvalues[::-1], basis @ rotation, products @ rotation


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    iteration: int,
) -> np.ndarray:
    """Solve ``(I - QQ')(A - shift I)(I - QQ') t = -r`` for each residual, where Q is ``deflation_basis``.

    Early shifts are poor eigenvalue estimates, so the tolerance starts loose and tightens with each iteration.
    """

    def projected_matmul(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - vectors * shifts)

    return minres(
        projected_matmul,
        -_project_out(deflation_basis, residuals),
        0.25**iteration,
        min(2**iteration, MAX_INNER_STEPS),
    )


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, tolerance: float, max_steps: int
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite, system for each column of ``rhs``, using one matrix product per step.

    Implements MINRES (Paige and Saunders): Lanczos tridiagonalisation, with QR factorisation by Givens rotations.
    Stops once every relative residual is at most ``tolerance``, or after ``max_steps`` steps.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    zeros = np.zeros_like(rhs_norm)
    ones = np.ones_like(rhs_norm)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    vector = _safe_divide(rhs, rhs_norm)
    beta = zeros
    residual = rhs_norm
    cosine = ones
    sine = zeros
    prev_cosine = ones
    prev_sine = zeros
    for _ in range(max_steps):
        next_vector = matmul(vector) - beta * prev_vector
        alpha = (vector * next_vector).sum(axis=0)
        next_vector -= alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        diagonal = cosine * alpha - sine * prev_cosine * beta
        superdiag1 = sine * alpha + cosine * prev_cosine * beta
        superdiag2 = prev_sine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        prev_direction, direction = direction, _safe_divide(
            vector - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        if (np.abs(residual) <= tolerance * rhs_norm).all():
            break
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 for a zero divisor, which occurs once a system is solved exactly."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
