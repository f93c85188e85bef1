"""Newton's method for objectives that require a pass over the data to evaluate."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Finite-difference spacing, and the maximum step size along each eigenvector of the Hessian.
SPACING, MAX_STEP = 1e-3, 1.0
# A decrease below this fraction of the objective is within the rounding error of summing many rows.
RESOLUTION = 1e-11

# Takes the points to evaluate for each problem and returns the objective value at each of them.
Objective = Callable[[dict[str, np.ndarray]], Mapping[str, np.ndarray]]


@dataclass
class SearchState:
    """Optimiser state for one problem: the best point so far and the next step to try."""

    point: np.ndarray
    step: np.ndarray
    value: float = np.inf
    converged: bool = False


def minimise(
    objective: Objective,
    initial_points: Mapping[str, np.ndarray],
    tolerance: float,
    max_passes: int,
) -> dict[str, SearchState]:
    """Minimise a batch of smooth problems, calling `objective` once per iteration.

    Each call evaluates all points needed for the finite-difference gradient and Hessian. A problem
    has converged when the expected decrease from its next step is below `tolerance`. Problems whose
    objective is not finite at the initial point are omitted from the result.
    """
    states = {
        name: SearchState(point, np.zeros_like(point))
        for name, point in initial_points.items()
    }
    for _ in range(max_passes):
        trials = {
            name: s.point + s.step for name, s in states.items() if not s.converged
        }
        if not trials:
            break
        results = objective(
            {
                name: trial + _finite_difference_offsets(len(trial))
                for name, trial in trials.items()
            }
        )
        for name, trial in trials.items():
            values, state = results[name], states[name]
            if np.isfinite(values).all() and values[0] <= state.value:
                step, expected_decrease = _newton_step(values, len(trial))
                converged = expected_decrease < max(
                    tolerance, RESOLUTION * abs(values[0])
                )
                states[name] = SearchState(trial, step, values[0], bool(converged))
            elif np.isfinite(state.value):
                state.step /= 3
            else:
                del states[name]
    return states


def _finite_difference_offsets(num_dims: int) -> np.ndarray:
    """Return the stencil: centre, forward and backward along each axis, forward along each axis pair."""
    axes = np.eye(num_dims)
    return SPACING * np.vstack(
        [np.zeros(num_dims), axes, -axes, *map(sum, combinations(axes, 2))]
    )


def _newton_step(values: np.ndarray, num_dims: int) -> tuple[np.ndarray, float]:
    forward, backward, pairwise = np.split(
        values[1:] - values[0], [num_dims, 2 * num_dims]
    )
    gradient = (forward - backward) / (2 * SPACING)
    second_diffs = np.diag(forward + backward)
    for (i, j), value in zip(combinations(range(num_dims), 2), pairwise):
        second_diffs[i, j] = second_diffs[j, i] = value - forward[i] - forward[j]
    eigenvalues, eigenvectors = np.linalg.eigh(second_diffs / SPACING**2)
    # Absolute eigenvalues give a descent direction even if the Hessian is not positive definite.
    step_sizes = eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-12)
    step = -eigenvectors @ np.clip(step_sizes, -MAX_STEP, MAX_STEP)
    return step, float(-gradient @ step / 2)
