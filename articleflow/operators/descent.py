"""L-BFGS optimizer for model weights (Nocedal and Wright 2006, algorithms 3.5, 3.6 and 7.4).

This module only handles weights and gradients; each loss evaluation is a Spark job. The settings match MLlib's
multilayer perceptron, whose trainer does not expose the weights between iterations.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
# Relative to the loss. Training stops when the gradient norm or the recent loss improvement falls below this.
TOLERANCE = 1e-6
GRADIENT_TOLERANCE = 1e-8
LOSS_HISTORY_SIZE = 20
MAX_LINE_SEARCH_TRIALS = 10
DECREASE, CURVATURE = 1e-4, 0.9

# Returns the loss and its gradient at the given weights.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    weights: np.ndarray
    gradient: np.ndarray


def minimize_lbfgs(loss_fn: LossFunction, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the weights after each iteration until the loss stops improving."""
    loss, gradient = loss_fn(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque(maxlen=LOSS_HISTORY_SIZE)
    min_improvement = TOLERANCE * loss
    while np.linalg.norm(gradient) > max(TOLERANCE * loss, GRADIENT_TOLERANCE):
        if len(recent_losses) > 1 and max(recent_losses) - loss <= min_improvement:
            return
        direction = _search_direction(gradient, history)
        step = 1.0 if recent_losses else 1 / np.linalg.norm(direction)
        trial = _line_search(
            loss_fn,
            _LineSearchTrial(0.0, loss, gradient @ direction, weights, gradient),
            direction,
            step,
        )
        if trial:
            history.append((trial.weights - weights, trial.gradient - gradient))
            loss = trial.loss
            weights = trial.weights
            gradient = trial.gradient
            recent_losses.append(loss)
            yield weights
        elif history:
            history.clear()
        else:
            return


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent weight and gradient deltas using the two-loop recursion."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    loss_fn: LossFunction, start: _LineSearchTrial, direction: np.ndarray, step: float
) -> _LineSearchTrial | None:
    """Return a trial step that satisfies the strong Wolfe conditions, or ``None`` if the search fails."""
    low = start
    high = None
    trials_left = MAX_LINE_SEARCH_TRIALS
    while trials_left and start.slope < 0:
        weights = start.weights + step * direction
        was_unbracketed = high is None
        loss, gradient = loss_fn(weights)
        trial = _LineSearchTrial(step, loss, gradient @ direction, weights, gradient)
        if not np.isfinite(loss):
            step, trials_left = step / 2, trials_left - 1
            continue
        if loss > start.loss + DECREASE * step * start.slope or loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= -CURVATURE * start.slope:
            return trial
        else:
            overshot_minimum = (
                trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0
            )
            low, high = trial, low if overshot_minimum else high
        step = _cubic_interpolate(low, high) if high else 1.5 * step
        trials_left = (
            MAX_LINE_SEARCH_TRIALS if was_unbracketed and high else trials_left - 1
        )
    return None


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the step that minimizes the cubic through two trials, clamped to the middle 80% of their interval."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction, 0.1, 0.9)
