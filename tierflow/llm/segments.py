"""Find high-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An index range [start, stop) of a sequence and its total score."""

    start: int
    stop: int
    score: float


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_cost: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, ISMB 1999).

    The sequence has positive `scores` at `positions`, which must be ascending, and `-gap_cost` everywhere else.
    """
    # Entries are (start, stop, prefix sum at start, prefix sum at stop, index of nearest entry with a lower start sum).
    stack: list[tuple[int, int, float, float, int]] = []
    prefix_sum, next_position = 0.0, 0
    for position, score in zip(positions, scores):
        start, start_sum = position, prefix_sum - gap_cost * (position - next_position)
        prefix_sum = start_sum + score
        next_position = position + 1
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= prefix_sum:
                break
            merge_index = prev_index
            start, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, next_position, start_sum, prefix_sum, prev_index))
    return [
        Segment(start, stop, stop_sum - start_sum)
        for start, stop, start_sum, stop_sum, _ in stack
    ]


def tail_decay_rate(
    scores: np.ndarray, probabilities: np.ndarray, gap_cost: float
) -> float:
    """Compute the tail decay rate of segment scores in random sequences (Karlin and Altschul, PNAS 1990).

    Each score occurs with its given probability, and `-gap_cost` otherwise; the mean must be negative. The rate r
    solves E[exp(r * score)] = 1. The maximum segment score over n positions then follows an extreme value distribution:
    at most n * exp(-r * x) segments are expected to score x or higher.
    """
    low, high = 0.0, 50 / scores.max(initial=1)
    for _ in range(60):
        rate = (low + high) / 2
        expectation = probabilities @ np.exp(rate * scores) + (
            1 - probabilities.sum()
        ) * math.exp(-rate * gap_cost)
        low, high = (rate, high) if expectation < 1 else (low, rate)
    return low


def joint_surprisal(normalised_scores: Sequence[float]) -> float:
    """Return the negative log probability of a set of segments, given the negative log E-value of each.

    Random segments form a Poisson process, so the sum of the top r scores has a known distribution (Karlin and
    Altschul, PNAS 1993). Its tail is bounded by Chernoff's inequality, and the most significant r is used.
    """
    max_surprisal, total = 0.0, 0.0
    for count, score in enumerate(sorted(normalised_scores, reverse=True), 1):
        total += score
        if count == 1:
            max_surprisal = (
                score if score > 30 else -math.log(-math.expm1(-math.exp(-score)))
            )
        elif (adjusted_total := total + math.lgamma(count + 1)) > count:
            tilt = 1 - count / adjusted_total
            log_moment = (
                math.lgamma(count * (1 - tilt) + 1)
                - math.lgamma(count + 1)
                - count * math.log(1 - tilt)
            )
            max_surprisal = max(max_surprisal, tilt * total - log_moment)
    return max_surprisal
