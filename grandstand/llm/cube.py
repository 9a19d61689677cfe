"""Balanced sampling of a bounded group of units with the cube method (Deville and Tillé, 2004).

The inclusion probabilities follow a random walk that preserves their expected values. The walk
moves only in directions that preserve both the total word count and the document count, and each
step drives at least one more probability to 0 or 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from random import Random

PROBABILITY_TOLERANCE = 1e-9
# Units above this share of their group's words would distort the total if left to the landing phase.
OVERSIZED_UNIT_SHARE = 0.002


@dataclass(slots=True)
class SamplingUnit:
    size: int
    chance: float

    @property
    def is_open(self) -> bool:
        return 0 < self.chance < 1


def run_flight_phase(units: Sequence[SamplingUnit], rng: Random) -> list[SamplingUnit]:
    """Resolve inclusion probabilities to 0 or 1 and return the undecided units (at most two).

    `units` must be sorted by descending size. Word and document totals are preserved, with one
    exception: one-for-one document swaps cannot offset an oversized unit, so once the walk reaches
    units under half its size, it is balanced on word count only.
    """
    oversize_threshold = OVERSIZED_UNIT_SHARE * sum(unit.size for unit in units)
    undecided: list[SamplingUnit] = []
    for unit in units:
        if unit.is_open:
            undecided.append(unit)
        while len(undecided) > 1:
            if undecided[0].size > max(oversize_threshold, 2 * undecided[-1].size):
                _take_random_step(
                    undecided[:2], _size_preserving_direction(*undecided[:2]), rng
                )
            elif len(undecided) == 3:
                _take_random_step(
                    undecided, _count_and_size_preserving_direction(*undecided), rng
                )
            else:
                break
            undecided = [other for other in undecided if other.is_open]
    return undecided


def run_landing_phase(units: Sequence[SamplingUnit], rng: Random) -> None:
    """Resolve units left undecided by the flight phase, relaxing the document count first.

    The last probability is rounded. To offset the resulting word count error, units that fit
    within that error have their selection flipped, largest first.
    """
    undecided = [unit for unit in units if unit.is_open]
    if len(undecided) == 2:
        _take_random_step(undecided, _size_preserving_direction(*undecided), rng)
    residual = sum((unit.chance - round(unit.chance)) * unit.size for unit in undecided)
    for unit in units:
        unit.chance = float(round(unit.chance))
        size_delta = -unit.size if unit.chance else unit.size
        if 0 < size_delta <= residual or residual <= size_delta < 0:
            unit.chance, residual = 1 - unit.chance, residual - size_delta


def _count_and_size_preserving_direction(
    a: SamplingUnit, b: SamplingUnit, c: SamplingUnit
) -> tuple[int, ...]:
    """Return a direction orthogonal to both the sizes and (1, 1, 1), using their cross product."""
    direction = (b.size - c.size, c.size - a.size, a.size - b.size)
    return direction if any(direction) else (1, -1, 0)


def _size_preserving_direction(a: SamplingUnit, b: SamplingUnit) -> tuple[int, ...]:
    return (b.size, -a.size) if a.size or b.size else (1, -1)


def _take_random_step(
    units: Sequence[SamplingUnit], direction: Sequence[int], rng: Random
) -> None:
    """Take a zero-mean random step along `direction` to the boundary of the unit cube."""
    active_units = [(unit, slope) for unit, slope in zip(units, direction) if slope]
    max_forward = min(
        ((slope > 0) - unit.chance) / slope for unit, slope in active_units
    )
    max_backward = min(
        (unit.chance - (slope < 0)) / slope for unit, slope in active_units
    )
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, slope in active_units:
        prob = unit.chance + step * slope
        unit.chance = (
            prob
            if PROBABILITY_TOLERANCE < prob < 1 - PROBABILITY_TOLERANCE
            else float(round(prob))
        )
