"""The multipole series of the screened potential exp(-d) / d, with lengths in screening lengths.

For a source at distance s from a centre and a point at r > s, seen under the angle g,

    exp(-d) / d = sum over n of (2n + 1) * i_n(s) * k_n(r) * P_n(cos g),

where i and k are the modified spherical Bessel functions and P the Legendre polynomials (Greengard
and Huang, 2002). Spherical harmonics split P_n into a part of the source and a part of the point,
so any number of sources add up to one list of moments.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EXPANSION_ORDER = 10
N_MOMENTS = (EXPANSION_ORDER + 1) ** 2
# How far a source may lie from its centre.
MAX_RADIUS = 2.0

_SERIES_TERMS = 12
_MOMENT_DEGREES = np.sqrt(np.arange(N_MOMENTS)).astype(int)


def _double_factorial(number: int) -> int:
    return math.prod(range(1, number + 1, 2))


def _bessel_i(degree: int, radius: np.ndarray | float) -> np.ndarray | float:
    """i_n, by its power series, which reaches double precision up to `MAX_RADIUS`."""
    series = 1.0
    for term in range(_SERIES_TERMS, 0, -1):
        series = 1 + series * radius**2 / (2 * term * (2 * degree + 2 * term + 1))
    return series * radius**degree / _double_factorial(2 * degree + 1)


def _scaled_bessel_k(degree: int, inverse: np.ndarray | Column) -> np.ndarray | Column:
    """k_n(r) * exp(r), which is a polynomial in the `inverse` of r."""
    polynomial = 0.0
    for power in range(degree, -1, -1):
        factor = math.comb(degree, power) * math.perm(degree + power, power) / 2**power
        polynomial = (polynomial + factor) * inverse
    return polynomial


def _spherical_harmonics(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Real harmonics by degree; for two directions, the products within a degree add up to P_n."""
    x, y, z = offsets / np.where(lengths > 0, lengths, 1)
    values = np.empty((N_MOMENTS, len(lengths)))
    sectoral = np.ones(len(lengths), complex)
    for m in range(EXPANSION_ORDER + 1):
        below, zonal = 0.0, math.sqrt(2) if m else 1.0
        for n in range(m, EXPANSION_ORDER + 1):
            values[n * n + n - m] = zonal * sectoral.imag
            values[n * n + n + m] = zonal * sectoral.real
            above = (2 * n + 1) * z * zonal - math.sqrt(n * n - m * m) * below
            below = zonal
            zonal = above / math.sqrt((n + 1) ** 2 - m * m)
        sectoral = sectoral * (x + 1j * y) * math.sqrt((2 * m + 1) / (2 * m + 2))
    return values


def compute_source_moments(offsets: np.ndarray) -> np.ndarray:
    """The moments, each between -1 and 1, of unit charges at `offsets` (3 x n) from the centre."""
    lengths = np.linalg.norm(offsets, axis=0)
    radial = np.array(
        [
            _bessel_i(n, lengths) / _bessel_i(n, MAX_RADIUS)
            for n in range(EXPANSION_ORDER + 1)
        ]
    )
    return radial[_MOMENT_DEGREES] * _spherical_harmonics(offsets, lengths)


def compute_potential_terms(offsets: np.ndarray) -> np.ndarray:
    """What one unit of each moment adds to the potential at `offsets` (3 x n) from the centre."""
    lengths = np.linalg.norm(offsets, axis=0)
    radial = np.exp(-lengths) * np.array(
        [
            (2 * n + 1) * _bessel_i(n, MAX_RADIUS) * _scaled_bessel_k(n, 1 / lengths)
            for n in range(EXPANSION_ORDER + 1)
        ]
    )
    return radial[_MOMENT_DEGREES] * _spherical_harmonics(offsets, lengths)


def truncation_weight(
    charge: np.ndarray | Column, radius: np.ndarray | Column
) -> np.ndarray | Column:
    """An upper bound of |charge| * i_n(radius) for the first degree that the moments leave out."""
    degree = EXPANSION_ORDER + 1
    library = F if isinstance(radius, Column) else np
    growth = radius**degree * library.exp(radius * radius / (4 * degree + 6))
    return library.abs(charge) * growth / float(_double_factorial(2 * degree + 1))


def truncation_error_bound(
    weight: np.ndarray | Column,
    radius: np.ndarray | Column,
    distance: np.ndarray | Column,
) -> np.ndarray | Column:
    """The most by which moments can be off at a `distance`; null or infinite if that is too close.

    `weight` is the sum of the sources' `tail_weight`, and none lies beyond `radius`. Each degree
    that is left out is at most `ratio` times the one before, so they sum as a geometric series.
    """
    degree = EXPANSION_ORDER + 1
    library = F if isinstance(distance, Column) else np
    inverse = F.try_divide(F.lit(1.0), distance) if library is F else 1 / distance
    ratio = radius * (inverse + 1 / (2 * degree + 1))
    first = (
        (2 * degree + 1)
        * weight
        * library.exp(-distance)
        * _scaled_bessel_k(degree, inverse)
    )
    bound = first / (1 - ratio)
    return (
        F.when(ratio < 1, bound) if library is F else np.where(ratio < 1, bound, np.inf)
    )
