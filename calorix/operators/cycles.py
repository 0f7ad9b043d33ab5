"""The cycle length that fits each sensor's day best, out of all whole numbers of seconds.

A cycle of P seconds is judged by the least-squares fit of a level and one sinusoid. The fits of all
candidates follow from sums of the series times sinusoids, which a few fast Fourier transforms give at
once; a day has up to 86,400 points and 43,200 candidates, too many to fit one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorix.operators.history import day_series_points
from calorix.operators.scores import SERIES_KEY, by_series

#: Terms that carry a transform from the nearest grid frequency to the wanted one, to 14 digits.
TERMS = 11
#: Shares of explained variation this close are equal.
EQUAL_SHARE = 1e-9
CYCLES = "id long, day date, n long, cycle_seconds int, explained double"


def wave_sums(seconds: np.ndarray, weights: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Sums of ``weights * exp(2 pi i f t)`` over all points, for every frequency ``f`` from 0 to 1."""
    if (seconds % 1).any():
        return np.array([np.sum(weights * np.exp(2j * np.pi * f * seconds)) for f in frequencies])
    t = seconds.astype(int)
    length = int(t.max()) + 1
    size = 1 << (8 * length - 1).bit_length()
    on_grid = np.bincount(t, weights, length)
    centre = (length - 1) / 2
    place = (np.arange(length) - centre) / length
    # Whole seconds cannot tell f from 1 - f but for the sign of the sine.
    mirrored = frequencies > 0.5
    wanted = np.where(mirrored, 1 - frequencies, frequencies)
    nearest = np.rint(wanted * size).astype(int)
    off = wanted - nearest / size
    total, factor = np.zeros(len(wanted), complex), np.ones(len(wanted), complex)
    for term in range(TERMS):
        total += factor * np.conj(np.fft.rfft(on_grid, size)[nearest])
        on_grid = on_grid * place
        factor = factor * (2j * np.pi * length * off / (term + 1))
    total *= np.exp(2j * np.pi * off * centre)
    return np.where(mirrored, np.conj(total), total)


def cycle_shares(seconds: np.ndarray, values: np.ndarray, cycles: np.ndarray) -> np.ndarray:
    """Share of the variation of ``values`` that a level and a sinusoid of each cycle length explain."""
    n = len(values)
    low, high = values.min() / 2, values.max() / 2
    y = (values / 2 - low) / (high - low)
    y = y - y.mean()
    seconds = seconds - seconds.min()
    one, two = (wave_sums(seconds, np.ones(n), k / cycles) for k in (1, 2))
    along = wave_sums(seconds, y, 1 / cycles)
    cos, sin = one.real, one.imag
    # Normal equations of the sinusoid once the level is taken out; a cycle that the points cannot show has rank one.
    mixed = two.imag / 2 - cos * sin / n
    square = np.stack([(n + two.real) / 2 - cos * cos / n, mixed, mixed, (n - two.real) / 2 - sin * sin / n], axis=1).reshape(-1, 2, 2)
    values, vectors = np.linalg.eigh(square)
    sides = np.einsum("pij,pi->pj", vectors, np.stack([along.real, along.imag], axis=1))
    parts = np.where(values > 1e-9 * n, sides * sides / np.where(values > 1e-9 * n, values, 1), 0.0)
    return np.clip(parts.sum(axis=1) / (y @ y), 0.0, 1.0)


def best_cycle(seconds: np.ndarray, values: np.ndarray) -> tuple[int | None, float | None]:
    """The cycle length from 2 seconds to half the series that explains most (the shortest of equal ones)."""
    longest = int((seconds.max() - seconds.min()) // 2)
    if longest < 2 or values.min() == values.max():
        return None, None
    cycles = np.arange(2, longest + 1)
    shares = cycle_shares(seconds, values, cycles)
    best = int(np.argmax(shares >= shares.max() - EQUAL_SHARE))
    return int(cycles[best]), float(shares[best])


def sensor_cycles(means: DataFrame) -> DataFrame:
    """Best cycle length of every sensor-day series, and the share of its variation that it explains.

    Null and non-finite means are left out and identical rows count once. Both results are null for a
    series that is constant or spans less than four seconds.
    """
    points = day_series_points(means).where(F.abs("x") < float("inf")).select(
        *SERIES_KEY, (F.pmod(F.unix_micros("start_ts"), F.lit(86_400_000_000)) / 1e6).alias("t"), "x"
    )

    def run(series: pd.DataFrame) -> pd.DataFrame:
        cycle, explained = best_cycle(series["t"].to_numpy(), series["x"].to_numpy())
        first = series.iloc[0]
        return pd.DataFrame({"id": [first["id"]], "day": [first["day"]], "n": [len(series)], "cycle_seconds": pd.array([cycle], "Int32"),
                             "explained": [explained]})

    return by_series(points).groupBy(*SERIES_KEY).applyInPandas(run, CYCLES)
