"""A small derivative-free minimiser for many low-dimensional likelihoods."""

from __future__ import annotations

from collections.abc import Callable, Generator

import numpy as np


def nelder_mead(starts: np.ndarray, step: float = 0.1, max_evals: int = 600, xtol: float = 1e-7, ftol: float = 1e-10) -> Generator:
    """Search a minimum from each row of ``starts`` with the Nelder-Mead simplex method.

    Standard reflection, expansion, contraction and shrink coefficients. The
    rows are independent searches that advance side by side: the generator
    yields ``(rows, points)``, the searches and the points whose values it
    has to be sent, and returns the best points and their values.
    """
    count, dim = starts.shape
    points = starts[:, None] + np.vstack([np.zeros(dim), step * np.eye(dim)])
    rows = np.arange(count)

    def ask(at, places):
        """Values of ``places``, an array with one or more points for each search of ``at``."""
        asked = yield np.repeat(rows[at], places.shape[1]), places.reshape(places.shape[0] * places.shape[1], dim)
        return asked.reshape(places.shape[:2])

    values = yield from ask(slice(None), points)
    evals = np.full(count, dim + 1)
    found, lowest = np.empty((count, dim)), np.empty(count)
    while len(rows):
        order = np.argsort(values, axis=1, kind="stable")
        values, points = np.take_along_axis(values, order, 1), np.take_along_axis(points, order[:, :, None], 1)
        with np.errstate(invalid="ignore"):
            near = (np.abs(values[:, 1:] - values[:, :1]) <= ftol).all(axis=1)
        over = (evals >= max_evals) | (near & (np.abs(points[:, 1:] - points[:, :1]) <= xtol).all(axis=(1, 2)))
        if over.any():
            found[rows[over]], lowest[rows[over]] = points[over, 0], values[over, 0]
            rows, values, points, evals = rows[~over], values[~over], points[~over], evals[~over]
            if not len(rows):
                break
        centroid = points[:, :-1].mean(axis=1)
        along = centroid - points[:, -1]
        x = centroid + along
        fx = (yield from ask(slice(None), x[:, None]))[:, 0]
        better, good = fx < values[:, 0], fx < values[:, -2]
        evals += 1 + (better | ~good)
        # Expand beyond the best reflections, contract the poor ones.
        rate = np.where(better, 2.0, np.where(fx < values[:, -1], 0.5, -0.5))
        again = np.flatnonzero(better | ~good)
        shrink = again[:0]
        if len(again):
            other = centroid[again] + rate[again, None] * along[again]
            fo = (yield from ask(again, other[:, None]))[:, 0]
            taken = fo < np.where(better[again], fx[again], np.minimum(fx[again], values[again, -1]))
            x[again[taken]], fx[again[taken]] = other[taken], fo[taken]
            shrink = again[~taken & ~better[again]]
        kept = np.setdiff1d(np.arange(len(rows)), shrink, assume_unique=True)
        points[kept, -1], values[kept, -1] = x[kept], fx[kept]
        if len(shrink):
            points[shrink, 1:] = points[shrink, :1] + 0.5 * (points[shrink, 1:] - points[shrink, :1])
            values[shrink, 1:] = yield from ask(shrink, points[shrink, 1:])
            evals[shrink] += dim
    return found, lowest


def minimise_together(f: Callable, starts: list[np.ndarray], **settings) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run :func:`nelder_mead` on each array of ``starts``, whose searches may differ in dimension.

    ``f`` gets a list of ``(array number, rows, points)`` and returns the
    values of all points in one array. A search takes the same steps as alone.
    """
    searches = [nelder_mead(x0, **settings) for x0 in starts]
    found, asked = [None] * len(starts), {i: next(search) for i, search in enumerate(searches)}
    while asked:
        values = np.split(f([(i, *wanted) for i, wanted in asked.items()]), np.cumsum([len(rows) for rows, _ in asked.values()]))
        for i, part in zip(list(asked), values):
            try:
                asked[i] = searches[i].send(part)
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    return found
