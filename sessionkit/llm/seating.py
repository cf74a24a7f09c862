"""Chinese-restaurant seating of counted customers, for Pitman-Yor models."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Up to this many customers of a dish, the weights of all table counts are looked up.
LISTED = 40
#: Points on half a contour, and dishes handled at a time.
NODES, DISHES = 48, 4096


@lru_cache
def log_ways(discount: float) -> np.ndarray:
    """log_ways[c, t]: weight of all ways to seat c customers at t tables (generalised Stirling numbers)."""
    ways = np.full((LISTED + 1, LISTED + 1), -np.inf)
    ways[0, 0] = 0.0
    for c in range(LISTED):
        stay = np.log(np.maximum(c - discount * np.arange(LISTED + 1), 1e-300)) + ways[c]
        stay[c + 1:] = -np.inf
        ways[c + 1] = stay
        ways[c + 1, 1:] = np.logaddexp(stay[1:], ways[c, :-1])
    return ways


def _log_factorial(n: np.ndarray) -> np.ndarray:
    x = n + 9.0
    return ((x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
            - np.log(np.prod([n + k for k in range(1, 9)], axis=0)))


class _Weights:
    """Log weights, up to a constant per dish, of table counts for any number of customers.

    c customers sit at t tables in c! / (d^t t!) * [z^c] (1 - (1 - z)^d)^t ways,
    d being the discount.  The coefficient is a contour integral; on a path near
    the saddle point a few dozen points give it almost to machine precision.
    """

    def __init__(self, customers: np.ndarray, opening: np.ndarray, discount: float):
        c, w, d = customers.astype(float), np.maximum(opening, 1e-300), discount
        low, high = np.full(len(c), -745.0), np.full(len(c), -1e-12)
        for _ in range(45):  # log of the saddle point's distance from 1
            half = (low + high) / 2
            beyond = np.log(w) + (d - 1) * half + np.log(-np.expm1(half)) < np.log(c)
            low, high = np.where(beyond, low, half), np.where(beyond, half, high)
        y = np.clip(np.exp(low), 4 / c, 1 - 0.5 / c)
        z, f = 1 - y, 1 - y**d
        slope, bend = d * y**(d - 1) / f, d * (1 - d) * y**(d - 2) / f
        self.rate = np.log(w / d)
        #: About the likeliest table count, and the spread around it.
        self.middle = m = np.clip(np.floor(w / d * f), 1, c - 1)
        self.spread = np.ceil(np.sqrt(np.maximum(m - c / (1 + z * (1 - d) / y), 0.05 * np.minimum(m, c - m))))
        steps = (np.arange(NODES) + 0.5) / NODES
        # a circle around 0, or a parabola around the cut that begins at 1 when the saddle point is nearer to that
        narrow = m * (z * slope + z**2 * bend - (z * slope)**2)
        turn = np.where(narrow < 100, np.pi, np.sqrt(80 / np.maximum(narrow, 100)))
        circle = z[:, None] * np.exp(1j * turn[:, None] * steps)
        fall = y * np.maximum(c / z - m * slope, 0) + 2 * y**2 * np.maximum(c / z**2 + m * (bend - slope**2), 0)
        side = 1 + 1j * np.sqrt(40 / np.maximum(fall, 1e-9))[:, None] * steps
        near = (z < 0.5)[:, None]
        away = np.where(near, 1 - circle, y[:, None] * side**2)
        self.base = -(c[:, None] + 1) * np.log1p(-away) + np.log(np.where(near, circle, side))
        self.log_f = np.log(1 - away**d)
        self.base -= (self.base + m[:, None] * self.log_f).real.max(axis=1, keepdims=True)

    def __call__(self, tables: np.ndarray, dishes: np.ndarray | slice = slice(None)) -> np.ndarray:
        ways = np.exp(self.base[dishes] + tables[:, None] * self.log_f[dishes]).real.sum(axis=1)
        return tables * self.rate[dishes] - _log_factorial(tables) + np.log(np.maximum(ways, 1e-300))


def _draw_many(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Table counts by rejection; their weights are log-concave, so lines through neighbours lie above them."""
    weigh = _Weights(customers, opening, discount)
    c, m, s = customers.astype(float), weigh.middle, weigh.spread
    sides = []
    for way, edge in ((-1, np.ones(len(c))), (1, c - 1)):  # far enough out for lines that fall on both sides
        side, gap, near = m.copy(), s.copy(), np.arange(len(c))
        while len(near):
            side[near] = np.clip(m[near] + way * gap[near], 1, c[near] - 1)
            rise = way * (weigh(side[near] + 1, near) - weigh(side[near], near))
            near = near[(rise * gap[near] > -0.5) & (side[near] != edge[near])]
            gap[near] = np.ceil(gap[near] * 1.5)
        sides.append(side)
    at = np.stack([sides[0], m, sides[1]])
    value = np.stack([weigh(t) for t in at])
    slope = np.stack([weigh(t + 1) for t in at]) - value
    cross = (value[1:] - slope[1:] * at[1:] - value[:-1] + slope[:-1] * at[:-1]) / np.maximum(slope[:-1] - slope[1:], 1e-12)
    first = np.floor(np.clip(cross[0], at[0], at[1]))
    last = np.stack([first, np.maximum(first, np.floor(np.clip(cross[1], at[1], at[2]))), c])
    begin = np.concatenate([np.ones((1, len(c))), last[:-1] + 1])
    n, fall = last - begin + 1, -np.maximum(np.abs(slope), 1e-12)
    top = np.where(slope > 0, last, begin)  # each line's highest point in its range
    mass = value + slope * (top - at)
    mass = np.where(n > 0, np.exp(mass - mass.max(axis=0)) * np.expm1(n * fall) / np.expm1(fall), 0).cumsum(axis=0)
    tables, left = np.zeros(len(c)), np.arange(len(c))
    while len(left):
        line = (mass[:, left] <= rng.random(len(left)) * mass[-1, left]).sum(axis=0)
        k, q = n[line, left], fall[line, left]
        step = np.minimum(np.floor(np.log1p(rng.random(len(left)) * np.expm1(k * q)) / q), k - 1)
        t = top[line, left] - np.sign(slope[line, left]) * step
        above = value[line, left] + slope[line, left] * (t - at[line, left])
        taken = np.log(rng.random(len(left))) < weigh(t, left) - above
        tables[left[taken]] = t[taken]
        left = left[~taken]
    return tables.astype(np.int64)


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers occupy, drawn given all other dishes.

    ``opening`` is the weight of a new table: (strength + discount * tables of
    the restaurant) * the parent's probability of the dish.  This is the Gibbs
    step for a whole dish, from the same conditional for every count; the work
    per dish does not grow with its customers.
    """
    tables = (customers > 0).astype(np.int64)
    ways, weight = log_ways(discount), np.log(np.maximum(opening, 1e-300))
    order = np.argsort(customers, kind="stable")
    cuts = np.searchsorted(customers[order], np.arange(2, LISTED + 2))
    for c in range(2, LISTED + 1):
        group = order[cuts[c - 2]:cuts[c - 1]]
        for own in np.array_split(group, 1 + len(group) * c // (1 << 20)) if len(group) else ():
            odds = ways[c, 1:c + 1] + weight[own, None] * np.arange(1, c + 1)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[own] = 1 + (odds < rng.random(len(own))[:, None] * odds[:, -1:]).sum(axis=1)
    many = order[cuts[-1]:]
    for own in np.array_split(many, 1 + len(many) // DISHES) if len(many) else ():
        tables[own] = _draw_many(customers[own], opening[own], discount, rng)
    return tables
