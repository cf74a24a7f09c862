"""Boolean trigram queries derived from regular expressions, and the index that answers them."""

from __future__ import annotations

from functools import reduce
from re import _constants as sre
from re import _parser

import numpy as np

#: A query is a trigram, ("and", queries), ("or", queries) or None, which every text may satisfy.
Query = bytes | tuple | None
#: Literal alternatives followed side by side; beyond it their trigrams are settled and matching starts anew.
ALTERNATIVES = 32


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def _any_of(strings: set[bytes]) -> Query:
    """Some of the strings occurs."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _read(nodes) -> tuple[set[bytes] | None, Query]:
    """The strings that ``nodes`` match if these are few, else None and what any match must hold."""
    whole, now, needs = True, {b""}, []

    def settle() -> None:
        nonlocal whole, now
        needs.append(_any_of(now))
        whole, now = False, {b""}

    for op, arg in nodes:
        exact, query, again = None, None, False
        if op is sre.LITERAL:
            exact = {chr(arg).lower().encode()}
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            exact = {chr(c).lower().encode() for _, c in arg}
        elif op is sre.SUBPATTERN:
            exact, query = _read(arg[-1])
        elif op is sre.BRANCH:
            read = [_read(branch) for branch in arg[1]]
            exact = set().union(*(e for e, _ in read)) if all(e is not None for e, _ in read) else None
            query = _join("or", [_any_of(e) if e is not None else q for e, q in read])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and (arg[0] or arg[1] == 1):
            exact, query = _read(arg[2])
            again = arg[1] != 1
            if not arg[0]:
                exact, query = exact and exact | {b""}, None
        elif op is sre.AT:
            continue
        if exact is not None and len(exact) * len(now) <= ALTERNATIVES:
            now = {a + b for a in now for b in exact}
            if again:
                settle()
        else:
            settle()
            needs.append(query)
    if whole:
        return now, None
    settle()
    return None, _join("and", needs)


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """What every text that ``pattern`` matches must hold, in ASCII lower case; None if nothing is certain."""
    exact, query = _read(_parser.parse(pattern, flags))
    return _any_of(exact) if exact is not None else query


def trigrams_in(query: Query) -> set[bytes]:
    """All trigrams of a query."""
    if isinstance(query, tuple):
        return set().union(*map(trigrams_in, query[1]))
    return {query} if query else set()


class TrigramIndex:
    """For each wanted trigram the numbers of the texts that hold it; texts in ASCII lower case."""

    def __init__(self, texts: list[bytes], wanted: set[bytes]):
        self.all = np.arange(len(texts))
        self.postings = {t: np.flatnonzero(np.fromiter((t in x for x in texts), bool, len(texts))) for t in wanted}

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that satisfy the query."""
        if query is None:
            return self.all
        if isinstance(query, bytes):
            return self.postings[query]
        merge = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(merge, map(self.candidates, query[1]))
