"""Which three-character strings must a text contain to match a regular expression?"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser

#: A query is a tuple of alternatives sets: of every set, one trigram must occur.  ``()`` demands nothing.
Query = tuple[frozenset[str], ...]

#: Strings that a part of a pattern may stand for are listed up to this number.
MOST_STRINGS = 64


def _letters(node) -> set[str] | None:
    """Characters that a one-character node matches, in lower case; None if there are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN:
        found = set()
        for k, v in value:
            if k is not op.LITERAL:
                return None
            found.add(chr(v).lower())
        return found
    return None


def _all_strings(nodes) -> set[str] | None:
    """All strings that ``nodes`` match, if they are few."""
    found = {""}
    for node in nodes:
        kind, value = node
        if kind is op.SUBPATTERN:
            part = _all_strings(value[3])
        elif kind is op.BRANCH:
            parts = [_all_strings(b) for b in value[1]]
            part = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 3:
            once = _all_strings(value[2])
            part = None if once is None else set()
            for n in range(value[0], value[1] + 1) if once is not None else ():
                grown = {""}
                for _ in range(n):
                    grown = {a + b for a in grown for b in once}
                part |= grown
        else:
            part = _letters(node)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigrams_of(pattern: str) -> Query:
    """Trigrams (lower case) without which ``pattern`` can't match, in whatever case.

    Adjacent parts with few possible strings are joined.  Each such stretch whose
    strings all have three characters or more demands one of their trigrams per position.
    An empty query means that every text must be searched.
    """
    query: set[frozenset[str]] = set()
    stretch: set[str] = {""}

    def close() -> None:
        nonlocal stretch
        shortest = min(map(len, stretch))
        for i in range(shortest - 2):
            query.add(frozenset(s[i:i + 3] for s in stretch))
            query.add(frozenset(s[len(s) - i - 3:len(s) - i] for s in stretch))
        stretch = {""}

    def walk(nodes) -> None:
        nonlocal stretch
        for node in nodes:
            kind, value = node
            strings = _all_strings([node])
            if strings is not None:
                if len(stretch) * len(strings) > MOST_STRINGS:
                    close()
                stretch = {a + b for a in stretch for b in strings}
            elif kind is op.SUBPATTERN:
                walk(value[3])
            elif kind is op.MAX_REPEAT and value[0] >= 1:
                close()
                walk(value[2])
                close()
            else:
                close()

    walk(parser.parse(pattern))
    close()
    return tuple(sorted(query, key=sorted))
