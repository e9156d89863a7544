"""Credentials in text: direct matches, and weak candidates confirmed by their counterparts.

A credential has parts: an access identifier, a secret and an endpoint.  Direct matches always
count.  Strings that could be anything, such as a login name or an opaque token, count only if
the parts that complete them lie within the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from collections.abc import Callable

from pyspark.sql import DataFrame

from .common import map_texts, packed

ASCII_ANY_CASE = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ASCII_ANY_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: (kind, role, pattern).
WEAK = [
    ("login", "identifier", re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", ASCII_ANY_CASE)),
    ("opaque", "secret", re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{32,}")),
    ("endpoint", "endpoint", re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+", ASCII_ANY_CASE)),
]
KINDS = ["assign", "access", "hex", "login", "opaque", "endpoint"]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: role for kind, role, _ in WEAK}
# What must be near for a weak part to count.
NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
Span = tuple[int, int, str]


def direct_spans(text: str) -> list[Span]:
    """(start, end, kind) of the matches that need no confirmation."""
    found = []
    low = text.lower()
    if any(w in low for w in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def weak_spans(text: str, strong: list[Span]) -> list[Span]:
    """Matches of the weak patterns that touch no direct match.  An opaque secret holds a digit and
    a capital letter."""
    taken = sorted(strong)
    starts, reach = [s[0] for s in taken], list(accumulate((s[1] for s in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return [(m.start(), m.end(), kind) for kind, _, pattern in WEAK for m in pattern.finditer(text)
            if free(*m.span()) and (kind != "opaque" or re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]))]


def link(strong: list[Span], weak: list[Span], scope: int) -> list[Span]:
    """The weak spans whose complementary parts start within ``scope`` characters.

    Parts are sorted by start for each role, so a span is joined by searching its interval."""
    starts: dict[str, list[int]] = {"identifier": [], "secret": [], "endpoint": []}
    for start, _, kind in sorted(strong + weak):
        starts[ROLES[kind]].append(start)

    def near(span: Span, role: str) -> bool:
        at = bisect_left(starts[role], span[0] - scope)
        return at < len(starts[role]) and starts[role][at] <= span[1] + scope

    return [s for s in weak if all(near(s, role) for role in NEEDS[ROLES[s[2]]])]


def credential_spans(text: str, scope: int) -> list[Span]:
    """All reported spans of a text, by start and then kind."""
    strong = direct_spans(text)
    weak = []
    if "://" in text or "=" in text or ":" in text:
        weak = weak_spans(text, strong)
    return sorted(strong + link(strong, weak, scope), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = 300) -> DataFrame:
    """Columns ``row`` (the input row) and ``kinds``, ``starts``, ``ends``: the spans found in
    its text, in code points with the end exclusive, by start and then kind.

    ``assign``, ``access`` and ``hex`` are direct matches.  ``login``, ``opaque`` and ``endpoint``
    are reported only with their complementary parts within ``scope`` characters.  Null and
    empty texts have none."""

    def start() -> Callable:
        def one(text: str) -> tuple[list[str], list[int], list[int]]:
            spans = credential_spans(text, scope)
            return [s[2] for s in spans], [s[0] for s in spans], [s[1] for s in spans]
        return lambda texts: map(one, texts)

    return map_texts(packed(docs, text_col), "kinds array<string>, starts array<int>, ends array<int>", start)
