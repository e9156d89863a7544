"""Plain-Python statements of the search rules, used as oracles."""

from __future__ import annotations

import re
from collections import Counter

from quire.functions.text import WS_CHARS

WS = set(WS_CHARS)
CITATION = re.compile(r"\[\[page:(\d+)\|\|(?:quote:)?((?:[^\[\]]|\[[^\]]*\])+)\]\]", re.IGNORECASE)


def collapse(s: str) -> str:
    out, prev = [], False
    for ch in s:
        if ch in WS:
            if not prev:
                out.append(" ")
            prev = True
        else:
            out.append(ch)
            prev = False
    return "".join(out)


def trim(s: str) -> str:
    return s.strip(WS_CHARS)


def find_phrases(text: str, query: str, max_results=20, context_chars=80):
    norm, idx, prev = [], [], False
    for i, ch in enumerate(text):
        if ch in WS:
            if not prev:
                norm.append(" ")
                idx.append(i)
            prev = True
        else:
            norm.append(ch.lower())
            idx.append(i)
            prev = False
    hay = "".join(norm)
    q = collapse(trim(query)).lower()
    hits, pos = [], 0
    while q:
        k = hay.find(q, pos)
        if k < 0:
            break
        hits.append((idx[k], idx[k + len(q) - 1] + 1))
        pos = k + len(q)
    rows = []
    for n, (s, e) in enumerate(hits[:max_results]):
        cs, ce = max(s - context_chars, 0), min(e + context_chars, len(text))
        ctx = trim(collapse(text[cs:ce]))
        ctx = ("…" if cs > 0 else "") + ctx + ("…" if ce < len(text) else "")
        rows.append((n, s, e, text[s:e], ctx, len(hits), len(hits) > len(hits[:max_results])))
    return rows


def cell_citations(summary: str):
    pages, quotes = [], []
    counter = iter(range(10**9))

    def repl(m):
        pages.append(int(m.group(1)))
        quotes.append(trim(m.group(2)))
        return f"§{next(counter)}§"

    return pages, quotes, CITATION.sub(repl, summary)


def letters(s: str) -> str:
    return re.sub(r"[^a-zA-Z0-9]", "", s).lower()


def audit(quote: str, cited: int, pages: dict[int, str]):
    segs = [letters(x)[:30] for x in re.split(r"\.\.\.|…", quote)]
    segs = [x for x in segs if x]
    norm = {p: letters(t) for p, t in pages.items()}
    found = sorted(p for p, t in norm.items() if any(s in t for s in segs))
    if cited in found:
        return cited, "cited"
    if found:
        return found[0], "elsewhere"
    return None, "missing"


def dice(a: str, b: str) -> float:
    if a == "" or b == "":
        return 0.0
    ca, cb = re.sub(r"[^a-z0-9]", "", a.lower()), re.sub(r"[^a-z0-9]", "", b.lower())
    if ca == cb:
        return 1.0
    if len(ca) < 2 or len(cb) < 2:
        return 0.0
    ga = Counter(ca[i:i + 2] for i in range(len(ca) - 1))
    gb = Counter(cb[i:i + 2] for i in range(len(cb) - 1))
    inter = sum((ga & gb).values())
    return 2.0 * inter / (sum(ga.values()) + sum(gb.values()))


def highlights(quote: str, cited: int, pages: dict[int, str]):
    """(segment, page, start, end, full match) of each part of a quote that its page holds."""
    parts = [x for x in map(letters, re.split(r"\.\.\.|…", quote)) if x]
    found, status = audit(quote, cited, pages)
    if status == "missing":
        return []
    places = [i for i, ch in enumerate(pages[found]) if re.match("[a-zA-Z0-9]", ch)]
    norm = letters(pages[found])
    out = []
    for i, part in enumerate(parts):
        at = norm.find(part[:30])
        if at >= 0:
            end = min(at + len(part), len(norm))
            out.append((i, found, places[at], places[end - 1] + 1, norm[at:end] == part))
    return out
