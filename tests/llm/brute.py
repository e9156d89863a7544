"""Plain-Python versions of the corpus operators' results, for small inputs."""

import hashlib
import re
from collections import Counter

import xxhash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_hits(docs, items, window=10):
    """doc position -> (number of words, places hit, items found)."""
    def words(t):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    grams = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - window + 1, 1) if w else 0):
            grams.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    out = []
    for text in docs:
        w = words(text)
        hit, found = set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    found |= grams[tuple(w[i:i + size])]
        out.append((len(w), hit, sorted(found)))
    return out


def simhash(text, shingle=3):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
    votes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def components(prints, radius=3):
    """Smallest position reachable over links between all pairs of fingerprints."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def repeated_windows(docs, window=35):
    """Per text: its words and the places covered by a window that starts anywhere else too."""
    split = [(t or "").encode().split() for t in docs]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    return [(w, {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)})
            for w in split]
