"""Dice scores of all pairs of names of a group, on bigram multisets."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_SCHEMA = "owner_id BIGINT, left_id BIGINT, right_id BIGINT, score DOUBLE"


def bigram_matrix(names: pd.Series) -> np.ndarray:
    """One row per name of ASCII letters and digits, one column per bigram and occurrence (the second "ab" of
    a name is a column of its own): the product of two rows is the size of their multiset intersection."""
    chars = np.frombuffer(" ".join(names).encode("ascii"), np.uint8).astype(np.int64)
    gap = chars == ord(" ")
    inside = ~(gap[:-1] | gap[1:])
    row, gram = np.cumsum(gap)[:-1][inside], (chars[:-1] * 128 + chars[1:])[inside]
    key = np.sort(row * 128 * 128 + gram)
    place = np.arange(len(key))
    opens = np.append(True, key[1:] != key[:-1])[: len(key)]
    nth = place - np.maximum.accumulate(np.where(opens, place, 0)) if len(key) else place
    tokens, column = np.unique(nth * 128 * 128 + key % (128 * 128), return_inverse=True)
    matrix = np.zeros((len(names), len(tokens)), np.float32)
    matrix[key // (128 * 128), column] = 1
    return matrix


def similar_pairs(group: pd.DataFrame, threshold: float, strip: int = 256) -> pd.DataFrame:
    """Pairs of one owner in ``group`` (owner_id, document_id, cleaned, block, low, high) that score ``threshold`` or
    more: those between block ``low`` and block ``high``, or within the block if they are the same."""
    low, high = group["low"].iloc[0], group["high"].iloc[0]
    ids, same, grams = group["document_id"].to_numpy(), pd.factorize(group["cleaned"])[0], bigram_matrix(group["cleaned"])
    owner = group["owner_id"].to_numpy()
    size = grams.sum(axis=1, dtype=np.float64)
    left, right = np.flatnonzero(group["block"] == low), np.flatnonzero(group["block"] == high)
    other, found = grams[right].T, []
    for at in range(0, len(left), strip):
        rows = left[at:at + strip]
        score = 2.0 * (grams[rows] @ other).astype(np.float64) / np.maximum(size[rows][:, None] + size[right], 1)
        score[same[rows][:, None] == same[right]] = 1.0
        i, j = np.nonzero((score >= threshold) & (owner[rows][:, None] == owner[right]))
        a, b = ids[rows[i]], ids[right[j]]
        once = a < b if low == high else a != b
        found.append((owner[rows[i]][once], np.minimum(a, b)[once], np.maximum(a, b)[once], score[i, j][once]))
    columns = [np.concatenate(part) for part in zip(*found)] if found else [[]] * 4
    return pd.DataFrame(dict(zip(("owner_id", "left_id", "right_id", "score"), columns)))
