"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

The merges run on all distinct words of a batch at once: an index maps each mergeable pair to
all its positions, ranks are applied in ascending order, and every merge updates the lists of
the pairs it creates.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame

from .common import map_texts

# Words kept with their ids inside one task; the memory is emptied when it is full.
MEMO_WORDS = 200_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


class PairMerger:
    """Merges of one vocabulary, applied to many words together."""

    def __init__(self, vocab: dict[str, int], merges: list):
        self.pairs = pairs = [tuple(m) if isinstance(m, (list, tuple)) else tuple(m.split(" ")) for m in merges]
        self.size = np.int64(max(vocab.values()) + 1)
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        born = np.full(self.size, -1, dtype=np.int64)
        born[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("merges must create every token once, after its parts")
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.keys_by_rank = keys
        self.same = left == right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols after all merges; -1 parts the words in ``symbols`` and in the result."""
        symbols = np.concatenate([[-1], symbols, [-1]]).astype(np.int64)
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that start at ``at`` to the lists of their ranks."""
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            starts = np.concatenate([[0], cuts, [len(rank)]]) if len(rank) else np.zeros(1, dtype=np.int64)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                r = int(rank[a])
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(active, r)
                positions[r].append(at[a:b])

        index(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            at = lists[0] if len(lists) == 1 else _distinct(np.concatenate(lists))
            follower = after[at]
            # A listed pair may have lost a symbol to an earlier merge since.
            live = symbols[at] * self.size + symbols[follower] == self.keys_by_rank[rank]
            live &= (symbols[at] >= 0) & (symbols[follower] >= 0)
            at, follower = at[live], follower[live]
            if self.same[rank] and len(at) > 1:
                at, follower = np.sort(at), np.sort(follower)
                # In a run like "a a a" the leftmost pairs win: take every second one.
                joined = np.concatenate([[False], follower[:-1] == at[1:]])
                run_start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                odd = (np.arange(len(at)) - run_start) % 2 == 1
                at, follower = at[~odd], follower[~odd]
            if not len(at):
                continue
            symbols[at] = self.made[rank]
            symbols[follower] = -2
            behind = after[follower]
            after[at] = behind
            before[behind] = at
            index(_distinct(np.concatenate([before[at], at])))
        return symbols[(symbols != -2)][1:-1]


class WordCodec:
    """Encoder and decoder for vocabularies whose words end in a suffix and whose text is
    normalised (NFC, lower case) and split at white space."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        steps = [n["type"] for n in (data["normalizer"] or {}).get("normalizers", [])]
        splitters = (data["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"]
                or [p["type"] for p in splitters] != ["Split", "ByteLevel"] or data["decoder"]):
            raise ValueError("not a lower-cased BPE vocabulary with word ends")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.merger = PairMerger(vocab, model["merges"])
        if any(a.endswith(suffix) for a, _ in self.merger.pairs):
            raise ValueError("merges must not run past the end of a word")
        self.pieces = regex.compile(splitters[0]["pattern"]["Regex"])
        self.inner = np.array([vocab[c] for c in _byte_symbols()], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in _byte_symbols()], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.token = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.memo: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        """``text`` cut at white space, with special tokens as chunks of their own."""
        if "<|" in text:
            parts = self.specials.split(text)
            if len(parts) > 1:
                return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._chunks_plain(p))]
        return self._chunks_plain(text)

    @staticmethod
    def _chunks_plain(text: str) -> list[str]:
        # str.split also cuts at four control characters that are not white space in Unicode.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [c for c in regex.split(r"\p{White_Space}+", text) if c]
        return text.split()

    def _learn(self, chunks: set[str]) -> None:
        """Encode ``chunks`` together and keep their ids, as little-endian 32-bit integers."""
        chunks = [c for c in chunks if c not in self.special]
        # One letter at a time: the rule for a final sigma looks at its neighbours.
        clean = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower() + "\n"
        # Chunks hold no white space, so a space can end each word and a line each chunk.
        raw = np.frombuffer(self.pieces.sub(r"\g<0> ", clean).encode(), dtype=np.uint8)
        spaces = np.flatnonzero(raw == 32)
        symbols = self.inner[raw]
        symbols[spaces - 1] = self.final[raw[spaces - 1]]
        symbols[raw == 10] = -1
        merged = self.merger.merge(symbols[raw != 32])
        ends = np.flatnonzero(merged == -1)
        starts = np.concatenate([[0], ends[:-1] + 1])
        ids = merged.astype("<u4").tobytes()
        self.memo.update(zip(chunks, [ids[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        chunked = [self._chunks(t) for t in texts]
        new = set().union(*chunked) - self.memo.keys() if chunked else set()
        self.memo.update((c, np.uint32(i).astype("<u4").tobytes()) for c, i in self.special.items())
        if new:
            self._learn(new)
        look = self.memo.__getitem__
        return [b"".join(map(look, chunks)) for chunks in chunked]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, parted by single spaces."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``token_ids``, its ids as little-endian unsigned
    32-bit integers (null and empty texts: no bytes).  The ids are those of the vocabulary's own
    library without added special tokens, truncation or padding; special tokens written in a
    text count as such.  An input column ``token_ids`` is replaced."""
    return _coded(docs, tokenizer_path, text_col, "token_ids", "binary", decode=False)


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``ids_col`` replaced by ``decoded_text``.  Null ids give an empty text;
    ids outside the vocabulary are an error.  An input column ``decoded_text`` is replaced."""
    return _coded(encoded, tokenizer_path, ids_col, "decoded_text", "string", decode=True)


def _coded(df: DataFrame, path: str, column: str, output: str, kind: str, decode: bool) -> DataFrame:
    with open(path, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable:
        codec = WordCodec(spec.value)
        if decode:
            return lambda values: [(codec.decode(v or b""),) for v in values]
        return lambda values: [(ids,) for ids in codec.encode([v or "" for v in values])]

    kept = df.drop(output) if output != column else df
    return map_texts(kept, f"{output} {kind}", start, text_col=column)
