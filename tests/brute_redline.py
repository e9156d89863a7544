"""Plain-Python statement of the redline rules, used as an oracle on small tables."""

from __future__ import annotations

import re

import pandas as pd

from quire.functions.text import WS_CHARS

FOLD = str.maketrans({"\u2018": "'", "\u2019": "'", "\u2032": "'", "\u201c": '"', "\u201d": '"', "\u2033": '"',
                      "\u2013": "-", "\u2014": "-", "\u00a0": " ", "\u200b": " "})
WS = set(WS_CHARS)


def normalise(s: str):
    s = s.translate(FOLD)
    out, idx, prev = [], [], False
    for i, ch in enumerate(s):
        if ch in WS:
            if not prev:
                out.append(" ")
                idx.append(i)
            prev = True
        else:
            out.append(ch)
            idx.append(i)
            prev = False
    return "".join(out), idx


def candidates(hay: str, f: str, b: str, a: str) -> list[int]:
    found = []
    for i in range(len(hay) + 1):
        if not hay.startswith(f, i):
            continue
        if b and (i - len(b) < 0 or hay[i - len(b):i] != b):
            continue
        if a and hay[i + len(f):i + len(f) + len(a)] != a:
            continue
        found.append(i)
    return found


def paragraphs(runs: pd.DataFrame) -> dict[int, list[str]]:
    runs = runs.drop_duplicates(["version_id", "para_idx", "run_idx"])
    out: dict[int, dict[int, list]] = {}
    for r in runs.sort_values(["version_id", "para_idx", "run_idx"]).itertuples(index=False):
        t = r.text if (r.kind in ("plain", "ins") and isinstance(r.text, str)) else ""
        out.setdefault(r.version_id, {}).setdefault(r.para_idx, []).append(t)
    return {v: ["".join(p[k]) for k in sorted(p)] for v, p in out.items()}


def redline(edits: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    paras = paragraphs(runs)
    base = {}
    for r in runs.itertuples(index=False):
        if r.kind in ("ins", "del") and isinstance(r.w_id, str):
            m = re.match(r"^(\d+)", r.w_id)
            if m:
                base[r.version_id] = max(base.get(r.version_id, 0), int(m.group(1)))
    rows = {}
    for turn, g in edits.sort_values(["edit_idx", "request_id"]).groupby("message_id", sort=False):
        next_id = None
        accepted: dict[int, list] = {}
        for e in g.itertuples(index=False):
            if next_id is None:
                next_id = base.get(e.version_id, 0) + 1
            row = dict(request_id=e.request_id, outcome=None, para_idx=None, del_start=None, del_end=None,
                       deleted_text=None, inserted_text=None, del_w_id=None, ins_w_id=None)
            rows[e.request_id] = row
            if e.find_text == "" and e.replace_text == "":
                row["outcome"] = "empty_edit"
                continue
            if e.find_text == "" and e.context_before == "" and e.context_after == "":
                row["outcome"] = "needs_context"
                continue
            fN, bN, aN = normalise(e.find_text)[0], normalise(e.context_before)[0], normalise(e.context_after)[0]
            ps = paras.get(e.version_id, [])
            norms = [normalise(p) for p in ps]
            hit, amb = None, False
            for b, a in ((bN, aN), (bN, ""), ("", aN), ("", "")):
                counts = [candidates(n, fN, b, a) for n, _ in norms]
                ones = [(pi, c[0]) for pi, c in enumerate(counts) if len(c) == 1]
                if any(len(c) > 1 for c in counts) or len(ones) > 1:
                    amb = True
                    continue
                if len(ones) == 1:
                    hit = ones[0]
                    break
            if hit is None:
                row["outcome"] = "ambiguous" if amb else "not_found"
                continue
            pi, s = hit
            text, idx = ps[pi], norms[pi][1]
            start = idx[s] if s < len(idx) else len(text)
            e_ = s + len(fN)
            end = start if e_ == s else (idx[e_ - 1] + 1 if e_ - 1 < len(idx) else len(text))
            F_, R_ = text[start:end], e.replace_text
            p = 0
            while p < min(len(F_), len(R_)) and F_[p] == R_[p]:
                p += 1
            sfx = 0
            while sfx < min(len(F_), len(R_)) - p and F_[len(F_) - 1 - sfx] == R_[len(R_) - 1 - sfx]:
                sfx += 1
            deleted, inserted = F_[p:len(F_) - sfx], R_[p:len(R_) - sfx]
            ds = start + p
            de = ds + len(deleted)
            del_id = ins_id = None
            if deleted:
                del_id = str(next_id)
                next_id += 1
            if inserted:
                ins_id = str(next_id)
                next_id += 1
            row.update(del_w_id=del_id, ins_w_id=ins_id)
            clash = any(not (de <= a or ds >= b) for a, b in accepted.get(pi, []))
            if clash:
                row["outcome"] = "overlap"
                continue
            accepted.setdefault(pi, []).append((ds, de))
            row.update(outcome="applied", para_idx=pi, del_start=ds, del_end=de, deleted_text=deleted,
                       inserted_text=inserted)
    return pd.DataFrame(list(rows.values()))
