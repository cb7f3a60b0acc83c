"""What the corpus operators must return, computed the plain way over small lists of rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeats(docs, window=20):
    """(n_words, n_removed, hash of what stays) for each (id, text), in the order of ids."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            w = tuple(words[i : i + window])
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        out[key] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def simhash(text) -> int:
    words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits=3) -> dict[int, int]:
    """Smallest id reachable over pairs that differ in few bits."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[:k] ^ values[k]) <= bits).tolist():
            a, b = find(i), find(ids[j])
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def benchmark(docs, items, window=13):
    """(n_words, n_hit, n_items, hash of item ids, contaminated) for each (id, text)."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[key] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def personal(text):
    """kind:start:end of the certain kinds of personal data."""
    text = text or ""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def secrets(text):
    """kind:start:end of the main kinds of secrets, by place."""
    text = text or ""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [(assign, lambda m: len(m[2]) >= 12), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    names = ["assign", "access", "hex"]
    found = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m))
    return [f"{names[k]}:{a}:{b}" for a, k, b in found]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def best_fit(lengths, capacity) -> int:
    """Number of sequences that best-fit decreasing needs, one piece at a time."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [(r, k) for k, r in enumerate(room) if r >= n]
        if fitting:
            room[min(fitting)[1]] -= n
        else:
            room.append(capacity - n)
    return len(room)


def failed_filters(docs):
    """Letters of the failed filters for each (id, text), in the order given."""
    first = {}
    for key, text in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for key, text in docs:
        text = text or ""
        words = SPACED.findall(text)
        yield "".join(
            name
            for name, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": key is not None and first[text] < key,
            }.items()
            if fails
        )


def filter_audit(rows, marks):
    """All measures of all orders and steps for rows of (id, text, part), and marks of (id, quality, toxic)."""
    good, toxic = {i for i, q, _ in marks if i is not None and q == 1}, {i for i, _, t in marks if i is not None and t == 1}
    counts, removed = defaultdict(lambda: [0] * 6), defaultdict(int)
    for (key, _, part), failed in zip(rows, failed_filters([r[:2] for r in rows])):
        for order in permutations("ABCDE"):
            here = True
            for step, name in enumerate(order, 1):
                fails = name in failed
                gone = here and fails
                measures = [here and not fails, gone, fails and not here, failed == name, gone and key in good, gone and key in toxic]
                total = counts[part or "", "".join(order), step]
                total[:] = map(sum, zip(total, measures))
                removed[part or "", name] += gone
                here = here and not fails
    return {(*k, *v, removed[k[0], k[1][k[2] - 1]]) for k, v in counts.items()}


def hard_negatives(rows, every, positives=5, negatives=10):
    """All pairs of positives and hard negatives for rows of (id, vector, label) with distinct ids."""
    rows = [
        (i, np.floor(256 * np.array(v, float)), label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, vector, label in rows:
        if i % every == 0:
            scored = sorted((-int(vector @ v), j, other) for j, v, other in rows if j != i)
            for s, p, _ in [x for x in scored if x[2] == label][:positives]:
                fits = [x for x in scored if x[2] != label and -30 * s <= -100 * x[0] <= -90 * s][:negatives]
                out += [(i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(fits, 1)]
    return out
