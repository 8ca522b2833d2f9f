"""Plain one-text versions of the scans, written without regard to speed, to compare results with."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(spans) -> str:
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def secrets(text: str):
    kinds = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                   r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, ok)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if ok(m)]
    counts = [sum(f[3] == kind for f in found) for kind in kinds]
    return counts, digest(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def personal(text: str):
    def number(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    found = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if ok(m)]
             for kind, (pattern, ok) in kinds.items()]
    return [len(f) for f in found], digest(x for f in found for x in f)


def licenses(text: str):
    words = WORD.findall(lowered(text))
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    at = [(i, label) for name, label in names.items() for i in range(len(words))
          if words[i : i + len(name.split())] == name.split()]
    places = [i for i, _ in at]
    return (len(words), len(at), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in at})))


def quality(text: str):
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def contaminated(texts: dict, items: list[tuple]):
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = WORD.findall(lowered(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        words, hit, found = WORD.findall(lowered(text or "")), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= {str(o) for o in owners if o is not None}
        out[doc] = (len(words), len(hit), len(found), digest(sorted(found)), bool(hit))
    return out
