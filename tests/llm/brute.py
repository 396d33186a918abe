"""Plain Python versions of what the operators compute, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one two three four five six seven eight nine ten",
    "a" * 30_000,
    "7" * 5_000,
    "a@" * 500 + "b.c",
    "x.y." * 3_000,
    "aaaa aaaaa aaaaaaa  aaaa   \t\n  end  ",
    "same line\nsame line\n\nsame line",
    "É è 日本語 🙂 ﷽ \u00a0 nbsp \u2003 wide\x85next\u2028line",
    "tail<|endoftext|> head  <|endoftext|>!<|endoftext|>",
    "'s 'll don't WE'LL 12 345 x²½",
]
"""Made-up texts with unusual shapes."""


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spelled(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]))))


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", m.start(), m.end()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 6]
    out += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return out + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    email = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text) > 2_000 else r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    out = [("email", m.start(), m.end()) for m in re.finditer(email, text)]
    ip = r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)" if len(text) > 2_000 else r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    out += [("ip", m.start(), m.end()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", m.start(), m.end()))
    return out + [("phone", m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def lower_words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def contamination(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    words = lower_words(text)
    places: dict[tuple[str, ...], list[int]] = {}
    for n in {min(10, len(lower_words(t))) for _, t in items} - {0}:
        for i in range(len(words) - n + 1):
            places.setdefault(tuple(words[i : i + n]), []).append(i)
    hit, found = set(), set()
    for item, t in items:
        w = lower_words(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for at in places.get(tuple(w[i : i + n]), ()):
                hit.update(range(at, at + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def grams(text: str | None) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a or b else 0.0


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    """Smallest member of each of n nodes' component."""
    first = list(range(n))

    def root(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        first[b] = a
    return [root(i) for i in range(n)]
