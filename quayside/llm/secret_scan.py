"""Secrets in text: key assignments, access keys, long hex runs and high-entropy strings.

Patterns find the secrets that have a known form. For the rest, a window slides over
every candidate string and keeps the number of each character in it; the Shannon
entropy of the window follows from two updates per step. Each character class has its
own limit, because random hex holds at most 4 bits a character and random base64 up to 6.
An allow list suppresses candidates that only look random.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from quayside.llm.numbering import map_exactly

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Character classes with the least entropy, in bits a character, of a window that counts as random.
CLASSES = (
    (re.compile(r"[A-Za-z]+"), 3.85),
    (re.compile(r"[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.75),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.85),
)

# Strings that look random and are not secret: UUIDs, placeholders, runs of the alphabet, paths of plain words.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    r"(?i).*(example|placeholder|changeme|your[-_]?key|abcdefgh|01234567|12345678).*",
    r"[/_=+-]*([A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4})([/_=+-]+([A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[/_=+-]*",
)

_BITS = [0.0] + [n * math.log2(n) for n in range(1, 1025)]


def highest_entropy(text: str, width: int) -> float:
    """The greatest entropy, in bits a character, of any window of ``width`` characters (of the text, if shorter)."""
    width = min(width, len(text), len(_BITS) - 1)
    if width == 0:
        return 0.0
    counts: dict[str, int] = {}
    weighted = 0.0  # sum of n * log2(n) over the characters in the window
    lowest = math.inf
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        weighted += _BITS[n + 1] - _BITS[n]
        counts[new] = n + 1
        if i >= width:
            old = text[i - width]
            n = counts[old]
            weighted += _BITS[n - 1] - _BITS[n]
            counts[old] = n - 1
        if i >= width - 1 and weighted < lowest:
            lowest = weighted
    return math.log2(width) - lowest / width


def is_random(candidate: str, width: int, allowed: list[re.Pattern]) -> bool:
    if not any(c.isalpha() for c in candidate):  # numbers and rulers
        return False
    limit = next(bits for pattern, bits in CLASSES if pattern.fullmatch(candidate))
    return highest_entropy(candidate, width) >= limit and not any(p.fullmatch(candidate) for p in allowed)


def secret_spans(text: str, width: int = 20, allowed: list[re.Pattern] | None = None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, in order; kind is an index of ``KINDS``.

    Spans of known form are always reported. A candidate string is reported for its
    entropy only where no span of known form overlaps it.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts = [start for start, _, _ in found]
    ends = [*accumulate((end for _, _, end in found), max)]  # the furthest end of a span and all before it
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if (not before or ends[before - 1] <= m.start()) and is_random(m[0], width, allowed or []):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_secrets(docs: DataFrame, width: int = 20, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document with its secrets; only ``doc_id`` and ``text`` are read.

    Positions are code points, the end exclusive. NULL and empty texts have no spans:
    counts of 0, an empty ``spans`` and the digest of the empty string. Repeated rows
    give repeated results. ``base_sha256`` digests the spans of known form alone.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(p) for p in allowed]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = secret_spans(text, width, patterns) if text else []
                kinds = [k for _, k, _ in spans]
                base = _joined([s for s in spans if s[1] < 3])
                rows.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
    return map_exactly(docs.select("doc_id", "text"), scan, schema)
