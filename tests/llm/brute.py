"""Plain single-machine versions of the text operators, for comparison."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import xxhash


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def components(n: int, linked) -> list[int]:
    """Root (smallest index) of every node, all pairs compared."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if find(i) != find(j) and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(n)]


def simhash(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copy_groups(docs: list[tuple]) -> list[tuple]:
    prints = [simhash(text) for _, text in docs]
    roots = components(len(docs), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    ids = defaultdict(list)
    for (doc_id, _), r in zip(docs, roots):
        if doc_id is not None:
            ids[r].append(doc_id)
    return [
        (doc_id, f"{p:016x}", min(ids[r], default=None))
        for (doc_id, _), p, r in zip(docs, prints, roots)
    ]


def benchmark_hits(docs: list[tuple], items: list[tuple], size: int = 13) -> list[tuple]:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))

    windows = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows[tuple(words[i : i + size])].add(item_id)
    lengths = {len(w) for w in windows}
    rows = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                items_here = windows.get(tuple(words[i : i + n]))
                if items_here:
                    hit.update(range(i, i + n))
                    found |= items_here
        listed = sorted(str(i) for i in found if i is not None)
        digest = hashlib.sha256(",".join(listed).encode()).hexdigest()
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        rows.append((doc_id, len(words), len(hit), len(listed), digest, bad))
    return rows


def quality_counts(docs: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
        rows.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)),
                len(repeated),
                len(words) < 20 or 100 * len(repeated) > 30 * len(words),
            )
        )
    return rows


def token_pieces(docs: list[tuple], tokenizer_path: str, size: int = 2048) -> list[tuple]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start, end, piece = 0, len(ids) % size or size, 0
        while start < len(ids):
            raw = b"".join(i.to_bytes(4, "little") for i in ids[start:end])
            rows.append((doc_id, piece, start, end - start, zlib.crc32(raw)))
            start, end, piece = end, end + size, piece + 1
    return rows


def conversation_digests(turns: list[tuple]) -> list[tuple]:
    """``turns``: (conv_id, role, text) in order."""
    by_id = defaultdict(list)
    for conv_id, role, text in turns:
        by_id[conv_id].append((role or "", text or ""))
    rows = []
    for conv_id, said in by_id.items():
        everything = "".join(f"{r}\n{t}\n" for r, t in said)
        learned = "".join(t for r, t in said if r == "assistant")
        rows.append(
            (
                conv_id,
                len(said),
                hashlib.sha256(everything.encode()).hexdigest(),
                len(learned),
                hashlib.sha256(learned.encode()).hexdigest(),
            )
        )
    return rows
