"""Brute-force reference implementations of the jobs, over `(doc_id, text, ...)` rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

from tests.llm.corpus import rank

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _assign_groups(rows: list[tuple], keys: list) -> list[tuple]:
    """Group rows by key and return `(smallest id, group size, is first in group)` for each row."""
    order = sorted(range(len(rows)), key=lambda i: rank(rows[i][0]))
    first_index = {keys[i]: i for i in reversed(order)}
    sizes = Counter(keys)
    return [
        (rows[first_index[key]][0], sizes[key], first_index[key] == i)
        for i, key in enumerate(keys)
    ]


def exact_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    return [
        (row[0], *group, sha256(t))
        for row, group, t in zip(rows, _assign_groups(rows, texts), texts)
    ]


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(values: list[int], max_distance: int) -> dict[int, int]:
    """Map each value to its connected component's minimum, linking values by Hamming distance."""
    roots: dict[int, int] = {}
    for start in sorted(values):
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        while frontier:
            value = frontier.pop()
            neighbors = {
                v
                for v in values
                if v not in roots and (v ^ value).bit_count() <= max_distance
            }
            roots.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return roots


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    roots = components(fingerprints, 3)
    groups = _assign_groups(rows, [roots[bits] for bits in fingerprints])
    return [
        (r[0], f"{bits:016x}", g[0], g[2])
        for r, bits, g in zip(rows, fingerprints, groups)
    ]


def covered(ids: list, sequences: list, window: int) -> list[list[bool]]:
    """For each sequence, flag the elements inside a window that also occurs under a smaller id."""
    min_ids: dict = {}
    for doc_id, sequence in sorted(
        zip(map(rank, ids), sequences), key=lambda pair: pair[0]
    ):
        for start in range(len(sequence) - window + 1):
            min_ids.setdefault(sequence[start : start + window], doc_id)
    masks = [[False] * len(sequence) for sequence in sequences]
    for doc_id, sequence, mask in zip(map(rank, ids), sequences, masks):
        for start in range(len(sequence) - window + 1):
            if min_ids[sequence[start : start + window]] < doc_id:
                mask[start : start + window] = [True] * window
    return masks


def repeated_word_runs(rows: list[tuple], window: int = 50) -> list[tuple]:
    ids = [row[0] for row in rows]
    doc_words = [tuple(WORD_PATTERN.findall(row[1] or "")) for row in rows]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            sha256(" ".join(w for w, removed in zip(words, mask) if not removed)),
        )
        for doc_id, words, mask in zip(ids, doc_words, covered(ids, doc_words, window))
    ]


def repeated_byte_runs(rows: list[tuple], window: int = 50) -> list[tuple]:
    ids = [row[0] for row in rows]
    texts = [(row[1] or "").encode() for row in rows]
    results = []
    for doc_id, text, mask in zip(ids, texts, covered(ids, texts, window)):
        num_spans = sum(curr and not prev for prev, curr in zip([False, *mask], mask))
        deduplicated = bytes(byte for byte, removed in zip(text, mask) if not removed)
        results.append((doc_id, len(text), sum(mask), num_spans, sha256(deduplicated)))
    return results


def maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each repeat that cannot be extended on either side to its `(text index, offset)` pairs."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                occurrences[text[start:stop]].add((text_index, start))

    def context_differs(positions: set, shift: int) -> bool:
        contexts = {
            texts[t][pos + shift : pos + shift + 1] or (t, pos) for t, pos in positions
        }
        return len(contexts) > 1

    return {
        s: positions
        for s, positions in occurrences.items()
        if context_differs(positions, -1) and context_differs(positions, len(s))
    }


def secret_findings(rows: list[tuple]) -> list[tuple]:
    keyword_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    results = []
    for doc_id, text, *_ in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        results.append((doc_id, *counts, sha256(",".join(span[2] for span in spans))))
    return results


def archived_pages(rows: list[tuple]) -> list[tuple]:
    payloads = [(html or "").encode() for _, _, html in rows]
    results = []
    for row, payload, (first_id, _, is_first) in zip(
        rows, payloads, _assign_groups(rows, payloads)
    ):
        warc_fields = (
            ("response", None)
            if is_first or len(payload) < 100
            else ("revisit", first_id)
        )
        results.append((row[0], len(payload), sha256(payload), *warc_fields))
    return results


def targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    allocations, remaining = {}, budget * sum(sizes.values())
    while pending := [source for source in sizes if source not in allocations]:
        total_weight = sum(weights[source] for source in pending) or 1
        shares = {
            source: remaining * weights[source] / total_weight for source in pending
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if shares[s] > max_epochs * sizes[s]
        }
        allocations |= capped or shares
        remaining -= sum(capped.values())
    return allocations


def find_overlapping_items(text: str | None, benchmark: list[tuple]) -> set:
    """Return ids of items matching the text in 11 of 13 tokens, or in full if 6-10 tokens long."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    token_positions = defaultdict(list)
    for text_pos, token in enumerate(tokenize(text)):
        token_positions[token].append(text_pos)
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in benchmark):
        min_matches, diagonals = min(len(item), 11), defaultdict(list)
        for item_pos, token in enumerate(item if len(item) >= 6 else []):
            for text_pos in token_positions.get(token, []):
                diagonals[text_pos - item_pos].append(item_pos)
        if any(
            b - a < 13
            for hits in diagonals.values()
            for a, b in zip(hits, hits[min_matches - 1 :])
        ):
            matched_ids.add(item_id)
    return matched_ids


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
