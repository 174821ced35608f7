"""Naive reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations


def shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def near_duplicates(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict[int, tuple]:
    """Return each document's shingle count, component ID and link count, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    }


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes by counting all byte windows of the given length."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[n : n + length])
        for data in encoded
        for n in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if window_counts[hash(data[n : n + length])] > 1:
                repeat_mask[n : n + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                b"".join(
                    data[slice(*match.span())]
                    for match in re.finditer(b"\0+", repeat_mask)
                ),
            )
        )
    return results


def passages(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's repeated word spans by counting all word n-grams of the given length."""
    tokenized = [tuple(re.findall(r"[^\x20\x09-\x0d]+", text or "")) for text in texts]
    ngram_counts = Counter(
        words[n : n + length]
        for words in tokenized
        for n in range(len(words) - length + 1)
    )
    results = []
    for words in tokenized:
        repeat_mask = bytearray(len(words))
        for n in range(len(words) - length + 1):
            if ngram_counts[words[n : n + length]] > 1:
                repeat_mask[n : n + length] = b"\1" * length
        results.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return results


def passes_luhn(digits: str) -> bool:
    terms = (int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def find_strict_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the PII spans that match the strict patterns, ordered by kind and then by position."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(
            int(octet) <= 255 for octet in value.split(".")
        ),
        "card": lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 8 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


def winnow_positions(hashes: list[int], window_size: int) -> list[int]:
    """Return the position of the rightmost minimum hash in each window, deduplicated and sorted."""
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return sorted(
        {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
    )
