"""Brute-force reference implementations of the corpus operators, over (id, text) rows."""

import math
import re
from collections import Counter, defaultdict

import xxhash

from tests.llm.corpus import ascii_lowercase, split


def windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicate_words(rows: list[tuple], window: int) -> list[list[str]]:
    """Return each row's words, excluding those covered by a repeat of an earlier n-gram."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, split(text)) for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, words in tokenized:
        for start, ngram in enumerate(windows(words, window)):
            first_seen[ngram] = min(
                first_seen.get(ngram, (doc_id, start)), (doc_id, start)
            )
    deduplicated = []
    for doc_id, words in tokenized:
        repeat_starts = [
            start
            for start, ngram in enumerate(windows(words, window))
            if first_seen[ngram] < (doc_id, start)
        ]
        removed_positions = {
            start + i for start in repeat_starts for i in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def longest_repeat_lengths(rows: list[tuple], window: int) -> list[int]:
    """Return each row's longest repeated n-gram length, doubling from ``window``, or 0 if none."""
    longest, length = dict.fromkeys(rows, 0), window
    while True:
        row_ngrams = {row: windows(split(row[1]), length) for row in longest}
        counts = Counter(ngram for ngrams in row_ngrams.values() for ngram in ngrams)
        rows_with_repeats = [
            row
            for row in row_ngrams
            if any(counts[ngram] > 1 for ngram in row_ngrams[row])
        ]
        if not rows_with_repeats:
            return [longest[row] for row in rows]
        longest.update(dict.fromkeys(rows_with_repeats, length))
        length *= 2


def simhash(text: str | None) -> int:
    words = split(ascii_lowercase(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> dict[int, frozenset]:
    """Map each unsigned fingerprint to its connected component under the Hamming threshold."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def near_duplicates(rows: list[tuple], max_distance: int = 3) -> list[tuple]:
    """Return (ID, unsigned fingerprint, smallest ID in its component) for each row."""
    fingerprints = [simhash(text) for _, text in rows]
    components = hamming_groups(fingerprints, max_distance)
    doc_ids = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        doc_ids[components[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(doc_ids[components[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return (ID, word count, matched word positions, matching benchmark item IDs) for each row."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(window, len(words))):
                ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = tokenize(text)
        hits = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(windows(words, n))
            if ngram in ngram_index
        ]
        positions = {start + i for start, ngram in hits for i in range(len(ngram))}
        item_ids = {item_id for _, ngram in hits for item_id in ngram_index[ngram]}
        results.append(
            (doc_id, len(words), sorted(positions), sorted(item_ids - {None}))
        )
    return results
