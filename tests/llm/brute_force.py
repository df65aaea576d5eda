"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by `length`-byte substrings repeated in the corpus."""
    encoded = list(map(utf8, texts))
    counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    spans = []
    for text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_byte_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    """Return the UTF-8 bytes of `text` with the given spans removed."""
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return bytes(
        byte for offset, byte in enumerate(utf8(text)) if offset not in removed_offsets
    )


def shingles(text: str | None, width: int) -> frozenset:
    words = utf8(text).lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def find_near_duplicate_components(
    docs: dict[int, str | None], width: int, similarity: str
) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component.

    Edges are found by computing the Jaccard similarity of every pair that shares a shingle.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components, threshold = {doc_id: doc_id for doc_id in docs}, Fraction(similarity)
    for (a, b), overlap in overlap_counts.items():
        if overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the word position and label of every phrase match."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
    tokenized_phrases = [
        (phrase.encode().split(), label) for phrase, label in phrases.items()
    ]
    return len(words), [
        (position, label)
        for position in range(len(words))
        for phrase, label in tokenized_phrases
        if words[position : position + len(phrase)] == phrase
    ]


def group_rows(rows: list, key, sort_key) -> dict:
    """Group rows by `key` and sort each group by `sort_key`."""
    return {
        name: sorted(group, key=sort_key)
        for name, group in groupby(sorted(rows, key=key), key)
    }
