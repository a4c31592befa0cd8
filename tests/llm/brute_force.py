"""Brute-force Python reference implementations of the exact operators."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def duplicate_byte_mask(texts, length):
    """Return a mask per text, in order, with a 1 for each byte in a previously seen ``length``-byte substring."""
    seen, masks = set(), []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        masks.append(bytes(mask))
    return masks


def runs(mask):
    return [match.span() for match in re.finditer(b"\1+", bytes(mask))]


def tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def simhash(text):
    tokens = tokenize(text)
    shingles = [tokens[start : start + 3] for start in range(len(tokens) - 2)] or [
        tokens
    ] * bool(tokens)
    hash_counts = Counter(
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def tokenize_without_punctuation(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items, ngram_size):
    """Map each n-gram to the IDs of the benchmark items that contain it."""
    index = {}
    for item_id, text in items:
        tokens = tokenize_without_punctuation(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            index.setdefault(tokens[start : start + ngram_size], set()).add(
                "" if item_id is None else str(item_id)
            )
    return index


def contamination(text, ngram_index):
    """Return a mask with a 1 for each word covered by an indexed n-gram, and the sorted IDs of the matching items."""
    tokens = tokenize_without_punctuation(text)
    item_ids = set()
    hit_mask = bytearray(len(tokens))
    for size in set(map(len, ngram_index)):
        for start in range(len(tokens) - size + 1):
            if matched_ids := ngram_index.get(tokens[start : start + size]):
                hit_mask[start : start + size] = b"\1" * size
                item_ids |= matched_ids
    return hit_mask, sorted(item_ids)
