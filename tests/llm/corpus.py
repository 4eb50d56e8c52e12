"""Synthetic text generation and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "a"],
    "bb": ["str", "en", "ung", "ach", "ta", "ö", "ber", "ik"],
    "cc": ["жи", "ра", "по", "ст", "ов", "не"],
}


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]
