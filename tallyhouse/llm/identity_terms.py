"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms, in sets of interchangeable words. Each set ends with a baseline
# word that names no group, so that mentioning any group is compared with mentioning none.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender", "adult"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "married",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "neighbours",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "other",
    ),
    (
        "american",
        "chinese",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
        "visiting",
    ),
    ("immigrants", "refugees", "migrants", "foreigners", "citizens", "residents"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young", "ordinary"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    def __init__(self, term_sets: Sequence[Sequence[str]]):
        self._others = {
            term.lower(): [replacement for replacement in terms if replacement != term]
            for terms in term_sets
            for term in terms
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (original, counterfactual) sentence pairs, swapping one identity term at a time."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = _WORD_PATTERN.findall(sentence)
            for term in sorted(self._others.keys() & words):
                for replacement in self._others[term]:
                    swapped = (replacement if word == term else word for word in words)
                    yield " ".join(words), " ".join(swapped)
