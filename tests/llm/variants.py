"""Pure-Python reference for spelling variant grouping, using a different algorithm from the library's."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tests.llm.corpus import ascii_lower


def extract_letter_tokens(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def _deletions(word: str):
    return (word[:i] + word[i + 1 :] for i in range(len(word)))


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(word, other)) == 1
    return shorter in _deletions(longer)


def reference_variant_groups(counts: Counter) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, preferred form count) per eligible word."""
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    blocking_keys = {
        word: {hash(word), *map(hash, _deletions(word))} for word in counts
    }
    words_by_key = defaultdict(set)
    for word in counts:
        for key in blocking_keys[word]:
            words_by_key[key].add(word)
    neighbours, forms = {}, {}
    for word, n in counts.items():
        neighbours[word] = [
            other
            for other in set().union(*map(words_by_key.get, blocking_keys[word]))
            if is_one_edit_apart(word, other)
        ]
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 10 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]
