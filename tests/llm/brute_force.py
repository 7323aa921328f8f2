"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import itertools
import re
from collections import Counter
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(texts, width, threshold):
    """Return the Jaccard similarities at or above the threshold, keyed by pair of text indices."""
    sets = [shingle_set(text, width) for text in texts]
    pairs = (
        pair
        for pair in itertools.combinations(range(len(sets)), 2)
        if sets[pair[0]] and sets[pair[1]]
    )
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def connected_components(texts, width, threshold):
    """Label each text with the lowest index in its connected component."""
    labels = list(range(len(texts)))
    for pair in links(texts, width, threshold):
        low, high = sorted(labels[i] for i in pair)
        labels = [low if label == high else label for label in labels]
    return labels


def text_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def cut_repeats(texts, width):
    """Remove repeated byte windows and return each text's maximal removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def repeated_word_spans(texts, width):
    """Return each text's maximal word spans covered by windows that occur more than once in the corpus."""
    tokenised_texts = [tuple((text or "").encode().split()) for text in texts]
    window_counts = Counter(
        words[i : i + width]
        for words in tokenised_texts
        for i in range(len(words) - width + 1)
    )
    results = []
    for words in tokenised_texts:
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - width + 1):
            if window_counts[words[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        results.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return results


def pattern_spans(text):
    """Return the secrets detected by regex rules as (kind, start, end) tuples."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
