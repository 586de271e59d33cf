"""Brute-force reference implementations that compute expected results for the text operators."""

import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_spans(texts, window_size):
    """Return each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for doc_windows in windows:
        spans = []
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + window_size))
        result.append(spans)
    return result


def without_spans(text, spans, filler=b""):
    data = (text or "").encode()
    for start, end in reversed(spans):
        data = data[:start] + filler + data[end:]
    return data


def get_shingles(text, shingle_size=5):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(texts, shingle_size=5, threshold_pct=75):
    """Label each text with the smallest index in its connected component of near-duplicates."""
    shingles = [get_shingles(text, shingle_size) for text in texts]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_text_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tiles(pattern, text, min_match):
    """Run greedy string tiling down to ``min_match`` words, breaking ties by earliest position."""
    pattern, text, result = list(pattern), list(text), []

    def get_match_length(p, t):
        comparisons = (a is not None and a == b for a, b in zip(pattern[p:], text[t:]))
        is_match, run = next(groupby(comparisons))
        return len(list(run)) if is_match else 0

    while pattern and text:
        candidates = (
            (-get_match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        neg_length, p, t = min(candidates)
        if -neg_length < min_match:
            break
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        result.append((p, t, -neg_length))
    return sorted(result)
