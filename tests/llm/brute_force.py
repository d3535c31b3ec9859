"""Brute-force reference implementations of the corpus operators, using dictionaries of texts keyed by id."""

import math
import re
from collections import Counter
from fractions import Fraction

import xxhash


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_size=3):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_components(fingerprints, max_distance):
    """Map each id to the lowest id in its connected component."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ other_fingerprint).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    frontier.append(other_id)
    return component_ids


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_spans(texts, window_size):
    """Return each document's remaining words after removing all but the first occurrence of each span."""
    seen, words_by_id = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_on_whitespace(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        words_by_id[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return words_by_id


def compute_mix_targets(sizes, weight_pattern, budget, max_rate):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[i % len(weight_pattern)]
        for i, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, Fraction(budget) * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_rate * sizes[source]
        ]
        if not capped_sources:
            return targets | {source: float(share) for source, share in shares.items()}
        for source in capped_sources:
            targets[source] = max_rate * sizes[source]
            remaining_budget -= Fraction(targets[source])
            del weights[source]
    return targets


def find_base_secrets(text, full_match=False):
    """Return (kind, start, end) spans for credential assignments, access keys and long hex strings."""
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(vectors, query_ids, k):
    """Return (query_id, rank, vec_id, score) rows for each query's top k vectors by quantized dot product."""
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in sorted(set(query_ids) & set(quantized)):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def deficit_round_robin(totals, quanta, packet_sizes, deficits):
    """Simulate deficit round robin sequentially and return the queue index of each token in the stream."""
    remaining = list(totals)
    deficits = list(map(Fraction, deficits))
    stream = []
    while any(remaining):
        for queue, (quantum, packet_size) in enumerate(zip(quanta, packet_sizes)):
            deficits[queue] += Fraction(quantum)
            while remaining[queue] and deficits[queue] >= packet_size:
                n_tokens = min(packet_size, remaining[queue])
                stream += [queue] * n_tokens
                remaining[queue] -= n_tokens
                deficits[queue] -= packet_size
    return stream


def auc(scores, labels):
    positive = [score for score, label in zip(scores, labels) if label]
    negative = [score for score, label in zip(scores, labels) if not label]
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (
        len(positive) * len(negative)
    )
