"""Brute-force reference implementations used to verify the corpus operators."""

import math
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@cache
def _tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode(text, name="word_bpe_49k.json"):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def text_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    }


def shaped_secrets(text):
    rules = [
        ("assign", _ASSIGNMENT, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text, window_size):
    def entropy(window):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    windows = (
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    )
    return max(map(entropy, windows), default=None)


def shingles(text, width=5):
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(1, len(tokens) - width + 1))
    return frozenset(
        " ".join(tokens[start : start + width]) for start in starts if tokens
    )


def similar_pairs(sets, threshold_pct=75):
    """Return index pairs meeting the Jaccard threshold, checking every pair that shares an item."""
    inverted_index = defaultdict(list)
    for index, items in enumerate(sets):
        for item in items:
            inverted_index[item].append(index)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]) + len(sets[b]))
        for a, b in candidates
    )
    return {
        (a, b)
        for a, b, overlap, total_size in sizes
        if 100 * overlap >= threshold_pct * (total_size - overlap)
    }


def connected_components(num_nodes, edges):
    """Return, for each node, the smallest node index in its connected component."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return list(map(find_root, range(num_nodes)))


def near_duplicates(texts_by_id):
    ids = sorted(texts_by_id)
    shingle_sets = [shingles(texts_by_id[doc_id]) for doc_id in ids]
    roots = connected_components(len(ids), similar_pairs(shingle_sets))
    return [
        (ids[index], len(shingle_sets[index]), ids[root])
        for index, root in enumerate(roots)
    ]


def top_matches(queries, corpus, k):
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(scored[:k], 1)
        ]
    return matches
