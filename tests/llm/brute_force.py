"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter

import xxhash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def contamination(docs, items, shingle_size=5, threshold=0.8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    matches = []
    tokenized_items = [
        (item_id, words) for item_id, text in set(items) if (words := tokenize(text))
    ]
    for doc_id, text in set(docs):
        doc_shingles = {
            size: set(sliding_windows(tokenize(text), size))
            for size in {min(shingle_size, len(words)) for _, words in tokenized_items}
        }
        for item_id, words in tokenized_items:
            item_shingles = set(sliding_windows(words, min(shingle_size, len(words))))
            overlap = len(item_shingles & doc_shingles[min(shingle_size, len(words))])
            if overlap / len(item_shingles) >= threshold:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        overlap,
                        overlap / len(item_shingles),
                    )
                )
    return matches


def remove_boilerplate(pages, max_ratio, min_pages):
    """Remove lines that are frequent within a host. ``pages`` contains (doc_id, text, host) tuples."""
    pages_per_host = Counter(host for _, _, host in pages)
    pages_per_line = Counter(
        (host, line)
        for _, text, host in pages
        for line in {*map(str.strip, (text or "").split("\n"))}
    )

    def should_keep_line(host, line):
        count = pages_per_line[host, line.strip()]
        return (
            not line.strip()
            or count < min_pages
            or count / pages_per_host[host] <= max_ratio
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(host, line)
            ),
        )
        for doc_id, text, host in pages
    ]


def simhash(text):
    words = split_words(lower_ascii(text or ""))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def find_hamming_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def remove_duplicate_substrings(texts, window):
    tokenized_texts = [split_words(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in sliding_windows(words, window)
    )
    deduplicated = []
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, window))
            if ngram_counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def classify_url(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def _extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def _is_valid_card_number(text):
    digits = _extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_common_pii(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
