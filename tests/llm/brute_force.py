"""Brute-force reference implementations for checking the operators on small inputs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [words]
    encoded_shingles = [" ".join(shingle).encode() for shingle in shingles if shingle]
    hash_counts = Counter(xxh64_intdigest(shingle, 42) for shingle in encoded_shingles)
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit in range(64) if 2 * bit_counts[bit] > hash_counts.total()
    )


def find_component_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def find_fingerprint_components(
    ids: list[int], fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    return find_component_ids(
        ids, np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    )


def deduplicate_words(texts: list[str | None], window: int) -> list[list[str]]:
    docs = [tuple(split_words(text)) for text in texts]
    ngram_counts = Counter(
        doc[i : i + window] for doc in docs for i in range(len(doc) - window + 1)
    )
    deduplicated_docs = []
    for doc in docs:
        removal_mask = np.zeros(len(doc), bool)
        for i in range(len(doc) - window + 1):
            if ngram_counts[doc[i : i + window]] > 1:
                removal_mask[i : i + window] = True
        deduplicated_docs.append(
            [word for word, is_removed in zip(doc, removal_mask) if not is_removed]
        )
    return deduplicated_docs


def deduplicate_bytes(
    ordered_texts: list[str | None], window: int
) -> list[tuple[bytes, int]]:
    """Return the deduplicated bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for text in ordered_texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removal_mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (retained_bytes, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return results


def count_overlapping_tokens(
    text: str | None, benchmark_items: list[str | None]
) -> int:
    """Count the tokens in ``text`` that are covered by a match with a benchmark item.

    A 13-token window matches with up to 2 substitutions. Shorter items must match in full, with
    one substitution allowed if they have at least 8 tokens.
    """

    def hash_tokens(value: str | None) -> np.ndarray:
        return np.array(
            [hash(token) for token in re.findall(r"[^\W_]+", (value or "").casefold())]
        )

    doc_tokens = hash_tokens(text)
    covered_positions = set()
    for item_tokens in map(hash_tokens, benchmark_items):
        window = min(13, len(item_tokens))
        if not 1 <= window <= len(doc_tokens):
            continue
        mismatches = doc_tokens[:, None] != item_tokens
        n_rows, n_cols = len(doc_tokens) - window + 1, len(item_tokens) - window + 1
        distances = sum(
            mismatches[k : k + n_rows, k : k + n_cols].view(np.int8)
            for k in range(window)
        )
        for start in np.flatnonzero(
            distances.min(axis=1) <= (2 if window == 13 else int(window >= 8))
        ):
            covered_positions.update(range(start, start + window))
    return len(covered_positions)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = re.sub("[^0-9]", "", candidate)
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in candidate.split("."))
        if pii_type == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return pii_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_url_rules(url: str | None, rules) -> tuple[str, str, str | None, str]:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[-2:] if matching_rules else (None, "allow")),
    )
