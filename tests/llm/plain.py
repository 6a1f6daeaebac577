"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations

import xxhash


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints, radius=3):
    """Label each fingerprint with the lowest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            labels[i] != labels[j]
            and ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def without_repeats(texts, window):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((kept_bytes, (b"\0" + duplicate_mask).count(b"\0\1")))
    return results


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def _digits(value):
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(value):
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(_digits(value)[::-1])
    ]
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def identifiers(text):
    spans = [
        (match.start(), match.end(), pii_type)
        for pii_type, (pattern, is_valid) in _IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])
