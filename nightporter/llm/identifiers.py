"""Direct identifiers in text, found by column expressions alone."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
    zip_with,
)

from nightporter.llm.spans import let, prefix_scan, span

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
FINDINGS_TYPE = "array<struct<start: long, end: long, kind: string, value: string>>"

# The look-behinds and possessive repeats change no match. Without them, a long run of letters or
# digits would take quadratic time or overflow the stack.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET_PATTERN = r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost, non-overlapping matches as ``FINDINGS``, with places in code points."""

    def place(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        placed = zip_with(
            values,
            prefix_scan(steps, lambda before, step: before + step),
            lambda value, end: span(
                end - length(value), end, kind=lit(kind), value=value
            ),
        )
        return _findings_or_empty(size(values) > 0, placed)

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def _findings_or_empty(possible: Column, findings: Column) -> Column:
    return when(possible, findings).otherwise(array().cast(FINDINGS_TYPE))


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.rlike(_OCTET_PATTERN))


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(extract_digits(value)), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda so_far, term: so_far + term)
    return length(extract_digits(value)).between(12, 19) & (total % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


def sort_findings(findings: Column) -> Column:
    """Sorted by start. Findings with the same start keep their order."""
    return array_sort(
        findings, lambda one, other: (one["start"] - other["start"]).cast("int")
    )


def find_identifiers(text: Column, names: Sequence[str] = ()) -> Column:
    """The ``FINDINGS`` of all ``KINDS`` by start; none for a null text. Kinds may overlap.

    They are e-mail addresses, IPv4 addresses, card numbers of 12 to 19 digits that pass the Luhn
    check, and international phone numbers of 9 to 15 digits. A match that fails its check is
    dropped whole. The given ``names`` are found as whole words in any case, with kind ``name``.
    """

    def checked(
        pattern: str, kind: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            find_matches(text, pattern, kind), lambda found: is_valid(found["value"])
        )

    numbers = concat(
        checked(_IP_PATTERN, "ip", _is_valid_ipv4),
        checked(_CARD_PATTERN, "card", _is_valid_card),
        checked(_PHONE_PATTERN, "phone", _is_valid_phone),
    )
    found = [
        _findings_or_empty(
            text.contains("@"), find_matches(text, _EMAIL_PATTERN, "email")
        ),
        _findings_or_empty(text.rlike("[0-9]"), numbers),
    ]
    if longest_first := sorted(filter(None, names), key=len, reverse=True):
        literals = "|".join(
            "".join(rf"\x{{{ord(c):x}}}" for c in name) for name in longest_first
        )
        pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{literals})(?![\p{{L}}\p{{N}}])"
        found.append(find_matches(text, pattern, "name"))
    return sort_findings(concat(*found))
