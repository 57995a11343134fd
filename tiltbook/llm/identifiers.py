"""Regex detectors for identifiers that are personal data (PII) regardless of context."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class EntityDetector(NamedTuple):
    """Detects one ``kind`` of protected entity.

    ``pattern`` is a Python regex, matched left to right without overlap. ``value`` returns a
    match's canonical form, or None to discard it. ``clue`` is a Java regex used as a prefilter:
    only texts that match it are searched.
    """

    kind: str
    clue: str
    pattern: str
    value: Callable[[str], str | None]


class EntityMention(NamedTuple):
    """An entity's span in a text. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    kind: str
    value: str


def _normalise_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalise_ip_address(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalise_phone_number(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    return digits if 9 <= len(digits) <= 15 else None


# The optional domain and the lookbehind do not affect results. They stop the regex engine from
# retrying at every position of a long run of letters or digits, which would take quadratic time.
PII_DETECTORS = (
    EntityDetector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _normalise_email,
    ),
    EntityDetector(
        "ip",
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _normalise_ip_address,
    ),
    EntityDetector(
        "card", r"[0-9][0-9 -]{11}", r"[0-9](?:[ -]?[0-9])+", _normalise_card_number
    ),
    EntityDetector(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalise_phone_number
    ),
)


def build_phrase_detector(kind: str, phrases: Sequence[str]) -> EntityDetector:
    """Build a case-insensitive detector for words and phrases, such as diagnoses or staff names."""
    alternation = (
        "|".join(map(re.escape, sorted(phrases, key=len, reverse=True))) or "(?!)"
    )
    return EntityDetector(
        kind, f"(?iu:{alternation})", rf"(?i)(?<!\w)(?:{alternation})(?!\w)", str.lower
    )


def find_mentions(
    text: str, detectors: Sequence[EntityDetector]
) -> list[EntityMention]:
    """Return all mentions sorted by start, then by detector order. Different kinds may overlap."""
    mentions = [
        EntityMention(*match.span(), detector.kind, value)
        for detector in detectors
        for match in re.finditer(detector.pattern, text)
        if (value := detector.value(match[0]))
    ]
    return sorted(mentions, key=lambda mention: mention.start)
