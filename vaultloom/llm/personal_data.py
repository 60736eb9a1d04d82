"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans for each entity type, validators such as checksums verify
them, and context words raise or lower their score. Every search is linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultloom.llm.running import (
    Batches,
    append_batch_columns,
    sanitized_text,
    apply_preserving_columns,
)

# Context size in characters on each side of a span, and the score adjustment for context words.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a number identifies an object rather than a person.
_NON_PII_KEYWORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
# Matches an assignment's operator and value. Quoted values may contain spaces and escaped quotes.
_ASSIGNMENT_PATTERN = (
    r"""(?:\\?["'`])?[ \t]*+(?:=>|:=|[=:])[ \t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|`([^`\n]++)`|([^\s<]\S{7,}))"""
)
_PASSWORD_NAMES = "pass(?:word|wd|phrase)"
_MASK = re.compile(r"<[A-Z_]+>")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>, "
    "masked string"
)


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def passes_luhn(value: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    digits = _digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    is_complex = not value.isalpha() and len(set(value)) >= 5
    return len(value) >= 8 and is_complex and not _MASK.fullmatch(value)


def _is_token(value: str) -> bool:
    """Check for a segment too long and varied to be a word. Digits lower the length threshold."""
    return any(
        len(part) >= (16 if _digits(part) else 32) and len(set(part)) >= 6
        for part in value.split()
    )


def _find_match_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span(match.lastindex or 0) for match in pattern.finditer(text))


def _make_span_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a function yielding the span of each leftmost match, or of its matched group if any."""
    return partial(_find_match_spans, re.compile(pattern))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match domains, then scan back for the local part to avoid quadratic time on long words."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield a span for each possible end, since trailing text can look like another IBAN group."""
    for match in _IBAN.finditer(text):
        end = match.end()
        while end > match.start():
            yield match.start(), end
            end = text.rfind(" ", match.start(), end)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    Attributes:
        kind: Name of the entity type.
        propose: Yields the candidate spans in a text.
        confirm: Validates the text of a candidate span.
        score: Score of a validated span before context adjustment.
        cues: Space-separated lowercase context words that raise the score.
        base: Whether validated spans are reported regardless of score or overlap.
    """

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str
    base: bool = False


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# Patterns match one character before the lookbehind so the regex engine can skip ahead.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_spans,
        bool,
        0.9,
        "contact correo courriel email mail",
        base=True,
    ),
    Recognizer(
        "ip",
        _make_span_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.6,
        "address client host ip login server",
        base=True,
    ),
    Recognizer(
        "card",
        _make_span_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        "amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
    ),
    Recognizer(
        "phone",
        _make_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        _find_iban_spans,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ssn",
        _make_span_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        _make_span_finder(
            r"[(0-9](?<![\w+.-].)\d{2,4}(?:\) ?|[ .-])\d{3,4}[ .-]\d{4}(?![\w-])"
        ),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "access_key",
        _make_span_finder(r"AKIA[A-Z0-9]{16}\b"),
        bool,
        0.8,
        "access key secret",
    ),
    Recognizer(
        "password",
        _make_span_finder(f"(?i:{_PASSWORD_NAMES}){_ASSIGNMENT_PATTERN}"),
        _is_secret,
        0.4,
        "login passphrase passwd password user",
    ),
    Recognizer(
        "secret",
        _make_span_finder(
            f"(?i:token|secret|key|{_PASSWORD_NAMES}){_ASSIGNMENT_PATTERN}"
        ),
        _is_token,
        0.8,
        "access api auth bearer",
    ),
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_LETTERS.findall(context.lower()))
    context_score = words.isdisjoint(_NON_PII_KEYWORDS) - words.isdisjoint(
        recognizer.cues.split()
    )
    return round(min(1.0, recognizer.score + CONTEXT_WEIGHT * context_score), 6)


def _detect_spans(
    text: str, recognizers: tuple[Recognizer, ...], min_score: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score_span(recognizer, text, start, end)
            if recognizer.base or (score >= min_score and not all(covered[start:end])):
                spans.append(Span(recognizer.kind, start, end, score, recognizer.base))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_and_mask_batches(
    recognizers: tuple[Recognizer, ...], min_score: float, batches: Batches
) -> Batches:
    for batch in batches:
        texts = batch["text"].to_pylist()
        spans = [_detect_spans(text, recognizers, min_score) for text in texts]
        yield pa.record_batch(
            {
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "masked": list(map(_mask_spans, texts, spans)),
            }
        )


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: tuple[Recognizer, ...] = RECOGNIZERS,
) -> DataFrame:
    """Add the detected PII ``spans`` and the ``masked`` text, with placeholders like ``<EMAIL>``.

    Spans are sorted by start offset, then by recognizer order. Base spans are always reported.
    Other spans must reach ``min_score`` and include a character not covered by an earlier
    recognizer. Overlapping spans are merged into one placeholder named after the first span's kind.

    Null text is treated as empty and has no spans. Duplicate rows get identical results. Each text
    is searched in full and needs about 10x its size in task memory. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    return append_batch_columns(
        docs,
        [sanitized_text()],
        partial(_detect_and_mask_batches, recognizers, min_score),
        _RESULT_SCHEMA,
    )


def mask_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """Mask PII in ``text``, preserving all input rows and columns. Null text stays null."""

    def mask(texts: DataFrame) -> DataFrame:
        return find_personal_data(texts, **settings).withColumn("text", col("masked"))

    return apply_preserving_columns(docs, mask)
