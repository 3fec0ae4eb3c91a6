"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust the score."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.spans import mask_spans, rows_matching
from skyledger.llm.tasks import Columns, add_columns, normalized_text

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.35
# Words that typically precede non-personal identifiers.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku ticket tracking version".split()
)
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


def passes_luhn(number: str) -> bool:
    """Return whether a card number has 13 to 19 digits and a valid Luhn check digit."""
    digits = _NOT_DIGITS.sub("", number)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has 15 to 34 characters and valid check digits (ISO 7064)."""
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def passes_routing_checksum(number: str) -> bool:
    """Return whether the nine digits of a US bank routing number, weighted 3, 7, 1, sum to a multiple of ten."""
    return (
        sum(int(digit) * weight for digit, weight in zip(number, (3, 7, 1) * 3)) % 10
        == 0
    )


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(address)) >= 2**125
    except ValueError:
        return False


def _is_phone_number(number: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", number)) <= 15


def _is_issued_ssn(number: str) -> bool:
    area = number[:3]
    group = number[4:6]
    serial = number[7:]
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``hint`` is a short RE2 prefilter that occurs in every match; texts without it are skipped.
    ``score`` is the confidence of a validated match before context adjustment. Matches from a
    ``base`` recognizer are reported regardless of score. If ``shortens`` is set, a match that fails
    validation is retried with trailing space-separated groups removed one at a time.
    """

    kind: str
    pattern: str
    hint: str
    validator: Callable[[str], bool]
    score: float
    context_words: str
    base: bool = False
    shortens: bool = False

    def confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of the leftmost non-overlapping matches that pass validation."""
        for match in regex.finditer(self.pattern, text):
            value = match[0]
            while value and not self.validator(value):
                value = value.rpartition(" ")[0] if self.shortens else ""
            if value:
                yield match.start(), match.start() + len(value)

    def score_in_context(self, text: str, start: int, end: int) -> float:
        """Return the score, boosted for a nearby context word and penalized for a preceding non-PII word."""
        words_before = set(
            _LETTERS.findall(text[max(start - _CONTEXT_BEFORE, 0) : start].lower())
        )
        words_after = set(_LETTERS.findall(text[end : end + _CONTEXT_AFTER].lower()))
        adjustment = bool(
            (words_before | words_after).intersection(self.context_words.split())
        ) - bool(words_before & _NON_PII_CONTEXT_WORDS)
        return round(min(max(self.score + _CONTEXT_WEIGHT * adjustment, 0.0), 1.0), 4)


_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_ADDRESS_WORDS = "address adresse client dirección host ip ipv login server"

# The lookbehinds in the first two patterns do not affect the results. They prevent a long run of
# letters or digits from being rescanned from every starting position.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        hint="@",
        validator=bool,
        score=0.85,
        context_words="contact correo courriel email kontakt mail mailto write",
        base=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        validator=_is_ipv4,
        score=0.6,
        context_words=_ADDRESS_WORDS,
        base=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9]++(?:[\x20-][0-9]++)*+",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        validator=passes_luhn,
        score=0.75,
        context_words=_CARD_WORDS,
        base=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        validator=_is_phone_number,
        score=0.65,
        context_words=_PHONE_WORDS,
        base=True,
    ),
    # Catches card numbers next to other digits, such as an expiry date, which make the check above fail.
    Recognizer(
        kind="embedded_card",
        pattern=r"(?<![\w.])[2-6][0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)",
        hint=r"[0-9](?:[ -]?[0-9]){14}",
        validator=passes_luhn,
        score=0.5,
        context_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        validator=passes_mod_97,
        score=0.9,
        context_words="account bank compte cuenta iban konto transfer",
        shortens=True,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        validator=_is_ipv6,
        score=0.6,
        context_words=_ADDRESS_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}([\x20-])[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        validator=_is_issued_ssn,
        score=0.5,
        context_words="security social ssn taxpayer",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"(?<![\w.-])[0-3][0-9]{8}(?![\w-])",
        hint=r"[0-9]{9}",
        validator=passes_routing_checksum,
        score=0.25,
        context_words="aba bank routing transit wire",
    ),
    Recognizer(
        kind="national_phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{2,8}(?:[\x20.-][0-9]{2,4}){0,3}(?!\w)",
        hint=r"[0-9]{2}(?:\) ?|[ ./-])[0-9]{2}",
        validator=_is_phone_number,
        score=0.3,
        context_words=_PHONE_WORDS,
    ),
)


def find(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``score`` and ``base`` of each PII match in the full ``text``.

    Spans are ordered by recognizer, then by start offset. Base spans are always included and may
    overlap across kinds. Other spans must score at least ``min_score`` and must not be fully
    covered by spans from earlier recognizers.

    Null or empty text has no spans. Rows are scanned independently, regardless of other columns or
    duplicates. An existing ``spans`` column is overwritten, and empty input produces empty output.
    """
    return add_columns(
        docs,
        _SPANS_SCHEMA,
        lambda texts: [_scan(texts, min_score, recognizers)],
        normalized_text(),
    )


def redact(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans`` as in `find`, and ``redacted``: the text with each span masked as ``[KIND]``. Preserves nulls."""

    def scan_and_mask(texts: pa.Array) -> Columns:
        spans = _scan(texts, min_score, recognizers)
        return spans, mask_spans(texts, spans)

    scanned_df = add_columns(
        docs, f"{_SPANS_SCHEMA}, redacted string", scan_and_mask, normalized_text()
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> list[list[dict[str, Any]]]:
    spans_by_row: list[list[dict[str, Any]]] = [[] for _ in range(len(texts))]
    candidate_rows = rows_matching(
        texts, "|".join(recognizer.hint for recognizer in recognizers)
    )
    candidate_texts = texts.take(candidate_rows)
    coverage_by_row: dict[int, bytearray] = {}
    for recognizer in recognizers:
        for row in candidate_rows[
            rows_matching(candidate_texts, recognizer.hint)
        ].tolist():
            text = texts[row].as_py()
            is_covered = coverage_by_row.setdefault(row, bytearray(len(text)))
            for start, end in recognizer.confirmed(text):
                score = recognizer.score_in_context(text, start, end)
                if recognizer.base or (
                    score >= min_score and not all(is_covered[start:end])
                ):
                    is_covered[start:end] = b"\1" * (end - start)
                    span = {
                        "kind": recognizer.kind,
                        "start": start,
                        "end": end,
                        "score": score,
                    }
                    spans_by_row[row].append(span | {"base": recognizer.base})
    return spans_by_row
