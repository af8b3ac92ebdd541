"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum filters them, and context
words raise or lower their scores. Span offsets are in code points, with an exclusive end.

Each row is processed independently, without chunking. A null or empty text has no spans and is
returned unchanged, other columns pass through, and empty input produces an empty result.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 48
_CONTEXT_BOOST = 0.25
_CONTEXT_PENALTY = 0.2

# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku ticket version".split()
)

# Context words for each PII type, in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = frozenset(
    "contact correo courriel email kontakt mail mailto".split()
)
_IP_CONTEXT_WORDS = frozenset("address adresse client host ip ipv4 ipv6 server".split())
_CARD_CONTEXT_WORDS = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_PHONE_CONTEXT_WORDS = frozenset(
    "call cell fax mobile phone tel telefon teléfono téléphone".split()
)
_BANK_CONTEXT_WORDS = frozenset(
    "account bank compte cuenta iban konto transfer".split()
)
_SSN_CONTEXT_WORDS = frozenset("security social ssn taxpayer".split())

_WORD_PATTERN = regex.compile(r"\w+")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A detected PII span. ``base`` is true if it came from a base recognizer."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(candidate: str) -> bool:
    """Return whether a candidate card number has 14 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(candidate)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    """Return whether a candidate IBAN has a valid length and valid ISO 7064 check digits."""
    iban = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _is_phone(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _is_ssn(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detector for one PII type.

    ``pattern`` finds leftmost, non-overlapping candidates; if ``confirm`` rejects one, its
    substrings are not retried. ``cue`` is a simpler RE2 pattern that every match contains, used to
    prefilter batches of texts. Spans from a ``base`` recognizer are always kept; others are dropped
    if they are fully covered by spans that were already found.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    context: frozenset[str]
    confirm: Callable[[str], bool] = bool
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in a text, with scores adjusted for context words."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                prefix = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                words = _WORD_PATTERN.findall(
                    f"{prefix} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
                )
                score = self.score + _CONTEXT_BOOST * bool(
                    self.context.intersection(words)
                )
                score -= _CONTEXT_PENALTY * bool(
                    _NEGATIVE_CONTEXT_WORDS.intersection(words)
                )
                yield Span(self.kind, start, end, round(min(score, 1.0), 2), self.base)


# The lookbehinds in the first two patterns do not affect the matches. They prevent a retry at every
# character of a long run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.85,
        context=_EMAIL_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cue=r"[0-9]\.[0-9]+\.",
        score=0.7,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        cue=r"(?:[0-9][ -]?){14}",
        score=0.75,
        context=_CARD_CONTEXT_WORDS,
        confirm=passes_luhn,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue=r"\+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
        base=True,
    ),
    # Fallbacks for card and phone numbers where an adjacent number breaks the base match.
    Recognizer(
        "card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        cue=r"(?:[0-9][ -]?){16}",
        score=0.5,
        context=_CARD_CONTEXT_WORDS,
        confirm=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"(?:\+1 ?)?\([2-9][0-9]{2}\) ?[2-9][0-9]{2}-[0-9]{4}\b",
        cue=r"\([0-9]{3}\)",
        score=0.55,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"(?<![\w+.-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b",
        cue=r"[0-9]{2}[ ./-][0-9]{2}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        cue=r"[A-Z]{2}[0-9]{2}",
        score=0.75,
        context=_BANK_CONTEXT_WORDS,
        confirm=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cue=r"-[0-9]{2}-",
        score=0.35,
        context=_SSN_CONTEXT_WORDS,
        confirm=_is_ssn,
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        cue=r"[0-9A-Fa-f]{4}:",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv6,
    ),
)


def detect_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``Span`` for each text, sorted by start offset, then recognizer order."""

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find(texts: pa.Array) -> pa.Array:
        spans = dict(scan_texts(texts, recognizers, min_score))
        return pa.array(
            [spans.get(row, []) for row in range(len(texts))], pa.list_(_SPAN_TYPE)
        )

    return find(text)


def redact_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span, or group of overlapping spans, in a text column with ``<KIND>``."""

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in scan_texts(texts, recognizers, min_score):
            redacted[row] = _replace(texts[row].as_py(), spans)
        return pa.array(redacted, pa.string())

    return F.coalesce(redact_or_null(text), text)


def scan_texts(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Iterator[tuple[int, list[Span]]]:
    """Yield the row index and spans of each text that contains PII. Runs on executors."""
    prefilter = "|".join(recognizer.cue for recognizer in recognizers)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(row_indices)
    masks = [
        pc.match_substring_regex(candidates, rec.cue).to_pylist() for rec in recognizers
    ]
    for row, text, *hits in zip(row_indices.to_pylist(), candidates, *masks):
        active_recognizers = [
            recognizer for recognizer, hit in zip(recognizers, hits) if hit
        ]
        if spans := _find_spans(text.as_py(), active_recognizers, min_score):
            yield row, spans


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.spans(text):
            if (
                span.base
                or span.score >= min_score
                and not all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def _replace(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
