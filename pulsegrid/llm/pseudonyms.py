"""Replace PII with keyed, format-preserving pseudonyms.

Each value is validated and ranked among all valid values of its format, and the rank is encrypted with a Feistel
permutation. Pseudonyms are therefore valid, collision-free and consistent across documents (for numbers, regardless
of punctuation), with no lookup table or shuffle. Anyone with the key can reverse the mapping. The value domains are
small, so this is pseudonymization, not anonymization.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import to_struct_array
from pulsegrid.llm.text import make_text_udf

FEISTEL_ROUNDS = 10

# Dates are permuted within their era: a period of this many years, aligned to 1900.
ERA_YEARS = 200

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "length": pa.int64(),
            "form": pa.string(),
        }
    )
)
_RESULT_TYPE = "text string, spans array<struct<kind: string, start: long, length: long, form: string>>"
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_DATE_FIELD = re.compile(r"\w+")


class Span(NamedTuple):
    """Zero-based location of a value, in code points. ``form`` is a date's format, e.g. ``{d} {month} {y}``."""

    kind: str
    start: int
    length: int
    form: str | None = None


@dataclass(frozen=True)
class FeistelCipher:
    """A family of keyed permutations, one per tweak and domain size. Set ``inverse`` to decrypt."""

    key: bytes
    inverse: bool = False

    def permute(self, number: int, domain_size: int, tweak: str) -> int:
        """Return the next number in a keyed cyclic order of ``range(domain_size)``, so no value maps to itself."""
        position = self._network(number, domain_size, tweak, backwards=False) + (
            -1 if self.inverse else 1
        )
        return self._network(position % domain_size, domain_size, tweak, backwards=True)

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list | None:
        """Permute a tuple within the Cartesian product of ``domains``. Return None if a field is outside its domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            if value not in domain:
                return None
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def permute_digits(self, digits: str, tweak: str) -> str:
        return f"{self.permute(int(digits), 10 ** len(digits), tweak):0{len(digits)}d}"

    def _network(
        self, number: int, domain_size: int, tweak: str, backwards: bool
    ) -> int:
        """Run the Feistel network on the smallest enclosing square domain, cycle-walking until back in range."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{domain_size:x}|".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d|%x" % (round_index, half))
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(number, modulus)
            for round_index in range(FEISTEL_ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            number = left * modulus + right
            if number < domain_size:
                return number


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII with pseudonyms, returning ``doc_id``, ``text``, ``n_replaced`` and ``spans`` for each input row.

    ``PII_TYPES`` lists the supported types. Invalid values, such as 30 February or a card number with a wrong check
    digit, are not replaced, but valid values that overlap them are. Only dates can change length, and spans refer to
    the output text. Texts are scanned in full regardless of length; null and empty texts are returned unchanged with
    no spans. Ids are passed through, and all other columns are ignored regardless of name.
    """
    return _rewrite_documents(docs, FeistelCipher(key), F.lit(None).cast("string"))


def reidentify(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. The output schema is the same.

    The result is exact if ``docs`` has a ``spans`` column. Otherwise values are detected again, which can give wrong
    results for ambiguous pseudonyms such as ``05/03/2011``.
    """
    known_spans = (
        F.to_json("spans") if "spans" in docs.columns else F.lit(None).cast("string")
    )
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True), known_spans)


def rewrite_text(
    text: str, cipher: FeistelCipher, known_spans: Iterable[Span] | None = None
) -> tuple[str, list[Span]]:
    """Permute all valid PII values, or only ``known_spans`` if given. Return the new text and its spans."""
    replacements = (
        _find_replacements(text, cipher)
        if known_spans is None
        else ((span, _permute_span(text, span, cipher)) for span in known_spans)
    )
    parts, spans, cursor, offset_shift = [], [], 0, 0
    for span, pseudonym in replacements:
        parts += [text[cursor : span.start], pseudonym]
        spans.append(
            span._replace(start=span.start + offset_shift, length=len(pseudonym))
        )
        cursor = span.start + span.length
        offset_shift = offset_shift + len(pseudonym) - span.length
    return "".join([*parts, text[cursor:]]), spans


def _find_replacements(text: str, cipher: FeistelCipher) -> Iterator[tuple[Span, str]]:
    """Yield ``(span, pseudonym)`` for the leftmost non-overlapping valid values.

    If a candidate fails validation, try shorter matches, other PII types and later start positions.
    """
    position = 0
    while candidate := _CANDIDATES.search(text, position):
        position = candidate.start() + 1
        for span in _iter_candidate_spans(text, candidate.start()):
            if pseudonym := _permute_span(text, span, cipher):
                yield span, pseudonym
                position = span.start + span.length
                break


def _iter_candidate_spans(text: str, start: int) -> Iterator[Span]:
    for pii_type, pattern in _PATTERNS.items():
        longest_match = pattern.match(text, start)
        for end in range(longest_match.end() if longest_match else start, start, -1):
            if _VALUE_END.match(text, end) and pattern.fullmatch(text, start, end):
                yield Span(
                    pii_type,
                    start,
                    end - start,
                    _infer_date_format(text[start:end]) if pii_type == "date" else None,
                )


def _permute_span(text: str, span: Span, cipher: FeistelCipher) -> str | None:
    value = text[span.start : span.start + span.length]
    permute = PII_TYPES[span.kind][1]
    return permute(value, cipher, span.form) if span.form else permute(value, cipher)


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, known_spans: Column
) -> DataFrame:
    if not cipher.key:
        raise ValueError("Pseudonyms need a key.")

    def rewrite_batch(texts: pa.Array, spans_json: pa.Array) -> pa.Array:
        """Rewrite a batch, returning null for unchanged texts to avoid serializing them back to the JVM."""
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            input_spans = (
                [Span(**span) for span in json.loads(spans_json[i].as_py())]
                if spans_json[i].is_valid
                else None
            )
            text, spans[i] = rewrite_text(texts[i].as_py(), cipher, input_spans)
            new_texts[i] = text if spans[i] else None
        return to_struct_array(
            text=pa.array(new_texts, pa.string()),
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
        )

    rewritten = docs.select(
        "doc_id",
        "text",
        make_text_udf(rewrite_batch, _RESULT_TYPE)("text", known_spans).alias("new"),
    )
    n_replaced = F.size("new.spans").cast("long")
    return rewritten.select(
        "doc_id",
        F.coalesce("new.text", "text").alias("text"),
        n_replaced.alias("n_replaced"),
        "new.spans",
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def luhn_check_digit(digits: str) -> str:
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a Luhn-valid card number, preserving the first digit because it identifies the card network."""
    digits = _extract_digits(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.permute_digits(digits[1:-1], f"card {digits[0]}")
    return _replace_digits(value, payload + luhn_check_digit(payload))


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the digits of a valid IBAN, preserving the country code and any letters in the bank code."""

    def compute_check_digits(iban: str) -> str:
        rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
        return f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02d}"

    digits = _extract_digits(value[4:])
    if not digits or compute_check_digits(value) != value[2:4]:
        return None
    iban = value[:4] + _replace_digits(
        value[4:], cipher.permute_digits(digits, f"iban {value[:2]}")
    )
    return iban[:2] + compute_check_digits(iban) + iban[4:]


def _permute_nanp_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a North American phone number. Area codes starting with 0 or 1 require ``+1`` or parentheses."""
    digits = _extract_digits(value)
    use_unassigned_area = digits[-10] in "01" and ("+" in value or "(" in value)
    fields = cipher.permute_fields(
        digits[-10:],
        ["01" if use_unassigned_area else "23456789", *[string.digits] * 9],
        "phone",
    )
    return fields and _replace_digits(value, [*digits[:-10], *fields])


def _permute_international_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving the first two digits (the country code or its prefix)."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    return _replace_digits(
        value, digits[:2] + cipher.permute_digits(digits[2:], f"phone {digits[:2]}")
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    fields = cipher.permute_fields(
        parts, [_SSN_AREAS, range(1, 100), range(1, 10_000)], "ssn"
    )
    return fields and "{:03d}-{:02d}-{:04d}".format(*fields)


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    domains = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    fields = cipher.permute_fields(
        [int(octet) for octet in octets], domains, f"ipv4 {[len(o) for o in octets]}"
    )
    return fields and ".".join(map(str, fields))


def _permute_date(value: str, cipher: FeistelCipher, form: str) -> str | None:
    """Permute a date within its era, independently of its format, and render the result in the same format."""
    fields = dict(zip(re.findall(r"{(\w+)", form), _DATE_FIELD.findall(value)))
    month_name = fields.get("month") or fields.get("mon")
    try:
        day = date(
            int(fields["y"]),
            _SHORT_MONTHS.index(month_name[:3]) + 1 if month_name else int(fields["m"]),
            int(fields["d"]),
        )
    except ValueError:
        return None
    start_year = day.year - (day.year - 1900) % ERA_YEARS
    era_start = date(max(start_year, MINYEAR), 1, 1)
    era_end = date(min(start_year + ERA_YEARS - 1, MAXYEAR), 12, 31)
    (ordinal,) = cipher.permute_fields(
        [day.toordinal()],
        [range(era_start.toordinal(), era_end.toordinal() + 1)],
        "date",
    )
    day = date.fromordinal(ordinal)
    month_name = _MONTHS[day.month - 1]
    return form.format(
        y=day.year, m=day.month, d=day.day, month=month_name, mon=month_name[:3]
    )


def _infer_date_format(value: str) -> str:
    """Infer the format template of a date string.

    When the year is last, a leading number is the month unless it exceeds 12 or is followed by a dot or a month name.
    Day and month are zero-padded if either has a leading zero, or if the date has no single-digit field and no spaces.
    """
    first, second, _ = fields = _DATE_FIELD.findall(value)
    if len(first) == 4 and first.isdigit():
        order = "ymd"
    else:
        order = (
            "dmy"
            if first.isdigit() and (second.isalpha() or "." in value or int(first) > 12)
            else "mdy"
        )
    parts = dict(zip(order, fields))
    zero_padded = (
        "0" in (parts["m"][0], parts["d"][0])
        or min(map(len, fields)) > 1
        and " " not in value
    )
    placeholders = {"y": "{y:04d}"} | {
        key: f"{{{key}:02d}}" if zero_padded else f"{{{key}}}" for key in "md"
    }
    if parts["m"].isalpha():
        placeholders["m"] = (
            "{month}"
            if len(parts["m"]) > 3 or parts["m"] == "May" and " " in value
            else "{mon}"
        )
    return _DATE_FIELD.sub("{}", value).format(*map(placeholders.get, order))


def _permute_email(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the letters and digits of the local part within their character classes, preserving the domain."""
    local_part, _, domain = value.partition("@")
    chars = [
        char.lower() if char.isascii() else char
        for char in local_part
        if char.isalnum()
    ]
    permuted_chars = iter(
        cipher.permute_fields(
            chars, [_alphabet(char) for char in chars], f"email {domain.lower()}"
        )
    )
    replacements = (
        (char, next(permuted_chars) if char.isalnum() else char) for char in local_part
    )
    local_part = "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in replacements
    )
    return f"{local_part}@{domain}" if chars else None


def _alphabet(char: str) -> Sequence[str]:
    """Return the characters in the same Unicode category and 128-code-point block, which usually share a script."""
    if char.isascii():
        return string.digits if char.isdigit() else string.ascii_lowercase
    block_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return [
        candidate
        for candidate in block_chars
        if unicodedata.category(candidate) == unicodedata.category(char)
    ]


# Year-first and year-last dates. The lookahead avoids matching the first group of a card number as a year.
_MONTH_NAME = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_FINAL_YEAR = r"[0-9]{4}(?!(?:[ -][0-9]{4,6}){2})"
_DATE_PATTERNS = (
    r"[0-9]{4}(?:(?:-[0-9]{1,2}){2}|(?:/[0-9]{1,2}){2})",
    r"(?:(?:[0-9]{1,2}/){2}|(?:[0-9]{1,2}\.){2}|(?:[0-9]{1,2}-){2})[0-9]{4}",
    rf"[0-9]{{1,2}}(?: {_MONTH_NAME} |-{_MONTH_NAME}-){_FINAL_YEAR}",
    rf"{_MONTH_NAME} [0-9]{{1,2}},? {_FINAL_YEAR}",
)

# Maps each PII type to its candidate regex and the function that validates and permutes a match.
PII_TYPES: dict[str, tuple[str, Callable[..., str | None]]] = {
    "email": (
        r"(?:(?a:\w)|(?<!\w)\w)[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _permute_card,
    ),
    "ipv4": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _permute_ipv4),
    "date": ("|".join(_DATE_PATTERNS), _permute_date),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}",
        _permute_nanp_phone,
    ),
    "world_phone": (
        r"\+[2-9][0-9]{0,14}(?: \([0-9]{1,4}\))?(?:[ -][0-9]{1,10}){0,5}",
        _permute_international_phone,
    ),
}

# A candidate must not be part of a longer ASCII word or decimal number, but may be adjacent to text in scripts
# written without spaces. A date may be followed by a time, as in ISO 8601.
_VALUE_END = re.compile(r"(?=T[0-9]{2}:)|(?!(?a:\w)|\.[0-9])")
_PATTERNS = {
    pii_type: re.compile(f"(?:{pattern})(?:{_VALUE_END.pattern})")
    for pii_type, (pattern, _) in PII_TYPES.items()
}
_CANDIDATES = re.compile(
    r"(?<!(?a:\w))(?<![0-9]\.)(?:"
    + "|".join(regex.pattern for regex in _PATTERNS.values())
    + ")"
)
