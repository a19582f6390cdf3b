"""Parsers that expand an anchor into a candidate PII span and validate it.

Each parser takes the lowercased text, the anchor's offsets and ``floor``, the end of its previous result. It
returns the offsets of the candidate and whether it is valid, or ``None`` if the text does not match its format.
Substrings of a candidate that fails validation are not retried.
"""

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = DIGITS | _LETTERS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'*+=:")
_IPV6_CHARS = DIGITS | set("abcdef:")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class ParseResult(NamedTuple):
    """The span a parser consumed, as code point offsets with ``end`` exclusive."""

    start: int
    end: int
    is_valid: bool = True


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address: a local part before the anchor and at least two domain labels after it."""
    span_start = _scan_backward(text, start, floor, _EMAIL_LOCAL_CHARS)
    labels, span_end = _parse_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        ParseResult(span_start, span_end)
        if span_start < start and len(labels) > 1
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse four dot-separated octets. Valid if none exceeds 255."""
    span_start = _scan_backward(text, start, floor, DIGITS)
    parts, span_end = _parse_groups(text, span_start, DIGITS, ".", most=4)
    if len(parts) < 4:
        return None
    octets = [part.lstrip("0") for part in parts]
    return ParseResult(
        span_start, span_end, all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse digit groups separated by single spaces or hyphens. Valid with 16 to 19 digits that pass the Luhn check."""
    groups, span_end = _parse_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(
        start, span_end, 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number from its plus sign to its last digit. Valid with 8 to 15 digits."""
    number = text[start : _scan_forward(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return ParseResult(
        start, start + len(number), 8 <= sum(char in DIGITS for char in number) <= 15
    )


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the credentials between a URL's scheme and the at-sign before its host."""
    span_end = _scan_forward(text, end, _USER_INFO_CHARS)
    return (
        ParseResult(end, span_end)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse hex groups and colons. Valid if they form a standalone IPv6 address with at least three groups."""
    span_start = _scan_backward(text, start, floor, _IPV6_CHARS)
    span_end = _scan_forward(text, end, _IPV6_CHARS)
    address = text[span_start:span_end]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(
        span_start,
        span_end,
        _has_token_boundaries(text, span_start, span_end)
        and sum(map(bool, address.split(":"))) >= 3,
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN after a keyword: the longest run of groups with 15 to 34 characters and valid check digits."""
    span_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    groups, _ = _parse_groups(text, span_start, _ALPHANUMERIC, " ", most=9)
    for num_groups in range(len(groups), 0, -1):
        code = "".join(groups[:num_groups])
        if (
            15 <= len(code) <= 34
            and code[:2].isalpha()
            and code[2:4].isdigit()
            and _passes_mod_97(code)
        ):
            return ParseResult(span_start, span_start + len(code) + num_groups - 1)
    return None


def account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an account number after a keyword. Valid with 6 to 18 digits."""
    span_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    groups, span_end = _parse_groups(text, span_start, DIGITS, " -")
    return (
        ParseResult(span_start, span_end, 6 <= sum(map(len, groups)) <= 18)
        if groups
        else None
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the value assigned to a keyword. Valid with at least 8 characters, including a digit."""
    span_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    if not {":", "="} & set(text[end:span_start]):
        return None
    span_end = _scan_forward(text, span_start, _SECRET_CHARS)
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start >= 8 and not DIGITS.isdisjoint(text[span_start:span_end]),
    )


def access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a token that starts with the anchor. Valid with exactly 20 characters, including a digit."""
    span_end = _scan_forward(text, end, _ALPHANUMERIC)
    has_digit = not DIGITS.isdisjoint(text[start:span_end])
    return ParseResult(
        start,
        span_end,
        span_end - start == 20
        and has_digit
        and _has_token_boundaries(text, start, span_end),
    )


def is_whole_word(text: str, start: int, end: int) -> bool:
    """Return whether the span has no adjacent letter on either side, as required for keyword anchors."""
    return not (text[start - 1 : start].isalpha() or text[end : end + 1].isalpha())


def _has_token_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _scan_forward(text: str, position: int, chars: frozenset[str]) -> int:
    while position < len(text) and text[position] in chars:
        position += 1
    return position


def _scan_backward(text: str, position: int, floor: int, chars: frozenset[str]) -> int:
    while position > floor and text[position - 1] in chars:
        position -= 1
    return position


def _parse_groups(
    text: str,
    start: int,
    chars: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of ``chars`` delimited by single separators, and the end offset of the last run."""
    groups, end = [], start
    while (
        len(groups) != most and (run_end := _scan_forward(text, start, chars)) > start
    ):
        groups.append(text[start:run_end])
        start, end = run_end + 1, run_end
        if not text.startswith(tuple(separators), end):
            break
    return groups, end


def _passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(code: str) -> bool:
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
