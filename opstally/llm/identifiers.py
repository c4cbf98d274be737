"""Extract personal identifier (PII) mentions and their surrounding context from a text."""

import re
from collections.abc import Iterator

from opstally.llm.spans import Span

SEED_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds anchor each match attempt to the start of a token, which keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Ambiguous formats that can only be classified as PII from their context.
_CANDIDATE = re.compile(
    r"""(?<![\w@.+-])(?:
        [\w.+-]++ (?:\ ?[\[(]at[\])]\ ?|\ at\ ) [\w-]++
            (?:(?:\ ?[\[(]dot[\])]\ ?|\ dot\ ) [\w-]++)+          # a spelled-out address
      | \+?\(?[0-9] (?:[\ ().-]{0,2}[0-9]){5,30} (?![\w@])        # a number, perhaps in groups
      | (?=[\w.:+-]{0,64}[0-9@]) [\w@][\w@.:+-]{4,126}\w (?!\w)   # a code or a handle
    )""",
    re.VERBOSE,
)
# Relaxed patterns used to infer which seed kind a candidate resembles.
_FORMS = re.compile(
    r"""(?P<email> .*(?:@|[ \[(]at[ \])]).* )
      | (?P<ip> [0-9]{1,3}(?:\.[0-9]{1,3}){3} | (?i:[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}) )
      | (?P<card> [0-9](?:[ .-]{0,2}[0-9]){13,18} )
      | (?P<phone> [+ ().0-9-]+ )""",
    re.VERBOSE,
)
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS = 48


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_seed_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    matches = {
        "email": _find_emails(text),
        "ip": (match for match in _IP.finditer(text) if _is_ip(match[0])),
        "card": (match for match in _CARD.finditer(text) if _is_card(match[0])),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in SEED_KINDS for match in matches[kind]]


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns surrounding a mention, such as ``me at <>``."""

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_WORD.findall(re.sub("[0-9]+", "0", context.lower()))

    before = tokenize(text[max(0, start - _CONTEXT_CHARS) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARS])
    windows = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return sorted(
        {" ".join([*left, "<>", *right]) for left, right in windows if left or right}
    )


def infer_seed_kind(value: str) -> str | None:
    """Return the seed kind that ``value`` resembles, or None."""
    match = _FORMS.fullmatch(value)
    return match.lastgroup if match else None


MENTIONS_SCHEMA = (
    "array<struct<kind string, start int, end int, value string, patterns array<string>,"
    " form string>>"
)


def mentions(text: str) -> list[tuple]:
    """Return seed mentions, plus candidates (with a null kind) that do not overlap any seed."""
    if not _DIGIT_OR_AT.search(text) and "dot" not in text:
        return []
    seeds = find_seed_spans(text)
    seed_mask = bytearray(len(text))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    candidate_spans = (match.span() for match in _CANDIDATE.finditer(text))
    candidates = [
        (None, start, end)
        for start, end in candidate_spans
        if not any(seed_mask[start:end])
    ]

    def build_record(kind: str | None, start: int, end: int) -> tuple:
        value = text[start:end].lower()
        return (
            kind,
            start,
            end,
            value,
            extract_context_patterns(text, start, end),
            kind or infer_seed_kind(value),
        )

    return [build_record(*mention) for mention in [*seeds, *candidates]]
