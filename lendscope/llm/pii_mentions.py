"""Extract known-format identifiers and other PII candidates from a single text."""

import re
import string
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
MIN_CANDIDATE_LENGTH = 6

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only at a number's first digit finds the same addresses without rescanning long numbers.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Match AWS access key ids by their documented prefixes.
_ACCESS_KEY = re.compile(r"A[KS]IA[0-9A-Z]{16}")
_PREFILTER = re.compile(f"[0-9@]|{_ACCESS_KEY.pattern}")

# Match digit groups, tokens containing a digit or an at sign, and access key ids.
_CANDIDATE = re.compile(
    r"(?<![\w.%+@-])"
    r"(?:\(?[0-9]{1,5}\)?(?:[ .-][0-9]{2,8})+(?![\w@])|(?=[A-Za-z._%+-]*+[0-9@])[\w.%+@-]*\w"
    rf"|{_ACCESS_KEY.pattern}\b)"
)

# Generated keys alternate between letters and digits far more often than names or numbers do.
_RUNS = re.compile(r"[0-9]+|[A-Za-z]+")
_MIN_SECRET_RUNS = 12

_WORD = re.compile(r"\w+")
_CONTEXT_CHARACTERS = 80
_MIN_CUE_LENGTH = 4


class Mention(NamedTuple):
    """A text span in code point offsets; ``kind`` is None unless it matches a known format."""

    start: int
    end: int
    kind: str | None


def find_mentions(
    text: str, min_length: int = MIN_CANDIDATE_LENGTH
) -> list[tuple[Mention, list[str]]]:
    """Return the seeds and the candidates that overlap no seed, each with its context patterns."""
    if not _PREFILTER.search(text):
        return []
    seeds = sorted(find_seeds(text))
    gap_starts = [0, *accumulate((seed.end for seed in seeds), max)]
    gaps = zip(gap_starts, [*(seed.start for seed in seeds), len(text)])
    candidates = [
        Mention(*match.span(), None)
        for start, end in gaps
        for match in _CANDIDATE.finditer(text, start, end)
        if len(match[0]) >= min_length
    ]
    mentions = sorted(seeds + candidates, key=lambda mention: mention.start)
    padded = [Mention(0, 0, None), *mentions, Mention(len(text), len(text), None)]
    contexts = [text[left.end : right.start] for left, right in pairwise(padded)]
    return [
        (mention, _context_patterns(*pair))
        for mention, pair in zip(mentions, pairwise(contexts))
    ]


def find_seeds(text: str) -> Iterator[Mention]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, in linear time."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Mention(*match.span(), "ip")
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Mention(*match.span(), "card")
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            yield Mention(*match.span(), "phone")


def looks_like_secret(value: str) -> bool:
    """Return whether a candidate is recognisable as a key or token from its format alone."""
    is_random = value.isalnum() and len(_RUNS.findall(value)) >= _MIN_SECRET_RUNS
    return is_random or bool(_ACCESS_KEY.fullmatch(value))


def shape_of(value: str) -> str:
    """Return a value's format signature: its length, its symbols and whether it has letters."""
    classes = {"a" if character.isalpha() else character for character in set(value)}
    return f"{len(value)}:{''.join(sorted(classes - set(string.digits)))}"


def _find_emails(text: str) -> Iterator[Mention]:
    """Match each domain, then scan left for the local part, stopping at the previous address."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _context_patterns(before: str, after: str) -> list[str]:
    """Build patterns from the words around a mention, with ``*`` in place of the mention.

    Context windows containing only short words are skipped as uninformative.
    """
    before = before[-_CONTEXT_CHARACTERS:].lower()
    left = _WORD.findall(before)
    right = _WORD.findall(after[:_CONTEXT_CHARACTERS].lower())
    windows = [
        [*left[len(left) - num_left :], "*", *right[:num_right]]
        for num_left, num_right in ((3, 0), (2, 0), (1, 1), (0, 2))
        if num_left <= len(left) and num_right <= len(right)
    ]
    patterns = [
        " ".join(words) for words in windows if max(map(len, words)) >= _MIN_CUE_LENGTH
    ]
    if left and before.rstrip(" \"'").endswith((":", "=")):
        patterns.append(f"{left[-1]}: *")
    return patterns
