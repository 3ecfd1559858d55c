"""Detection, validation and format-preserving pseudonymisation of personal identifiers (PII).

Each pseudonymiser returns ``None`` for a match that fails validation. Its output passes the same validation.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

from gatehouse.llm.feistel import FeistelPermutation

MONTHS = "January February March April May June July August September October November December".split()
# Letters permuted in an email local part: basic Latin, accented Latin, Greek and Cyrillic. Each has one uppercase form.
LOWERCASE_ALPHABETS = (
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Documented key prefixes of cloud, code-hosting, payment and chat services, mapped to the pattern of the key body.
ACCESS_KEY_PATTERNS = {
    "A[KS]IA": r"[A-Z\d]{16}",
    "AIza": r"[\w-]{35}",
    "gh[oprsu]_": r"[A-Za-z\d]{36}",
    "github_pat_": r"\w{82}",
    "glpat-": r"[\w-]{20}",
    "[rs]k_(?:live|test)_": r"[A-Za-z\d]{24,}",
    "xox[abprs]-": r"[A-Za-z\d-]{20,}",
}
# Country codes by IBAN length. The length check is skipped for unlisted countries.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

_KEY_PREFIX_PATTERN = re.compile("|".join(ACCESS_KEY_PATTERNS))
_ACCESS_KEY_PATTERN = rf"(?:{'|'.join(prefix + body for prefix, body in ACCESS_KEY_PATTERNS.items())})(?![\w-])"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Days and months are permuted within these ranges, which preserves their width and keeps unambiguous dates unambiguous.
_DAY_CLASSES = (range(1, 10), range(10, 13), range(13, 32))
_MONTH_CLASSES = (range(1, 10), range(10, 13))
_IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}
_VALID_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")
_LOWERCASE_TABLE = str.maketrans(
    "".join(LOWERCASE_ALPHABETS).upper(), "".join(LOWERCASE_ALPHABETS)
)
_HEX_ALPHABETS = (digits + "abcdef", digits + "ABCDEF")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, new_digits: Iterable[str]) -> str:
    """Replace the digits in ``text`` with ``new_digits``, preserving separators."""
    digit_iter = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), text)


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to ``payload``."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _pseudonymise_card(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymise a card number, preserving each four-digit group's contribution to the Luhn checksum.

    This prevents the pseudonym from forming a new valid card number with adjacent digits.
    """
    number = _extract_digits(text)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    groups = [
        number[max(end - 4, 0) : end] for end in reversed(range(len(number), 0, -4))
    ]
    residues = [
        (int(group[-1]) - int(luhn_check_digit(group[:-1]))) % 10 for group in groups
    ]
    digit_iter = iter(
        permute.of_text(
            "".join(group[:-1] for group in groups), [digits], f"card {residues}"
        )
    )
    payloads = ["".join(next(digit_iter) for _ in group[:-1]) for group in groups]
    new_groups = (
        f"{payload}{(int(luhn_check_digit(payload)) + residue) % 10}"
        for payload, residue in zip(payloads, residues)
    )
    return _replace_digits(text, "".join(new_groups))


def iban_check_digits(iban: str) -> str:
    """Compute the two mod-97 check digits that follow the country code."""
    rearranged = iban[4:].replace(" ", "") + iban[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}"


def _pseudonymise_iban(text: str, permute: FeistelPermutation) -> str | None:
    length = len(text.replace(" ", ""))
    if (
        length != _IBAN_LENGTHS.get(text[:2], length)
        or iban_check_digits(text) != text[2:4]
    ):
        return None
    account = permute.of_text(text[4:], [digits], "iban")
    return text[:2] + iban_check_digits(text[:4] + account) + account


def _pseudonymise_ssn(text: str, permute: FeistelPermutation) -> str | None:
    return (
        permute.of_text(text, [digits], "ssn", _VALID_SSN_PATTERN.match)
        if _VALID_SSN_PATTERN.match(text)
        else None
    )


def _pseudonymise_nino(text: str, permute: FeistelPermutation) -> str:
    return permute.of_text(text, [digits], f"nino {text[:2].upper()}")


def _pseudonymise_phone(text: str, permute: FeistelPermutation) -> str | None:
    """Permute only the last ten digits, so a number maps consistently with or without its country or trunk prefix."""
    number = _extract_digits(text)
    if not 9 <= len(number) <= 15:
        return None
    prefix_length = max(len(number) - 10, int(text.startswith("+")))
    return _replace_digits(
        text,
        number[:prefix_length]
        + permute.of_text(number[prefix_length:], [digits], "phone"),
    )


def _pseudonymise_ipv6(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymise an IPv6 address, preserving its first group, leading zeros and letter case.

    All notations of an address therefore map to the same pseudonymised address.
    """
    try:
        first_group, *groups = IPv6Address(text).exploded.split(":")
    except ValueError:
        return None
    stripped_groups = [group.lstrip("0") for group in groups]
    alphabets = [
        "abcdef" if char.isalpha() else digits[i == 0 :]
        for group in stripped_groups
        for i, char in enumerate(group)
    ]
    char_iter = iter(
        permute.of_symbols(
            "".join(stripped_groups),
            alphabets,
            f"ip {first_group} {list(map(len, stripped_groups))}",
        )
    )

    def replace_group(match: re.Match) -> str:
        return "".join(
            next(char_iter).upper() if char.isupper() else next(char_iter)
            for char in match[0]
        )

    return (
        text[:4] + re.sub("[^:0][^:]*", replace_group, text[4:]) if alphabets else None
    )


def _pseudonymise_ipv4(text: str, permute: FeistelPermutation) -> str | None:
    if ":" in text:
        return _pseudonymise_ipv6(text, permute)
    octets = [int(part) for part in text.split(".")]
    ranges = [_OCTETS_BY_WIDTH[len(part)] for part in text.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, permute.of_symbols(octets, ranges, "ip")))


def _is_valid_date(year: int, month: int, day: int) -> bool:
    try:
        return FIRST_DAY <= date(year, month, day) <= LAST_DAY
    except ValueError:
        return False


def _pseudonymise_date(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymise a date consistently across formats. Ambiguous numeric dates are parsed day first."""
    parts = re.findall(r"\w+", text)
    numbers = [
        MONTHS.index(part) + 1 if part in MONTHS else int(part) for part in parts
    ]
    field_order = (
        "ymd"
        if len(parts[2]) < 4
        else "mdy" if parts[0] in MONTHS or numbers[1] > 12 else "dmy"
    )
    fields = _, month, day = [numbers[field_order.index(field)] for field in "ymd"]
    if not _is_valid_date(*fields):
        return None
    ranges = [
        range(FIRST_DAY.year, LAST_DAY.year + 1),
        next(months for months in _MONTH_CLASSES if month in months),
        next(days for days in _DAY_CLASSES if day in days),
    ]
    while not _is_valid_date(
        *(fields := permute.of_symbols(fields, ranges, f"date {ranges}"))
    ):
        pass
    field_iter = (fields["ymd".index(field)] for field in field_order)

    def replace_field(match: re.Match) -> str:
        return (
            MONTHS[next(field_iter) - 1]
            if match[0] in MONTHS
            else str(next(field_iter)).zfill(len(match[0]))
        )

    return re.sub(r"\w+", replace_field, text)


def _pseudonymise_email(text: str, permute: FeistelPermutation) -> str:
    """Permute the local part and preserve the domain. Case variants get the same pseudonym, apart from case."""
    local_part, domain = text.split("@")
    permuted = permute.of_text(
        local_part.translate(_LOWERCASE_TABLE),
        [digits, *LOWERCASE_ALPHABETS],
        f"email {domain.lower()}",
    )
    return (
        "".join(
            new.upper() if ord(old) in _LOWERCASE_TABLE else new
            for old, new in zip(local_part, permuted)
        )
        + "@"
        + domain
    )


def _pseudonymise_secret(text: str, permute: FeistelPermutation) -> str:
    def infer_alphabets(value: str) -> list[str]:
        hex_alphabets = [
            alphabet for alphabet in _HEX_ALPHABETS if set(value) <= set(alphabet)
        ]
        return (
            hex_alphabets
            if len(hex_alphabets) == 1
            else [digits, ascii_lowercase, ascii_uppercase]
        )

    def has_same_format(value: str) -> bool:
        return infer_alphabets(value) == infer_alphabets(text) and not re.match(
            _ACCESS_KEY_PATTERN, value
        )

    return permute.of_text(text, infer_alphabets(text), "secret", has_same_format)


def _pseudonymise_access_key(text: str, permute: FeistelPermutation) -> str:
    """Permute the key body and preserve the prefix, so the pseudonym still matches the same service's key format."""
    prefix = _KEY_PREFIX_PATTERN.match(text)[0]
    return prefix + permute.of_text(
        text[len(prefix) :], [digits, ascii_lowercase, ascii_uppercase], f"key {prefix}"
    )


# Identifier type -> (pattern, pseudonymiser), in order of precedence. The group named after the type captures the value.
IDENTIFIER_TYPES: dict[
    str, tuple[str, Callable[[str, FeistelPermutation], str | None]]
] = {
    "email": (
        r"(?u:(?<![\w.%+-])[.%+-]*(?P<email>\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,}))",
        _pseudonymise_email,
    ),
    "access_key": (rf"(?P<access_key>{_ACCESS_KEY_PATTERN})", _pseudonymise_access_key),
    "secret": (
        rf"(?i:token|secret|password|key)[\"']? ?[:=] ?[\"']?(?!{_ACCESS_KEY_PATTERN})(?P<secret>(?=[\w-]*\d)[\w-]{{16,}})",
        _pseudonymise_secret,
    ),
    "iban": (
        r"(?P<iban>[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?))",
        _pseudonymise_iban,
    ),
    "nino": (
        r"(?P<nino>(?i:[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?:\d{6}| \d\d \d\d \d\d )[A-D]))",
        _pseudonymise_nino,
    ),
    "card": (
        r"(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _pseudonymise_card,
    ),
    "ip_address": (
        r"(?<!\d\.)(?P<ip_address>\d{1,3}(?:\.\d{1,3}){3}"
        r"|(?i:(?<![\da-f:]:)(?:[23][\da-f]{3}|f[c-e][\da-f]{2})(?::[\da-f]{0,4}){2,7}))(?!\.\d)",
        _pseudonymise_ipv4,
    ),
    "ssn": (r"(?P<ssn>\d{3}-\d{2}-\d{4})", _pseudonymise_ssn),
    "phone": (
        r"(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ -]?\d){8,14}(?![./-]\d)|(?!\d{4}(?: \d{4}){4})0\d{2,4} \d{3,4} ?\d{3,4})",
        _pseudonymise_phone,
    ),
    "date": (
        r"(?P<date>\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d\.\d\d\.\d{4}"
        rf"|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}})",
        _pseudonymise_date,
    ),
}
# Every identifier contains a match for this pattern, so text without one can be skipped.
PREFILTER_PATTERN = f"[0-9@]|:[a-fA-F:]|{_KEY_PREFIX_PATTERN.pattern}"


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` to reject matches adjacent to a letter or digit, except for the time suffix after a date."""
    return re.compile(
        rf"(?<![A-Za-z\d])(?:{pattern})(?:(?![A-Za-z\d])|(?=T\d\d:))", re.ASCII
    )


_ANY_IDENTIFIER_PATTERN = _compile_with_boundaries(
    "|".join(pattern for pattern, _ in IDENTIFIER_TYPES.values())
)
_PATTERNS_BY_TYPE = {
    id_type: _compile_with_boundaries(pattern)
    for id_type, (pattern, _) in IDENTIFIER_TYPES.items()
}


def find_pseudonyms(
    text: str, permute: FeistelPermutation
) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(type, start, end, pseudonym)`` for each valid identifier, from left to right.

    An invalid match never masks a valid one: the scan tries shorter matches, then other types, then the next position.
    """
    position = 0
    while candidate := _ANY_IDENTIFIER_PATTERN.search(text, position):
        position = candidate.start() + 1
        for id_type, match in _iter_candidate_matches(text, candidate.start()):
            if (
                pseudonym := IDENTIFIER_TYPES[id_type][1](match[id_type], permute)
            ) is not None:
                yield id_type, *match.span(id_type), pseudonym
                position = match.end()
                break


def _iter_candidate_matches(text: str, start: int) -> Iterator[tuple[str, re.Match]]:
    for id_type, pattern in _PATTERNS_BY_TYPE.items():
        end = len(text)
        while end > start and (match := pattern.match(text, start, end)):
            yield id_type, match
            end = max(text.rfind(separator, start, match.end()) for separator in " :")
