"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each ``replace`` function returns the pseudonym for a matched string, or None if the match is invalid.
Only the value is permuted, not its punctuation, so differently formatted occurrences of a value map
to the same pseudonymised value.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from swapmill.llm.feistel import FeistelCipher

DIGITS = string.digits
MONTHS = "January February March April May June July August September October November December".split()

# Only dates from 1900 to 2099 are recognised, and their pseudonyms stay in that range.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_DATE_PATTERNS = (
    r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    rf"(?P<day>\d\d?) (?P<month>{'|'.join(MONTHS)}) (?P<year>\d{{4}})",
    rf"(?P<month>{'|'.join(MONTHS)}) (?P<day>\d\d?), (?P<year>\d{{4}})",
)

# Valid area, group and serial numbers of a US social security number.
_SOCIAL_SECURITY_FIELDS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10000),
)
# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    pattern: str
    replace: Callable[[str, FeistelCipher], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _replace_matches(found: str, pattern: str, replacements: Iterable) -> str:
    """Replace each match of ``pattern`` in ``found`` with the next item of ``replacements``."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: str(next(replacement_iter)), found)


def _pseudonymise_card(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the leading network digit and recomputing the check digit."""
    digits = _extract_digits(found)
    if luhn_remainder(digits):
        return None
    permuted = cipher.permute_choices(
        digits[1:-1], [DIGITS] * (len(digits) - 2), f"card {digits[0]}"
    )
    payload = digits[0] + "".join(permuted)
    return _replace_matches(
        found, r"\d", payload + str(-luhn_remainder(payload + "0") % 10)
    )


def _pseudonymise_iban(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving its country and digit/letter layout and recomputing the check digits."""
    iban = found.replace(" ", "")
    if len(iban) < 15 or iban_remainder(iban) != 1:
        return None
    country, account = iban[:2], iban[4:]
    alphabets = [
        DIGITS if character in DIGITS else string.ascii_uppercase
        for character in account
    ]
    account = "".join(cipher.permute_choices(account, alphabets, f"iban {country}"))
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _replace_matches(found, r"\S", f"{country}{check_digits:02d}{account}")


def _pseudonymise_ssn(found: str, cipher: FeistelCipher) -> str | None:
    fields = [int(part) for part in found.split("-")]
    if not all(
        value in allowed for value, allowed in zip(fields, _SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_choices(fields, _SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _pseudonymise_phone(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving the first three digits of non-North American numbers.

    A valid North American area code or exchange starts with 2-9, and so does its pseudonym. An
    invalid one is probably a typo, so the number is still pseudonymised.
    """
    digits = _extract_digits(found)
    if not re.match(r"\+[2-9]", found):
        prefix = digits[:-10]
        alphabets = [DIGITS] * 10
        tweak = "phone"
        for position in (-10, -7):
            alphabets[position] = (
                DIGITS[2:] if digits[position] in DIGITS[2:] else DIGITS[:2]
            )
    elif 8 <= len(digits) <= 15:
        prefix = digits[:3]
        alphabets = [DIGITS] * (len(digits) - 3)
        tweak = f"phone {digits[:3]}"
    else:
        return None
    return _replace_matches(
        found,
        r"\d",
        [*prefix, *cipher.permute_choices(digits[len(prefix) :], alphabets, tweak)],
    )


def _pseudonymise_ip_address(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = found.split(".")
    values = [int(octet) for octet in octets]
    octet_ranges = [_OCTET_RANGES_BY_LENGTH[len(octet)] for octet in octets]
    if not all(value in allowed for value, allowed in zip(values, octet_ranges)):
        return None
    return ".".join(map(str, cipher.permute_choices(values, octet_ranges, "ip")))


def _pseudonymise_date(found: str, cipher: FeistelCipher) -> str | None:
    """Map a date to a valid date in the same format, zero-padded if day and month both had two digits."""
    fields = next(
        filter(None, (re.fullmatch(pattern, found) for pattern in _DATE_PATTERNS))
    ).groupdict()
    has_month_name = fields["month"] in MONTHS
    month = (
        MONTHS.index(fields["month"]) + 1 if has_month_name else int(fields["month"])
    )
    try:
        ordinal = date(int(fields["year"]), month, int(fields["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    new_date = date.fromordinal(
        *cipher.permute_choices([ordinal], [_DATE_ORDINALS], "date")
    )
    width = 2 if len(fields["day"]) == len(fields["month"]) == 2 else 1
    formatted_fields = {
        "year": new_date.year,
        "month": (
            MONTHS[new_date.month - 1]
            if has_month_name
            else f"{new_date.month:0{width}d}"
        ),
        "day": f"{new_date.day:0{width}d}",
    }
    return _replace_matches(found, r"\w+", (formatted_fields[name] for name in fields))


def _pseudonymise_email(found: str, cipher: FeistelCipher) -> str:
    """Permute the local part's ASCII letters and digits case-insensitively, preserving case and domain."""
    local_part, domain = found.split("@")
    characters = re.findall("[A-Za-z0-9]", local_part)
    alphabets = [
        DIGITS if character in DIGITS else string.ascii_lowercase
        for character in characters
    ]
    permuted = cipher.permute_choices(
        "".join(characters).lower(), alphabets, f"email {domain.lower()}"
    )
    case_restored = (
        new.upper() if old.isupper() else new for old, new in zip(characters, permuted)
    )
    return f"{_replace_matches(local_part, '[A-Za-z0-9]', case_restored)}@{domain}"


def _build_standalone_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns``, except inside a word or a longer number.

    A match may be followed by an ISO 8601 time.
    """
    return rf"(?<![0-9A-Za-z])(?<!\d[.-])(?:{'|'.join(patterns)})(?:(?=T\d)|(?![0-9A-Za-z]|[.-]\d))"


# Order matters: if several formats match at the same position, the first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"[\wÀ-ɏ.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "bank_account": PiiFormat(
        _build_standalone_pattern(
            r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?",
        ),
        _pseudonymise_iban,
    ),
    "card": PiiFormat(
        _build_standalone_pattern(
            r"[2-6]\d{12,18}",
            r"[2-6]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{5}",
        ),
        _pseudonymise_card,
    ),
    "social_security": PiiFormat(
        _build_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn
    ),
    "phone": PiiFormat(
        _build_standalone_pattern(
            r"(?:\+?1[ .-])?\(\d{3}\) ?\d{3}[ .-]\d{4}",
            r"(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}",
            r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}",
            r"\+[2-9](?:[ -]?\d){7,14}",
        ),
        _pseudonymise_phone,
    ),
    "ip_address": PiiFormat(
        _build_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ip_address
    ),
    "date": PiiFormat(
        _build_standalone_pattern(
            *(re.sub(r"P<\w+>", ":", pattern) for pattern in _DATE_PATTERNS)
        ),
        _pseudonymise_date,
    ),
}
