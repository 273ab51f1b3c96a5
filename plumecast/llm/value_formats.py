"""Detection patterns, validation and format-preserving pseudonymization for each kind of PII."""

import string
from calendar import monthrange
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    try_to_date,
    unhex,
    when,
    zip_with,
)

from plumecast.functions.arrays import head, let, tail

# Encrypts digits with the given radices.
Cipher = Callable[[Column, Column], Column]

# Countries in the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_DATE_FORMATS = "yyyy-MM-dd yyyy/MM/dd dd.MM.yyyy dd/MM/yyyy MM/dd/yyyy d.M.yyyy d/M/yyyy M/d/yyyy".split()
_FIRST_YEAR, _YEARS, _LEAP_DAYS = 1900, 200, 49
# Days of a non-leap year, encoded as 100 * month + day, in three classes: unambiguous (day > 12), symmetric
# (day == month) and ambiguous (the earlier of each pair of dates related by swapping day and month).
_UNAMBIGUOUS_DAYS = [
    100 * month + day
    for month in range(1, 13)
    for day in range(13, monthrange(_FIRST_YEAR, month)[1] + 1)
]
_SYMMETRIC_DAYS = [101 * month for month in range(1, 13)]
_AMBIGUOUS_DAYS = [100 * month + day for month, day in combinations(range(1, 13), 2)]

_SCRIPT_BLOCK = 128


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<long>")


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of `value` with `digits`, in order."""
    return _interleave(split(value, "[0-9]"), digits.cast("array<string>"))


def _encrypt_digits(digits: Column, cipher: Cipher) -> Column:
    return cipher(digits, array_repeat(lit(10), size(digits)))


def _luhn_digit(digits: Column) -> Column:
    weighted = transform(
        reverse(digits),
        lambda d, i: when((i % 2 == 0) & (d < 9), 2 * d % 9).otherwise(d),
    )
    return pmod(
        -aggregate(weighted, lit(0).cast("long"), lambda total, digit: total + digit),
        lit(10),
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the first (industry) digit and recomputing the Luhn check digit."""

    def replace(digits: Column) -> Column:
        body = concat(
            head(digits, 1),
            _encrypt_digits(F.slice(digits, 2, size(digits) - 2), cipher),
        )
        is_valid = _luhn_digit(head(digits, size(digits) - 1)) == element_at(digits, -1)
        return when(
            is_valid,
            _replace_digits(
                value, let(body, lambda new: array_append(new, _luhn_digit(new)))
            ),
        )

    return let(_extract_digits(value), replace)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and all letters and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = substring(value, 5, 64)

    def build_iban(account: Column) -> Column:
        characters = regexp_extract_all(
            concat(account, country, lit("00")), lit("[0-9A-Z]"), 0
        )
        numbers = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    is_valid = (build_iban(account) == value) & (size(_extract_digits(account)) >= 2)
    return when(
        is_valid,
        let(
            _replace_digits(account, _encrypt_digits(_extract_digits(account), cipher)),
            build_iban,
        ),
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN. Area numbers range from 001 to 899, excluding 666; group and serial numbers start at 1."""

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + when(new[0] < 665, 1).otherwise(2),
            new[1] + 1,
            new[2] + 1,
        )

    def replace(parts: Column) -> Column:
        area = parts[0]
        digits = array(
            area - when(area < 666, 1).otherwise(2), parts[1] - 1, parts[2] - 1
        )
        is_valid = (array_min(parts) > 0) & (area != 666) & (area < 900)
        return when(is_valid, let(cipher(digits, lit([898, 99, 9999])), format_ssn))

    return let(split(value, "-").cast("array<long>"), replace)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving the country code after a plus sign: 1, 7, or otherwise two digits."""
    prefix_length = (
        when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2).otherwise(0)
    )

    def replace(digits: Column) -> Column:
        new_digits = concat(
            head(digits, prefix_length),
            _encrypt_digits(tail(digits, prefix_length), cipher),
        )
        return when(size(digits).between(8, 15), _replace_digits(value, new_digits))

    return let(_extract_digits(value), replace)


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def map_by_width(octets: Column, one: int, two: int, three: int) -> Column:
        return transform(
            octets,
            lambda octet: when(octet < 10, one).when(octet < 100, two).otherwise(three),
        )

    def replace(octets: Column) -> Column:
        minima = map_by_width(octets, 0, 10, 100)
        encrypted = cipher(
            zip_with(octets, minima, lambda octet, low: octet - low),
            map_by_width(octets, 10, 90, 156),
        )
        new_octets = zip_with(
            encrypted, minima, lambda digit, low: (digit + low).cast("string")
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<long>"), replace)


def _permute_date(date: Column, cipher: Cipher) -> Column:
    """Permute the dates from 1900 to 2099 consistently under both day-first and month-first parsing.

    Each of the three day classes is permuted separately, and dates related by swapping day and month stay related.
    A pseudonym therefore reveals whether the day is greater than 12 or equal to the month.
    """
    year = F.year(date) - _FIRST_YEAR
    month = F.month(date)
    day = F.day(date)
    unambiguous, symmetric, ambiguous = (
        expr(f"array{tuple(days)}")
        for days in (_UNAMBIGUOUS_DAYS, _SYMMETRIC_DAYS, _AMBIGUOUS_DAYS)
    )

    def permute_in_class(days: Column) -> Column:
        domain_size = size(days) * _YEARS
        max_index = domain_size - 1 + when(day > 12, _LEAP_DAYS).otherwise(0)
        position = (
            array_position(days, 100 * least(month, day) + greatest(month, day)) - 1
        )
        index = when(position >= 0, position * _YEARS + year).otherwise(
            domain_size + floor(year / 4) - 1
        )

        # Leap days are indexed outside the cipher's domain. Reversing the indices between two rounds mixes them in.
        def apply_round(old: Column, _: Column) -> Column:
            digits = cipher(
                array(floor(old / _YEARS), old % _YEARS), array(size(days), lit(_YEARS))
            )
            return max_index - when(
                old < domain_size, let(digits, lambda new: new[0] * _YEARS + new[1])
            ).otherwise(old)

        def index_to_date(new_index: Column) -> Column:
            mmdd = coalesce(get(days, (new_index / _YEARS).cast("int")), lit(229))
            should_swap = (day <= 12) & (
                (day < month) != ((index + new_index) % 2 == 1)
            )
            mmdd = when(should_swap, mmdd % 100 * 100 + floor(mmdd / 100)).otherwise(
                mmdd
            )
            new_year = when(new_index < domain_size, new_index % _YEARS).otherwise(
                4 * (new_index - domain_size + 1)
            )
            return make_date(
                *(
                    part.cast("int")
                    for part in (new_year + _FIRST_YEAR, mmdd / 100, mmdd % 100)
                )
            )

        return let(
            max_index - aggregate(lit([1, 2]), index, apply_round), index_to_date
        )

    days = (
        when(day > 12, unambiguous).when(day == month, symmetric).otherwise(ambiguous)
    )
    return when(year.between(0, _YEARS - 1), let(days, permute_in_class))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a valid date from 1900 to 2099, using the first format that parses the value for the output."""

    def replace(parsed: Column) -> Column:
        def format_date(date: Column) -> Column:
            formats = enumerate(_DATE_FORMATS)
            return coalesce(
                *(
                    when(parsed[i].isNotNull(), date_format(date, fmt))
                    for i, fmt in formats
                )
            )

        return let(
            let(
                get(array_compact(parsed), 0), lambda date: _permute_date(date, cipher)
            ),
            format_date,
        )

    return let(array(*(try_to_date(value, fmt) for fmt in _DATE_FORMATS)), replace)


def _alphabet(letter: Column) -> Column:
    """Return the characters in the same category and code point block (and thus script) as a letter or digit."""

    def select_by_category(lower: str, upper: str, digit: str, other: str) -> Column:
        cased = when(letter.rlike(r"\p{Ll}"), lower).when(
            letter.rlike(r"\p{Lu}"), upper
        )
        return cased.when(letter.rlike(r"\p{N}"), digit).otherwise(other)

    start = F.ascii(letter).bitwiseAND(-_SCRIPT_BLOCK)
    codes = transform(
        sequence(start, start + _SCRIPT_BLOCK - 1),
        lambda code: lpad(F.hex(code), 8, "0"),
    )
    block = decode(unhex(array_join(codes, "")), "UTF-32")
    exclude_pattern = select_by_category(
        r"\P{Ll}", r"\P{Lu}", r"\P{N}", r"[\P{L}\p{Ll}\p{Lu}]"
    )
    ascii_alphabet = select_by_category(
        string.ascii_lowercase, string.ascii_uppercase, string.digits, ""
    )
    return when(start == 0, ascii_alphabet).otherwise(
        regexp_replace(block, exclude_pattern, lit(""))
    )


def _pseudonymize_email_local_part(name: Column, cipher: Cipher) -> Column:
    """Encrypt the letters and digits before the @ within their `_alphabet`, preserving all other characters."""
    alphanumeric = r"[\p{L}\p{N}]"

    def replace(letters: Column) -> Column:
        def encrypt_letters(alphabets: Column) -> Column:
            digits = zip_with(
                letters,
                alphabets,
                lambda letter, alphabet: F.position(letter, alphabet) - 1,
            )
            encrypted = cipher(
                digits, transform(alphabets, lambda alphabet: F.length(alphabet))
            )
            new_letters = zip_with(
                encrypted,
                alphabets,
                lambda i, alphabet: substr(alphabet, i.cast("int") + 1, lit(1)),
            )
            return _interleave(split(name, alphanumeric), new_letters)

        return when(
            size(letters) > 0, let(transform(letters, _alphabet), encrypt_letters)
        )

    return let(regexp_extract_all(name, lit(alphanumeric), 0), replace)


def _email_pattern() -> str:
    local_char = r"[\p{L}\p{M}\p{N}_.%+-]"
    label_chars = r"\p{L}\p{M}\p{N}-"
    return rf"(?<!{local_char}){local_char}++(?=@[{label_chars}][.{label_chars}]*?\.\p{{L}}[\p{{L}}\p{{M}}])"


def _iban_pattern() -> str:
    """Build the IBAN regex. The country code sets the length; unlisted countries match up to the last digit group."""

    def build_pattern(length: int, countries: str) -> str:
        groups, remainder = divmod(length - 4, 4)
        grouped = rf"(?: [A-Z\d]{{4}}){{{groups}}}" + (
            rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        )
        return rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped})"

    unlisted = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,2}(?: \d{4}){1,6}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(map(build_pattern, _IBAN_COUNTRIES, _IBAN_COUNTRIES.values()))}|{unlisted})"


def _phone_pattern() -> str:
    """Build the phone regex. A variable-length match stops at a sentence end or the next North American number."""
    nanp = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    digit = r"(?:(?!\. )[ .()-]){0,2}\d"
    return rf"(?:\+1[ .-]?)?{nanp}|\+1(?:[ .-]?\d){{10}}|\+[2-9](?:{digit}){{7}}(?:(?! {nanp}){digit}){{0,7}}"


class PiiKind(NamedTuple):
    """A regex that finds candidates, and a function that returns their pseudonym or null if validation fails."""

    pattern: str
    replace: Callable[[Column, Cipher], Column]


# In order of match precedence, from the most specific kind to the most ambiguous.
PII_KINDS = {
    "email": PiiKind(_email_pattern(), _pseudonymize_email_local_part),
    "iban": PiiKind(_iban_pattern(), _pseudonymize_iban),
    "social_security": PiiKind(r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    "date": PiiKind(
        r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}",
        _pseudonymize_date,
    ),
    "ip_address": PiiKind(
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymize_ip_address
    ),
    "card": PiiKind(
        r"[1-9](?<!\+\d)\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "phone": PiiKind(_phone_pattern(), _pseudonymize_phone),
}
