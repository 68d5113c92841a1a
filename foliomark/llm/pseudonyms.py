"""Format-preserving pseudonymisation of PII, using only built-in expressions.

A value that passes its format's validation is replaced by another valid value with the same layout, chosen by a
keyed Feistel permutation. The mapping is deterministic across documents and runs and ignores punctuation, so
records stay linkable without a lookup table or a shuffle.

The key appears as a literal in the query plan, so treat plans and event logs as secrets too.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.llm.expressions import let
from foliomark.llm.feistel import permute_digits, permute_number

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the check digits.
# The group count is the only way to distinguish the last group from a short word or number following the IBAN.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
# Match the known one- and two-digit international calling codes; all others have three digits.
_CALLING_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALPHANUMERIC_PATTERN = "[0-9A-Za-z]"
_IBAN_PATTERN = (
    r"(?=[A-Z]{2}\d\d)(?:%s|.{4}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?))"
    % "|".join(
        rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{groups}}}"
        for groups, countries in _FULL_IBAN_GROUPS.items()
    )
)
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![-/]\d| \d{4}))?|\d{4}[ -]\d{6}[ -]\d{4,5}"
_MONTH_PATTERN = "(?=[A-Z])(?i:{}|Sept)".format(
    "|".join(f"{name}|{name[:3]}" for name in MONTHS)
)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
# Restrict the century, since any four digits after a space would also match the first group of a card number.
_YEAR_PATTERN = r"(?:19|20)\d\d"
_DATE_FIELD_PATTERN = r"\d+[a-z]*|[A-Za-z]+"
_DATE_PATTERN = "|".join(
    (
        r"\d{4}[-/]\d\d?[-/]\d\d?",
        r"\d\d?[-/]\d\d?[-/]\d{4}|\d\d\.\d\d\.\d{4}",
        rf"{_MONTH_PATTERN}\.? {_DAY_PATTERN},? {_YEAR_PATTERN}",
        rf"{_DAY_PATTERN}[ -]{_MONTH_PATTERN}\.?,?[ -]{_YEAR_PATTERN}",
    )
)


def _interleave(separators: Column, values: Column) -> Column:
    return F.concat_ws(
        "",
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
    )


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _restore_format(value: Column, chars: Column) -> Column:
    """Replace the letters and digits of ``value`` with those of the string ``chars``, preserving separators."""
    return _interleave(F.split(value, _ALPHANUMERIC_PATTERN), F.split(chars, ""))


def _permute_string(value: Column, key: Column) -> Column:
    """Apply a keyed permutation that preserves punctuation and each position's class (digit, upper or lower case)."""

    def permute_codes(codes: Column) -> Column:
        def base_code(code: Column) -> Column:
            return (
                F.when(code >= ord("a"), ord("a"))
                .when(code >= ord("A"), ord("A"))
                .otherwise(ord("0"))
            )

        digits = F.transform(codes, lambda code: code - base_code(code))
        radices = F.transform(
            codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
        )
        permuted = permute_digits(digits, radices, key)
        return F.zip_with(
            codes, permuted, lambda code, digit: F.char(base_code(code) + digit)
        )

    codes = F.transform(
        F.regexp_extract_all(value, F.lit(_ALPHANUMERIC_PATTERN), 0),
        lambda char: F.ascii(char),
    )
    return _interleave(F.split(value, _ALPHANUMERIC_PATTERN), let(codes, permute_codes))


def _append_luhn_digit(body: Column) -> Column:
    # Double every other digit and sum the digits of the result.
    weighted = F.transform(
        F.split(F.reverse(body), ""),
        lambda digit, index: F.when(
            index % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit.cast("int"))
    return F.concat(body, F.pmod(-total, 10).cast("string"))


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the Luhn check digit.

    Given five digit groups, try the first four and then the last four (e.g. when a year precedes the card number).
    """

    def is_valid_card(candidate: Column) -> Column:
        digits = _extract_alphanumerics(candidate)
        return digits.rlike("^[2-6]") & (
            _append_luhn_digit(F.left(digits, F.length(digits) - 1)) == digits
        )

    def replace_card(card: Column) -> Column:
        digits = _extract_alphanumerics(card)
        body = F.concat(
            F.left(digits, F.lit(1)),
            _permute_string(F.substring(digits, 2, F.length(digits) - 2), key),
        )
        return F.when(
            card.isNotNull(),
            F.replace(
                value, card, _restore_format(card, let(body, _append_luhn_digit))
            ),
        )

    candidates = F.array(F.left(value, F.lit(19)), F.right(value, F.lit(19)))
    return let(F.get(F.filter(candidates, is_valid_card), 0), replace_card)


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits (ISO 7064, modulo 97)."""
    country = F.left(value, F.lit(2))
    account = F.substr(_extract_alphanumerics(value), F.lit(5))

    def build_iban(account: Column) -> Column:
        chars = F.split(F.concat(account, country, F.lit("00")), "")
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return F.when(
        build_iban(account) == _extract_alphanumerics(value),
        _restore_format(value, let(_permute_string(account, key), build_iban)),
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    """Pseudonymise an SSN within the valid range: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    parts = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + F.when(parts[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    return F.when(
        is_valid, let(permute_digits(parts, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymise_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a phone number, preserving the calling code. The rest maps the same way with or without the code."""
    digits = _extract_alphanumerics(value)
    has_code = value.startswith("+") | (F.length(digits) > 10)
    code = F.when(
        has_code, F.regexp_extract(digits, _CALLING_CODE_PATTERN, 0)
    ).otherwise("")
    return _restore_format(
        value,
        F.concat(code, _permute_string(F.substr(digits, F.length(code) + 1), key)),
    )


def _pseudonymise_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def get_by_length(octet: Column, choices: list[int]) -> Column:
        return F.element_at(F.lit(choices), F.length(octet))

    octets = F.split(value, r"\.")
    minimums = [0, 10, 100]
    radices = [10, 90, 156]
    digits = F.transform(
        octets, lambda octet: octet.cast("int") - get_by_length(octet, minimums)
    )
    permuted = permute_digits(
        digits, F.transform(octets, lambda octet: get_by_length(octet, radices)), key
    )
    new_octets = F.zip_with(
        octets,
        permuted,
        lambda octet, digit: (get_by_length(octet, minimums) + digit).cast("string"),
    )
    return F.concat_ws(".", new_octets)


def _infer_date_field_order(value: Column) -> Column:
    """Identify each date field as year (0), month (1) or day (2). Ambiguous dates are parsed month-first."""
    day_first = value.rlike(r"^(?:\d+\.|\d+[a-z]*[ -][A-Z]|1[3-9]|[23]\d)")
    order = F.when(value.rlike(r"^\d{4}"), F.lit([0, 1, 2]))
    return order.when(day_first, F.lit([2, 1, 0])).otherwise(F.lit([1, 2, 0]))


def _parse_date_field(field: Column) -> Column:
    month = F.array_position(
        F.lit([name[:3].lower() for name in MONTHS]), F.lower(F.left(field, F.lit(3)))
    )
    return F.coalesce(
        F.regexp_extract(field, r"\d+", 0).try_cast("int"), month.cast("int")
    )


def _format_date_field(field: Column, number: Column, value: Column) -> Column:
    """Format ``number`` like ``field`` in the date ``value``: as a month name, ordinal, or padded or unpadded number."""
    name = F.get(F.lit(list(MONTHS)), number - 1)
    is_full_name = F.initcap(field).isin(*MONTHS) & ~value.rlike("(?i)May[.-]")
    name = F.when(is_full_name, name).otherwise(F.left(name, F.lit(3)))
    suffix = F.when(
        ~number.between(11, 13), F.get(F.lit(["th", "st", "nd", "rd"]), number % 10)
    )
    is_padded = field.startswith("0") | ~value.rlike(r" |\b\d\b")
    return (
        F.when(field.rlike("^[A-Z]+$"), F.upper(name))
        .when(field.rlike("^[A-Z]"), name)
        .when(
            field.rlike("[a-z]"),
            F.concat(number.cast("string"), F.coalesce(suffix, F.lit("th"))),
        )
        .when(is_padded, F.format_string("%02d", number))
        .otherwise(number.cast("string"))
    )


def _pseudonymise_date(value: Column, key: Column) -> Column:
    """Map a date between ``FIRST_DAY`` and ``LAST_DAY`` to another in that range, consistently across formats."""
    fields = F.regexp_extract_all(value, F.lit(_DATE_FIELD_PATTERN), 0)
    order = _infer_date_field_order(value)

    def format_date(parts: Column) -> Column:
        new_fields = F.zip_with(
            fields,
            order,
            lambda field, part: _format_date_field(
                field, parts[part].cast("int"), value
            ),
        )
        return _interleave(F.split(value, _DATE_FIELD_PATTERN), new_fields)

    def replace_date(day: Column) -> Column:
        offset = permute_number(
            F.datediff(day, F.lit(FIRST_DAY)),
            F.lit((LAST_DAY - FIRST_DAY).days + 1),
            key,
        )
        new_date = F.date_add(F.lit(FIRST_DAY), offset.cast("int"))
        return F.when(
            day.between(FIRST_DAY, LAST_DAY),
            let(F.split(new_date.cast("string"), "-"), format_date),
        )

    def parse_date(parts: Column) -> Column:
        return F.format_string("%04d-%d-%d", parts[0], parts[1], parts[2]).try_cast(
            "date"
        )

    return let(
        let(
            F.map_from_arrays(order, F.transform(fields, _parse_date_field)), parse_date
        ),
        replace_date,
    )


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Pseudonymise an email address, preserving the TLD and non-ASCII letters. Equal hosts map to equal hosts."""
    local_part, host, tld = (
        F.regexp_extract(value, r"^(.+)(@.+)(\.[^.]+)$", group) for group in (1, 2, 3)
    )
    return F.concat(
        _permute_string(local_part, F.concat(key, F.lower(host))),
        _permute_string(host, key),
        tld,
    )


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: a regex that finds candidates and a ``(candidate, key) -> pseudonym`` function (null if invalid)."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


# Every match of these patterns contains a digit or an @, which the prefilter in pseudonymise_text relies on.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat("iban", _IBAN_PATTERN, _pseudonymise_iban),
    PiiFormat("card", _CARD_PATTERN, _pseudonymise_card),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("date", _DATE_PATTERN, _pseudonymise_date),
    PiiFormat(
        "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymise_ip_address
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
)

# A candidate must not be part of a longer word or dotted number, although a time may follow a date.
_CANDIDATE_PATTERN = (
    r"(?<![0-9A-Za-z])(?<!\d\.)(?:{})(?!(?!T\d)[0-9A-Za-z]|\.\d)".format(
        "|".join(pii_format.pattern for pii_format in PII_FORMATS)
    )
)


def pseudonymise_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymised ``text`` and its ``replacements``, each with a ``kind`` and ``pseudonym``.

    Only values that match ``PII_FORMATS`` and pass validation are replaced. Length is preserved, except for dates
    with month names or unpadded numbers. Null text stays null, and null or empty text has no replacements.
    Runtime is linear in the text length.
    """
    if not key:
        raise ValueError("pseudonyms need a key")

    def build_replacement(candidate: Column) -> Column:
        case_expr = F
        for pii_format in PII_FORMATS:
            pseudonym = pii_format.pseudonym(
                candidate, F.lit(f"{pii_format.kind}|{key}")
            )
            replacement = F.struct(
                F.lit(pii_format.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            case_expr = case_expr.when(
                candidate.rlike(f"^(?:{pii_format.pattern})$"), replacement
            )
        return F.struct(candidate.alias("original"), case_expr.alias("new"))

    def rewrite_text(matches: Column) -> Column:
        replacements = F.filter(
            matches["new"], lambda replacement: replacement["pseudonym"].isNotNull()
        )
        values = F.transform(
            matches,
            lambda value: F.coalesce(value["new"]["pseudonym"], value["original"]),
        )
        new_text = F.when(
            F.size(matches) > 0, _interleave(F.split(text, _CANDIDATE_PATTERN), values)
        ).otherwise(text)
        return F.struct(new_text.alias("text"), replacements.alias("replacements"))

    prefiltered = F.when(text.rlike("[0-9@]"), text).otherwise("")
    return let(
        F.transform(
            F.regexp_extract_all(prefiltered, F.lit(_CANDIDATE_PATTERN), 0),
            build_replacement,
        ),
        rewrite_text,
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the ``text`` column of ``docs``, preserving all rows (including duplicates) and other columns."""
    return docs.withColumn("text", pseudonymise_text(F.col("text"), key)["text"])
