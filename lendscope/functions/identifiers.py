"""Detect personal and financial identifiers by format and check digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, substring, translate, when

# Checksum weights for the first nine digits of a ten-digit taxpayer number.
_TAX_WEIGHTS = (2, 4, 10, 3, 5, 9, 4, 6, 8)
_MAX_CARD_DIGITS = 19

# Matches identifiers in free text: an email address, a passport number, or ten or more digits in
# any grouping (a phone, card, account or taxpayer number) that do not start with a date.
EMBEDDED_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    r"|(?<![\p{L}0-9])[A-Z]{2} ?[0-9]{7}(?![0-9])"
    r"|[+(]?(?<![0-9])(?![0-9]{4}-[01][0-9]-[0-3][0-9] )[0-9](?:[ ()-]{0,2}+[0-9]){9,}+"
)


def without_separators(text: Column) -> Column:
    """Remove the spaces, hyphens and parentheses used to group digits."""
    return translate(text, " -()", "")


def identifier_format_checks(text: Column) -> dict[str, Column]:
    """Return a full-match predicate per identifier type. Expects text with separators removed."""

    def full_match(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    def match_with_checksum(pattern: str, checksum_valid: Column) -> Column:
        return when(full_match(pattern), checksum_valid).otherwise(False)

    return {
        "email": full_match(r"[A-Za-z0-9._+]++@[A-Za-z0-9]++(?:\.[A-Za-z0-9]++)++"),
        "phone": full_match(r"\+?[0-9]{10,12}"),
        "passport": full_match("[A-Za-z]{2}[0-9]{7}"),
        "account": full_match("[0-9]{20}"),
        "card": match_with_checksum(
            f"[0-9]{{13,{_MAX_CARD_DIGITS}}}", _passes_luhn(text)
        ),
        "tax_no": match_with_checksum("[0-9]{10}", _has_tax_check_digit(text)),
    }


def _passes_luhn(digits: Column) -> Column:
    padded = lpad(digits, _MAX_CARD_DIGITS, "0")
    doubled = translate(padded, "0123456789", "0246813579")
    return (
        sum(_digit(doubled if i % 2 else padded, i) for i in range(_MAX_CARD_DIGITS))
        % 10
        == 0
    )


def _has_tax_check_digit(digits: Column) -> Column:
    weighted_sum = sum(
        weight * _digit(digits, i) for i, weight in enumerate(_TAX_WEIGHTS)
    )
    return weighted_sum % 11 % 10 == _digit(digits, len(_TAX_WEIGHTS))


def _digit(digits: Column, index: int) -> Column:
    return F.ascii(substring(digits, index + 1, 1)) - ord("0")
