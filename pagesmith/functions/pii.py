"""Personal-data patterns and masking.

Patterns are applied in the order below, each replacing every match left to right
without overlap, so a card number is never read as a phone number. The masks contain
no digits or ``@``, so masking twice changes nothing.
"""

from __future__ import annotations

# 16 digits, or four groups of four joined by single spaces or by single hyphens.
CARD = r"(?<!\d)(?:\d{16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
# local part, @, dot-separated labels ending in a dot and two or more letters.
EMAIL = r"(?i)[\p{L}\p{Nd}._%+-]+@(?:[\p{L}\p{Nd}-]+\.)+\p{L}{2,}"
# four numbers 0-255 of 1 to 3 digits, not touching a digit or a dot followed by a digit.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4 = rf"(?<!\d)(?<!\d\.){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?!\d)(?!\.\d)"
# optional +, then 7 to 15 digits in groups split by single spaces or hyphens, or with
# parentheses around the first group. Digits are counted only as far as one number goes.
PHONE = (
    r"(?<!\d)(?:"
    r"\+?\((?=(?:\d(?:\)[ -]?|[ -])?){7,15}+(?!\d))\d+\)[ -]?(?:\d+[ -])*\d+"
    r"|\+?\d(?:[ -]?\d){6,14}(?![ -]?\d)"
    r")(?!\d)"
)

# Kinds in the order they are applied, with their masks.
KINDS = [("card", CARD, "[CARD]"), ("email", EMAIL, "[EMAIL]"), ("ipv4", IPV4, "[IPV4]"), ("phone", PHONE, "[PHONE]")]


# Output columns of the per-kind counts, in alphabetical order.
PATTERN_COUNT_COLUMNS = ["n_card", "n_email", "n_ipv4", "n_phone"]
