"""Text column helpers: employee codes, phones, card keys, money and HTML."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from storepulse.functions.dates import BLANKS


def strip_blanks(c: Column) -> Column:
    """Removes ASCII white space at both ends."""
    return F.trim(c, F.lit(BLANKS))


def code_text(text: Column, aliases: Mapping[str, str]) -> Column:
    """An employee code as text: trimmed, an exact alias (such as ``E107``) replaced."""
    t = strip_blanks(text)
    for raw, code in aliases.items():
        t = F.when(t == F.lit(raw), F.lit(code)).otherwise(t)
    return t


def number_from_code(code: Column) -> Column:
    """A code text as a whole number if it is only digits (leading zeros allowed)
    and fits 64 bits, else NULL."""
    return F.when(code.rlike(r"^[0-9]+$"), code.try_cast("long"))


def normalized_code(text: Column, aliases: Mapping[str, str]) -> Column:
    """An employee code text as a whole number, or NULL when unusable."""
    return number_from_code(code_text(text, aliases))


def employee_code_from_login(username: Column, aliases: Mapping[str, str]) -> Column:
    """The employee code a POS login bills for: the text before the first
    ``_`` (all of it when there is none), normalized by :func:`normalized_code`.
    """
    return normalized_code(F.substring_index(username, "_", 1), aliases)


def phone_text(phone: Column, fallback: str | None = None) -> Column:
    """A phone stored as a number, written as digits, truncated toward zero.

    ``5550000001.0`` and the text ``"5550000001.0"`` both give
    ``5550000001``.  A missing or unreadable phone becomes ``fallback``.
    """
    digits = phone.try_cast("double").try_cast("long").cast("string")
    return digits if fallback is None else F.coalesce(digits, F.lit(fallback))


def card_key_for_store(branch: Column, store: Column) -> Column:
    """The card and recipient key of a store: its branch name exactly as
    stored, or ``store-<code>`` when the name is missing."""
    return F.coalesce(branch, F.concat(F.lit("store-"), store.cast("string")))


def money_text(c: Column) -> Column:
    """A whole amount as display text with ``,`` between groups of three
    digits and ``-`` before negatives: ``-1,234,567``."""
    return F.format_number(c.cast("long"), 0)


def whole_number_text(c: Column, missing: str = "n/a") -> Column:
    """A ratio as whole-number text truncated toward zero: 42.44 shows
    ``42`` and -0.5 shows ``0``; NULL shows ``missing``."""
    return F.coalesce(c.cast("long").cast("string"), F.lit(missing))


# Characters escaped in HTML text and attribute values, with their entities.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"))


def html_escape(c: Column) -> Column:
    """Escapes text for HTML; NULL becomes the empty string."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for ch, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(ch), F.lit(entity))
    return out
