"""Safe rendering of data values into e-mail text and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK = "not available"


def html_escape(text: Column) -> Column:
    """Escape the five HTML special characters; ``&`` goes first."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def single_line(text: Column) -> Column:
    """Collapse line breaks and other control characters to single spaces."""
    return F.regexp_replace(text, r"[\r\n\t\x00-\x1f\x7f]+", " ")


def or_fallback(text: Column, fallback: str = FALLBACK) -> Column:
    """HTML-escaped text, or the fallback wording when it is NULL or blank."""
    return F.when(F.trim(text) == "", F.lit(fallback)).otherwise(
        F.coalesce(html_escape(text), F.lit(fallback))
    )


def mask_card(card: Column) -> Column:
    """Show only the last four characters of a card number, e.g. ``**** 4544``."""
    return F.when(card.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("**** "), F.substring(card, -4, 4))
    )


def money(amount: Column) -> Column:
    """Finite amounts with two decimals and thousands separators; NaN and infinities as words."""
    return (
        F.when(amount.isNull(), F.lit(None))
        .when(F.isnan(amount), F.lit("NaN"))
        .when(amount == float("inf"), F.lit("Infinity"))
        .when(amount == float("-inf"), F.lit("-Infinity"))
        .otherwise(F.format_number(amount, 2))
    )
