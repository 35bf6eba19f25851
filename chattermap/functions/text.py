"""Column expressions for extracting mentions, normalizing handles and matching phrases."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Permissive handle pattern for the mention graph. Also matches trailing dots and email domains.
HANDLE_PATTERN = "[a-zA-Z0-9_.+-]+"
# Strict mention: word characters after an '@' that is not preceded by a word character.
STRICT_MENTION_PATTERN = "(?<![a-zA-Z0-9_])@([a-zA-Z0-9_]+)"
# A live stream announcement must contain both phrases. The pattern captures its channel name.
LIVE_PHRASES = ("going live", "www.twitch")
CHANNEL_PATTERN = r"www\.twitch\.[a-z]+/([a-zA-Z0-9_]+)"


def _first_capture(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def first_mention(text: Column | str) -> Column:
    """Extract the first handle after an '@' without normalizing it, or null if there is none."""
    return _first_capture(text, f"@({HANDLE_PATTERN})")


def strict_mentions(text: Column | str) -> Column:
    """Extract all mentions verbatim and in order, excluding email domains and trailing dots."""
    return F.regexp_extract_all(text, F.lit(STRICT_MENTION_PATTERN), 1)


def channel_name(text: Column | str) -> Column:
    """Extract the first linked Twitch channel in lowercase, or null if there is none."""
    return ascii_lower(_first_capture(text, CHANNEL_PATTERN))


def contains_all(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether the text contains all literal terms, in any order. Null text never matches."""
    conditions = (F.contains(text, F.lit(term)) for term in terms)
    return reduce(operator.and_, conditions, F.isnotnull(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_handle(handle: Column | str) -> Column:
    """Lowercase a handle's ASCII letters and strip trailing '.', '+' and '-' characters."""
    return F.rtrim(ascii_lower(handle), F.lit(".+-"))
