"""Detect personal data (PII) using only built-in Spark functions, in one pass with no shuffle.

For each PII type, a regex finds non-overlapping candidate spans from left to right. A validator
(Luhn, mod-97, range check) drops false positives, and context words raise or lower each score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.llm.columns import let, null_to_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words suggesting that a value is a placeholder or a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|test|version|build|order|invoice|serial|isbn|sku"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``score`` is the base score of a valid span, and ``context`` matches the words that boost it.
    ``clue`` is a substring of every match, used as a prefilter so most texts skip the regex.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)$"),
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return weighted % 10 + (weighted > 9).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Check the IBAN length and mod-97 checksum (first four characters moved last, A = 10)."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).try_cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_social_security_number(value: Column) -> Column:
    """Check that the area, group and serial numbers are outside the never-issued ranges."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|client|login",
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "phone|tel|call|mobile|fax|téléphone|telefon|teléfono",
        _is_phone,
        clue="+",
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security|taxpayer",
        _is_social_security_number,
        clue="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w(+.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        0.3,
        "phone|tel|call|mobile|fax",
        clue="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` array column of structs with ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code points with an
    exclusive end, and spans of different types may overlap. At the default ``min_score``, valid
    email addresses, IP addresses, cards, international phone numbers and IBANs are reported
    regardless of context, while SSNs and local phone numbers require a supporting context word.

    Null or empty text yields no spans, and long text is never truncated. Rows are processed
    independently, so duplicates, null IDs and empty DataFrames pass through. An existing ``spans``
    column is overwritten.
    """
    candidates = F.concat(
        *(
            _find_candidate_spans(null_to_empty("text"), recognizer)
            for recognizer in recognizers
        )
    )
    return docs.withColumn(
        "spans", F.filter(candidates, lambda span: span["score"] >= min_score)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace ``spans`` from ``find_personal_data`` with placeholders like ``[email]`` in ``text``.

    Overlapping spans are merged under the first span's placeholder. Null text stays null.
    """

    def make_state(text: Column, offset: Column) -> Column:
        return F.struct(text.alias("text"), offset.alias("done"))

    def redact_span(acc: Column, span: Column) -> Column:
        offset = acc["done"]
        gap_text = F.substring("text", offset + 1, span["start"] - offset)
        redacted = F.concat(acc["text"], gap_text, F.lit("["), span["kind"], F.lit("]"))
        text = F.when(span["start"] >= offset, redacted).otherwise(acc["text"])
        return make_state(text, F.greatest(offset, span["end"]))

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr("text", acc["done"] + 1))

    sorted_spans = F.array_sort(
        "spans", lambda left, right: left["start"] - right["start"]
    )
    initial_state = make_state(F.lit(""), F.lit(0))
    return docs.withColumn(
        "text",
        F.aggregate(sorted_spans, initial_state, redact_span, append_remaining_text),
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's scored candidate spans, with nulls for those that fail validation.

    Spark returns regex matches without offsets, so these are derived from the cumulative lengths
    of the matches and the gaps between them. Context is assembled from the same pieces, across
    neighbouring matches, because slicing by offset would rescan the text for every span.
    """
    context_chars = F.lit(CONTEXT_CHARS)

    def build_spans(matches: Column, gaps: Column) -> Column:
        def left_chunk(j: Column) -> Column:
            return F.concat_ws(
                "",
                F.right(F.get(matches, j - 1), context_chars),
                F.right(gaps[j], context_chars),
            )

        def right_chunk(j: Column) -> Column:
            return F.concat_ws(
                "",
                F.left(gaps[j], context_chars),
                F.left(F.get(matches, j), context_chars),
            )

        def extend_left(acc: Column, j: Column) -> Column:
            return F.when(
                F.length(acc) < context_chars, F.concat(left_chunk(j), acc)
            ).otherwise(acc)

        def extend_right(acc: Column, j: Column) -> Column:
            return F.when(
                F.length(acc) < context_chars, F.concat(acc, right_chunk(j))
            ).otherwise(acc)

        def build_span(end: Column, i: Column) -> Column:
            # Matches are non-empty, so each side's context covers at most CONTEXT_CHARS of them.
            left_indices = F.sequence(i, F.greatest(i - context_chars, F.lit(0)))
            right_indices = F.sequence(
                i + 1, F.least(i + context_chars, F.size(matches))
            )
            left_context = F.aggregate(left_indices, F.lit(""), extend_left)
            right_context = F.aggregate(right_indices, F.lit(""), extend_right)
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_with_context(recognizer, left_context, right_context).alias(
                    "score"
                ),
            )
            return F.when(recognizer.is_valid(matches[i]), span)

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(_prefix_sums(offset_deltas), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.contains(recognizer.clue), let(candidates, build_spans_if_matched)),
        F.array(),
    )


def _score_with_context(
    recognizer: Recognizer, left_context: Column, right_context: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.lower(
        F.concat_ws(
            " ",
            F.right(left_context, context_chars),
            F.left(right_context, context_chars),
        )
    )

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = _SUPPORT * contains_any(recognizer.context) - _DOUBT * contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling in O(n log n); appending to an array would be O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def inclusive_scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(numbers, inclusive_scan)
