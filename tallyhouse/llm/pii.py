"""Detect and redact PII using only built-in Spark functions, without a shuffle.

For each kind of PII, a regex finds candidate spans, a validator such as a checksum verifies them,
and context words raise or lower their scores. The patterns are written to run in linear time on
long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tallyhouse.llm.support.columns import (
    let,
    running_maxima,
    running_totals,
    sanitize_text,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|order|invoice|serial|tracking|isbn|sku|commit|checksum|sha1|sha256"
)
SPANS_TYPE = (
    "array<struct<kind:string,start:bigint,end:bigint,"
    "start_byte:bigint,end_byte:bigint,score:double>>"
)


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. Every match must contain a digit or an `@`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN without spaces has valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_len, max_len)


def _card_validator(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_len, max_len)(match) & passes_luhn(
        _extract_digits(match)
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _looks_random(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & (size(array_distinct(split(match, ""))) >= 10)


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"

# Pattern and validator are sufficient for these: context cannot lower the score below `MIN_SCORE`.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "mail|email|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.7,
        "ip|host|server|client",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _card_validator(16, 19), 0.8, _CARD_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.7,
        _PHONE_WORDS,
    ),
)
# For these, context words determine whether a match reaches `MIN_SCORE`.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.65,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _card_validator(13, 15),
        0.3,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![+0-9][ (.-]{0,2})\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _digit_count_validator(10, 10),
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        "ssn|social security",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _looks_random,
        0.3,
        "token|secret|password|key|apikey|bearer",
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, ordered by recognizer and then by start offset.

    Each span has a `kind`, a `score`, and 0-based, end-exclusive offsets in both code points and
    UTF-8 bytes. Spans of one kind are the leftmost non-overlapping matches, and substrings of a
    match that fails validation are not retried. Spans of different kinds may overlap. Null or
    empty text has no spans. Null ids and duplicate rows are passed through.
    """
    spans = detect_pii_spans(sanitize_text(), recognizers, min_score)
    return documents.select("doc_id", spans.alias("spans"))


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and use the placeholder of the earliest span (the longest on ties).
    Text without PII is unchanged, and null stays null.
    """

    def redact(text: Column) -> Column:
        detected = detect_pii_spans(text, recognizers, min_score)
        return let(
            detected, lambda spans: when(size(spans) > 0, _redact_spans(text, spans))
        )

    return documents.withColumn("text", coalesce(let(sanitize_text(), redact), "text"))


def detect_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the validated spans that score at least `min_score`. `text` must be non-null."""

    def find_spans(content: Column) -> Column:
        candidates = concat(
            *[_find_candidate_spans(content, recognizer) for recognizer in recognizers]
        )
        accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
        return when(content.rlike("[0-9@]"), accepted).otherwise(
            array().cast(SPANS_TYPE)
        )

    return let(text, find_spans)


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every regex match, with a null score if it fails validation.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def find_ends(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return running_totals(lengths)

        def build_span(match: Column, i: Column, ends: Column) -> Column:
            before = right(gaps[i], context_chars)
            after = left(gaps[i + 1], context_chars)
            score = _score_with_context(recognizer, concat_ws(" ", before, after))
            return struct(
                lit(recognizer.kind).alias("kind"),
                (ends["chars"][i + 1] - length(match)).alias("start"),
                ends["chars"][i + 1].alias("end"),
                (ends["bytes"][i + 1] - octet_length(match)).alias("start_byte"),
                ends["bytes"][i + 1].alias("end_byte"),
                when(recognizer.is_valid(match), score).alias("score"),
            )

        offsets = struct(
            find_ends(length).alias("chars"), find_ends(octet_length).alias("bytes")
        )
        return let(
            offsets,
            lambda ends: transform(matches, lambda m, i: build_span(m, i, ends)),
        )

    context_chars = lit(CONTEXT_CHARS)
    all_matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    all_gaps = split(text, recognizer.pattern)
    return let(
        struct(all_matches.alias("matches"), all_gaps.alias("gaps")), build_spans
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    positive = has_keyword(recognizer.supporting_words)
    negative = has_keyword(NEGATIVE_CONTEXT_WORDS)
    score = (
        recognizer.score
        + POSITIVE_CONTEXT_BOOST * positive
        - NEGATIVE_CONTEXT_PENALTY * negative
    )
    return least(F.round(score, 2), lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as bytes to avoid a scan per slice."""

    def splice(content: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = substr(content, max_ends[i] + 1, span["start"] - max_ends[i]).cast(
                "string"
            )
            return when(span["start"] >= max_ends[i], concat(prefix, span["mark"]))

        suffix = substr(content, element_at(max_ends, -1) + 1).cast("string")
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def rebuild_text(sorted_spans: Column) -> Column:
        max_ends = running_maxima(
            transform(sorted_spans, lambda span: -span["minus_end"])
        )
        bindings = struct(
            text.cast("binary").alias("content"), max_ends.alias("covered")
        )
        return let(
            bindings,
            lambda bound: splice(bound["content"], sorted_spans, bound["covered"]),
        )

    def to_sortable_span(span: Column) -> Column:
        return struct(
            span["start_byte"].alias("start"),
            (-span["end_byte"]).alias("minus_end"),
            concat(lit("<"), upper(span["kind"]), lit(">")).alias("mark"),
        )

    return let(sort_array(transform(spans, to_sortable_span)), rebuild_text)
