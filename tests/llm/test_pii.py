"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
from random import Random

from tallyhouse.llm import queries
from tallyhouse.llm.pii import find_pii, redact_pii
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_table_rows,
)


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def test_high_confidence_spans_match_reference_regexes_in_any_context(spark):
    fragments = "a@b.c|_d@e.f|@|.|-| |+|1|25|000255|256|1.2.3.4|4111111111111111|4111 1111 1111 1111"
    fragments = [
        *fragments.split("|"),
        "+1 (555) 010-0199",
        "99999999999",
        "😀",
        "é",
        "\n",
        " version ",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    results = collect_by_id(find_pii(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        actual_spans = [
            span[:3] for span in results[doc_id].spans if span.kind in REFERENCE_RULES
        ]
        assert actual_spans == reference_spans(text)
        for _, start, end, start_byte, end_byte, _ in results[doc_id].spans:
            assert text[start:end].encode() == text.encode()[start_byte:end_byte]


def test_redaction_depends_on_checksums_and_context(spark):
    key = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    expected_redactions = {
        "é 😀 ann@example.com, 192.0.2.1.": "é 😀 <EMAIL>, <IP>.",
        "to GB82 WEST 1234 5698 7654 32 now": "to <IBAN> now",
        "Amex 378282246310005": "Amex <SHORT_CARD>",
        "call 555-010-0199": "call <LOCAL_PHONE>",
        "123-45-6789 is my SSN": "<SSN> is my SSN",
        f'api_key = "{key}"': 'api_key = "<SECRET>"',
        "root@192.0.2.1 and +1 192.0.2.100": "<EMAIL> and <PHONE>",
        "a@b.c " * 3000: "<EMAIL> " * 3000,
    }
    unchanged = [
        "card 4111111111111112",
        "iban GB83 WEST 1234 5698 7654 32",
        "serial GB82 WEST 1234 5698 7654 32",
        "378282246310005, 555-010-0199, 123-45-6789, 192.0.2.256",
        "ssn 666-45-6789",
        f"commit {key}",
        "7" * 100_000 + " @ " + "a" * 100_000 + " 1" * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = make_documents(spark, [*expected_redactions, *unchanged])
    redacted_df = redact_pii(corpus_df)
    assert redacted_df.columns == corpus_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        enumerate([*expected_redactions.values(), *unchanged]),
    )


def test_context_adjusts_confidence_score_and_all_rows_are_returned(spark):
    texts = ["host 192.0.2.1", "192.0.2.1", "192.0.2.1", "version 192.0.2.1", None]
    result_df = find_pii(make_documents(spark, texts, ids=[None, 1, 1, 2, 3]))
    expected = [(None, [1.0]), (1, [0.7]), (1, [0.7]), (2, [0.5]), (3, [])]
    assert_rows(result_df.select("doc_id", "spans.score"), expected)
    assert find_pii(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_span_digests_without_python_udfs_or_shuffle(
    spark, medium_data
):
    def build_expected_row(document: dict) -> tuple:
        spans = reference_spans(document["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            document["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    result_df = queries.personal_data_spans(spark, medium_data)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert_rows(
        result_df.drop("spans"),
        map(build_expected_row, read_table_rows(medium_data, "documents")),
    )
