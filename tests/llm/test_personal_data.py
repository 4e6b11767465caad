"""All addresses, numbers and badge IDs in these tests are synthetic."""

import hashlib
import re
from random import Random

import pytest

from starloom.llm import queries
from starloom.llm.personal_data import (
    BootstrapConfig,
    detect_pii_spans,
    redact,
    with_spans,
)
from tests.llm.prose import documents, with_conflicting_columns
from tests.tables import assert_same_rows, get_executed_plan, read_table

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_validated_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if {
                "email": True,
                "ip": kind == "ip"
                and all(int(octet) <= 255 for octet in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield kind, *match.span()


def found(rows, origin, **options):
    spans_df = with_spans(rows, detect_pii_spans(rows, **options)).selectExpr(
        "doc_id", "text", "inline(spans)"
    )
    return spans_df.where(spans_df.origin == origin)


def test_rule_based_spans_match_reference_on_random_text(spark):
    rng = Random(1)
    fragments = [
        *"..@@--  +()_aé𝄞\n019",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "+1 555 0100",
    ]
    fragments += [CARD_NUMBER, CARD_NUMBER.replace(" ", "")]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
    ] + ["a@b.c_d@e.f"]
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in find_validated_spans(text)
    ]
    assert {kind for _, kind, *_ in expected} == set(REFERENCE_PATTERNS)
    matches_df = found(documents(spark, enumerate(texts)), "rule")
    assert_same_rows(matches_df.select("doc_id", "kind", "start", "end"), expected)


def test_bootstrapping_iteratively_discovers_patterns_and_identifiers(spark):
    local_numbers = [f"555-010-{n:04}" for n in range(12)]
    unseen_number = "(0555) 777.123"
    texts = [f"Ring me: +1 555 020 {n:04}" for n in range(150)] + [
        f"ring me {number}" for number in local_numbers
    ]
    texts += [f"Fax {number}" for number in (*local_numbers, unseen_number)]
    texts += [
        f"Order {number}"
        for number in (*local_numbers[:3], *range(70_000_000, 70_000_020))
    ] + ["ring me 12345"]
    texts += (
        [f"badge EMP-{n:04}" for n in range(10)]
        + ["call +1 555 030 0000"] * 50
        + ["call 9999999"]
    )
    docs_df = documents(spark, enumerate(texts))
    seeds_df = spark.createDataFrame(
        [("badge", f"EMP-{n:04}") for n in range(9)], "kind string, value string"
    )

    def discover_identifiers(**options):
        return (
            found(docs_df, "context", **options)
            .selectExpr("kind", "substr(text, start + 1, end - start)")
            .distinct()
        )

    assert_same_rows(
        discover_identifiers(trust=BootstrapConfig(iterations=1)),
        [("phone", number) for number in local_numbers],
    )
    badges = [("badge", f"EMP-{n:04}") for n in range(10)]
    assert_same_rows(
        discover_identifiers(seeds=seeds_df),
        [("phone", number) for number in (*local_numbers, unseen_number)] + badges,
    )


@pytest.mark.usefixtures("spread_out")
def test_redaction_handles_edge_cases_and_conflicting_columns(spark):
    cases = {
        None: None,
        "": "",
        "Version 2.0 of 1999, at 256.1.1.1.": "Version 2.0 of 1999, at 256.1.1.1.",
        f"𝄞 a@b.org, é 10.0.0.1; {CARD_NUMBER}": "𝄞 <EMAIL>, é <IP>; <CARD>",
        "1.2.3.4@b.org or +1 (555) 010-9999!": "<EMAIL> or <PHONE>!",
        "to zoë.7@mail.example.com.": "to <EMAIL>.",
        "a" * 300_000 + "@ " + "7" * 300_000: "a" * 300_000 + "@ " + "7" * 300_000,
        "é a@b.org " * 20_000: "é <EMAIL> " * 20_000,
    }
    input_df, expected_df = (
        with_conflicting_columns(documents(spark, [(None, text) for text in texts] * 2))
        for texts in (cases, cases.values())
    )
    result = redact(input_df, detect_pii_spans(input_df))
    assert result.columns == input_df.columns
    assert_same_rows(result, expected_df)


def test_empty_input(spark):
    assert found(documents(spark, []), "rule").isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample):
    expected = []
    for row in read_table(sample, "documents"):
        spans = list(find_validated_spans(row["text"]))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    report = queries.personal_data_report(spark, sample)
    assert_same_rows(report.drop("spans", "n_discovered"), expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(report))
