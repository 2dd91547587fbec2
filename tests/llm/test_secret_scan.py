"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
from hashlib import sha256

from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal
from veilhouse.llm import jobs

HEX = "0123456789abcdef"
ACCESS = "AKIA0MADE0UP0KEY00"
RANDOM = "q7Zp2Xw9Lk4Vb8Nr3Ty6Md"
FRAGMENTS = (
    "token",
    "API_KEY",
    "paſſword",
    "Secret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "abc",
    HEX,
    ACCESS,
)


def test_secret_spans_job_matches_reference_patterns(spark, larger_dir):
    def summarize_secrets(text: str) -> tuple:
        spans = brute_force.find_secrets(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    documents = jobs.read_table(spark, larger_dir, "documents").collect()
    result_df = jobs.secret_spans(spark, larger_dir)
    assert_rows_equal(
        result_df.select(result_df.columns[:6]),
        [(row.doc_id, *summarize_secrets(row.text)) for row in documents],
    )


def test_assignment_span_starts_at_key_name(table):
    scan = jobs.scan_documents_for_secrets(
        table(DOCUMENTS_SCHEMA, (1, f'😀 Token = "{HEX}" password = too_short', "a"))
    )
    spans = [
        (span.kind, span.start, span.value_start, span.end)
        for span in scan.spans().first().spans
    ]
    assert spans == [("assign", 2, 11, 27), ("hex", 11, 11, 27)]


def test_redaction_replaces_only_secrets(cluttered, either_join):
    cases = [
        (f'😀 token = "{HEX}.{ACCESS}" é {RANDOM}', '😀 token = "<SECRET>" é <SECRET>'),
        (f"{HEX[::-1]}{ACCESS}00abcdefabcdefabcdef!", "<SECRET><SECRET>!"),
        ("passwd: changeme_please", "passwd: <EXAMPLE>"),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, n_chars bigint"
    clean_rows = [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    input_rows, expected_rows = (
        [(None, pair[i], "a", len(pair[i])) for pair in cases] * 2 for i in (0, 1)
    )
    redacted_df = jobs.scan_documents_for_secrets(
        cluttered(schema, *clean_rows, *input_rows)
    ).redacted("n_chars")
    assert redacted_df.dtypes == cluttered(schema).dtypes
    assert_rows_equal(redacted_df, cluttered(schema, *clean_rows, *expected_rows))


def test_empty_input(no_documents):
    scan = jobs.scan_documents_for_secrets(no_documents)
    assert scan.spans().count() == scan.redacted().count() == 0
