"""Tests for secret detection rules and the scan ledger that enables incremental scanning."""

import hashlib
import re
import time

from odograph.llm import queries
from odograph.llm.secret_scan import BASE_RULES, RULES, ScanLedger, SecretRule
from tests.llm.corpora import collect_by_doc_id, make_documents_df, make_edge_case_df

# All credentials in this module are fake test data.
HEX_DIGITS = "0123456789abcdef"
SAMPLE_TEXTS = [
    f'😀 Api_Key" = \'{HEX_DIGITS}00\' and AKIA{"Z" * 14} but not AKIA{"Z" * 13}',
    f"token: token: {'x' * 12}, PASSWD={'y' * 12} secret={'z' * 11} {HEX_DIGITS[1:]}",
    f"to\N{KELVIN SIGN}en={'k' * 12} password\t={'t' * 12} {HEX_DIGITS.upper()}",
    f"ghp_{'G' * 36} https://someone:made-up@example.com/",
    None,
]


def summarize_reference_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_regex = re.compile(
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    matches_by_kind = [
        (
            "assign",
            [match for match in assignment_regex.finditer(text) if len(match[2]) >= 12],
        ),
        (
            "access",
            [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 18
            ],
        ),
        (
            "hex",
            [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16],
        ),
    ]
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *(len(matches) for _, matches in matches_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_secret_findings_job_matches_reference_regexes(spark, small_dir, tmp_path):
    texts = SAMPLE_TEXTS + [
        row.text for row in queries.read_table(spark, small_dir).collect()
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_by_doc_id(queries.secret_findings(spark, str(tmp_path)))
    assert [findings[doc_id][1:5] for doc_id in sorted(findings)] == [
        summarize_reference_spans(text or "") for text in texts
    ]
    assert [findings[doc_id].spans for doc_id in range(5)] == [
        "assign:2:32,hex:14:32,access:38:56",
        "assign:28:47",
        "",
        "github:0:40,url_password:46:65",
        "",
    ]


def test_long_credentials_are_matched_without_truncation():
    rules_by_kind = {rule.kind: rule for rule in RULES}
    for userinfo in (f"://{'u' * 101}:made-up@", f"://user:{'p' * 5000}@"):
        assert rules_by_kind["url_password"].spans(f"https{userinfo}example.com") == [
            (5, 5 + len(userinfo))
        ]
    token = f"eyJ{'h' * 5000}.eyJ{'p' * 20}.{'s' * 20}"
    for prefix in ("", "Bearer%20", "id_", f"eyJ{'x' * 9}.y."):
        assert rules_by_kind["jwt"].spans(prefix + token) == [
            (len(prefix), len(prefix + token))
        ]


def test_repeated_credential_prefixes_do_not_cause_catastrophic_backtracking():
    texts = ["eyJ" * 200_000, f"{'eyJ' * 100_000}.{'eyJ' * 100_000}", "://a:" * 100_000]
    start_time = time.process_time()
    assert not any(rule.spans(text) for rule in RULES for text in texts)
    assert time.process_time() - start_time < 5


def test_ledger_scans_only_new_text_rule_pairs_and_reports_findings_for_every_path(
    spark, location
):
    def create_revisions_df(*rows):
        return spark.createDataFrame(
            rows, "path string, revision int, text string"
        ).coalesce(1)

    ledger = ScanLedger(spark, location)
    initial_rows = [("a", 1, HEX_DIGITS), ("b", 1, HEX_DIGITS), ("a", 2, "removed")]
    assert ledger.update(create_revisions_df(*initial_rows), BASE_RULES) == 2 * 3
    assert ledger.update(create_revisions_df(*initial_rows), BASE_RULES) == 0
    all_revisions_df = create_revisions_df(
        *initial_rows, ("c", 3, HEX_DIGITS), ("c", 4, "new")
    )
    updated_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9]{8,}"))
    assert ledger.update(all_revisions_df, updated_rules) == 3 + 2

    scanned_rows = ledger.scan(all_revisions_df, updated_rules).collect()
    findings = {
        row[:2]: list(map(tuple, row.findings)) for row in scanned_rows if row.findings
    }
    assert findings == dict.fromkeys([("a", 1), ("b", 1), ("c", 3)], [("hex", 0, 10)])
    assert len(scanned_rows) == ledger.entries().count() == 5


def test_handles_edge_cases_and_empty_input(spark, location):
    ledger = ScanLedger(spark, location)
    docs_df = make_edge_case_df(spark).selectExpr("*", "1 AS findings")
    assert ledger.scan(make_documents_df(spark, [])).collect() == []
    scanned_rows = ledger.scan(docs_df, RULES).collect()
    assert [row.start for row in scanned_rows] == ["other"] * docs_df.count()
    assert {row.doc_id: row.findings for row in scanned_rows if row.findings} == {
        5: [("hex", 0, 9000)]
    }
