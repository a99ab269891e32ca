"""All credentials in this file are fake test data."""

import hashlib
import random
import re

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan
from tillscope.llm import queries
from tillscope.llm.secret_scan import RULES, redact_secrets, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "Made/Up+Key9" * 3 + "Zzzz"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

HIGH_CONFIDENCE_PATTERNS = (
    (
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def sure_spans(text, whole=False):
    spans = [
        (match.start(0 if whole else group), rule_idx, match.end(group), kind)
        for rule_idx, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_PATTERNS
        )
        for match in re.finditer(
            pattern, text or "", re.A | (re.I if kind == "assign" else 0)
        )
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def brute_force_linked_spans(text, max_distance):
    """Return the expected finding spans by comparing all pairs of candidate matches."""
    candidates = []
    for rule_idx, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.A):
            start, end = match.span(1)
            is_duplicate = any(
                (c[0], c[2], c[3].role) == (start, end, rule.role) for c in candidates
            )
            if end - start >= rule.min_length and not (rule.weak and is_duplicate):
                scope = len(re.findall(r"\n(?= *\n)", text[:start]))
                candidates.append((start, rule_idx, end, rule, scope))
    return [
        (rule.kind, start, end)
        for start, _, end, rule, scope in sorted(candidates)
        if not rule.weak
        or any(
            scope == other_scope
            and rule.role != other_rule.role
            and (rule.vouches or other_rule.vouches)
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other_rule, other_scope in candidates
        )
    ]


def collect_findings(spark, texts, **kwargs):
    rows = scan_secrets(
        make_documents_df(spark, list(enumerate(texts))), **kwargs
    ).collect()
    return [[(f.kind, f.start, f.end) for f in row.findings] for row in sorted(rows)]


def test_weak_matches_require_a_nearby_complementary_match(spark):
    cases = {
        f"see {FAKE_SECRET_KEY} here": [],
        "user=anna at https://db.example.test": [],
        f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY, FAKE_SECRET_KEY],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY],
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY],
        "🙂 pg://anna:p!ss@db.example.test:5432/x": [
            "anna",
            "p!ss",
            "db.example.test:5432",
        ],
        "Server=db1;Uid=anna;Pwd=x!y;": ["db1", "anna", "x!y"],
        "user: anna\npassword: hunter22": ["anna", "hunter22"],
        "user: anna\npassword: ${FROM_ENV}": [],
    }
    for (text, expected), spans in zip(cases.items(), collect_findings(spark, cases)):
        assert [text[start:end] for _, start, end in spans] == expected, text


def test_interval_join_matches_brute_force(spark, cluster_plans):
    rng = random.Random(0)
    fragments = [
        *(
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:-1],
            FAKE_SECRET_KEY,
            FAKE_HEX_TOKEN,
            FAKE_HEX_TOKEN[:23],
            "user=anna",
            "host: db.test",
            "pwd=a!b",
        ),
        *(
            "secret=token: abcdefgh",
            'API_KEY": "abcdef',
            "ſecret=abcdef",
            f"token='{FAKE_HEX_TOKEN}'",
        ),
        *("é🙂", "\n\n", "\n", "x" * 9, "y" * 31, "z" * 70, "ftp://a:b@c.test"),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(400)]
    spans = collect_findings(spark, texts, reach=30)
    assert spans == [brute_force_linked_spans(text, 30) for text in texts]
    kinds = {kind for kind, *_ in HIGH_CONFIDENCE_PATTERNS}
    assert [[s for s in doc_spans if s[0] in kinds] for doc_spans in spans] == list(
        map(sure_spans, texts)
    )


def test_scan_does_not_truncate_numerous_or_long_matches(spark):
    dense_findings, long_findings = collect_findings(
        spark, [f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY} " * 10_000, "a" * 1_000_000]
    )
    assert len(dense_findings) == 20_000
    assert long_findings == [("hex", 0, 1_000_000)]


def test_redaction_merges_overlapping_findings_and_runs_in_linear_time(spark):
    cases = {
        f"🙂{FAKE_HEX_TOKEN}apikey=ab.{FAKE_ACCESS_KEY}.{FAKE_HEX_TOKEN}.cd é": "🙂#pikey=# é",
        f"-{FAKE_ACCESS_KEY}{FAKE_HEX_TOKEN[10:]}{FAKE_HEX_TOKEN}": "-##",
        "é token=abcdef12 " * 50_000: "é token=# " * 50_000,
    }
    redacted_df = redact_secrets(make_documents_df(spark, list(enumerate(cases))), "#")
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_edge_case_rows_preserve_columns_and_are_scanned_independently(spark):
    text = f'é token = "{FAKE_HEX_TOKEN}" and {FAKE_ACCESS_KEY}.'
    rows_with_secrets = [(8, text), (8, text), (None, text)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + rows_with_secrets)
    )
    scanned_df, redacted_df = scan_secrets(docs_df), redact_secrets(docs_df, "#")
    assert scanned_df.columns == redacted_df.columns == docs_df.columns
    counts = sorted(
        len(row.findings) for row in scanned_df.select("findings").collect()
    )
    assert counts == [0] * len(make_edge_case_rows()) + [3] * 3
    redacted_rows = [
        (doc_id, 'é token = "#" and #.') for doc_id, _ in rows_with_secrets
    ]
    expected = [(*row, "my findings") for row in make_edge_case_rows() + redacted_rows]
    assert_rows_equal(redacted_df.select("doc_id", "text", "findings"), expected)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(make_documents_df(spark, [])).count() == 0


def test_query_counts_and_hashes_high_confidence_spans_without_python_udfs(
    spark, medium_dir, tmp_path
):
    def hash_spans(spans):
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        return hashlib.sha256(serialised_spans.encode()).hexdigest()

    injected_rows = [
        (-1, f"{FAKE_HEX_TOKEN}apikey='{FAKE_ACCESS_KEY}' user=anna"),
        (-2, f"{FAKE_ACCESS_KEY}TOKEN={FAKE_HEX_TOKEN}"),
        (-3, None),
    ]
    rows = read_sample_rows(medium_dir) + injected_rows
    expected = []
    for doc_id, text in rows:
        spans = sure_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hash_spans(sure_spans(text, whole=True)),
                hash_spans(spans),
            )
        )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert_rows_equal(result_df.drop("spans"), expected)
    serialised_spans = result_df.where("doc_id = -1").first().spans
    assert serialised_spans == "hex:0:33,assign:32:60,access:40:60,login:67:71"
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
