"""Findings equal those of a plain search.  All credentials here are made up."""

import re

from pyspark.sql import functions as F

from scoreline.llm import secret_scan
from scoreline.llm.secret_scan import RULES, Rule

KEY = "AKIA" + "B7" * 8
TEXTS = ["", None, "token = abc", 'é🎉 Token: "abcdef1" password=x secret=token: abcdefg', f"{KEY} x{KEY}Z AKIA12", "0123456789abcdef" * 3,
         "api_key='" + "ab12" * 10 + "' and apikey : zzzzzz", "nothing to see", f"token={KEY}", "secret" * 3000 + "=" + "a" * 50000]


def expected(text):
    """The three common kinds, by the plain patterns and lengths."""
    found = []
    for order, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(spark, ledger, rows):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.findings(rows, ledger, ("doc_id",)).collect()}


def test_spans_equal_a_plain_search(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = spans(spark, secret_scan.scan(rows), rows)
    assert found == {k: expected(text) for k, text in enumerate(TEXTS)}


def test_only_unseen_blobs_and_rules_are_scanned(spark):
    rows = spark.createDataFrame([(1, TEXTS[3]), (2, TEXTS[3]), (3, None)], "doc_id long, text string")
    ledger = secret_scan.scan(rows)
    assert ledger.count() == 2
    more = rows.unionByName(spark.createDataFrame([(4, TEXTS[4])], rows.schema))
    new = secret_scan.scan(more, ledger)
    assert [r.blob for r in new.collect()] == [r[0] for r in more.where("doc_id = 4").select(secret_scan.blob(F.col("text"))).collect()]
    both = ledger.unionByName(new)
    assert secret_scan.scan(more, both).count() == 0
    rules = (*RULES, Rule("number", "[0-9]{7,}"))
    again = secret_scan.scan(more, both, rules=rules)
    assert {tuple(r.rules) for r in again.collect()} == {(rules[-1].version,)}
    assert spans(spark, both, more)[4] == expected(TEXTS[4])


def test_redaction_leaves_no_finding_and_clean_texts_alone(spark):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, blob string")
    out = secret_scan.redact_documents(rows, secret_scan.scan(rows))
    assert out.columns == rows.columns
    found = {r.doc_id: r.text for r in out.collect()}
    assert len(found) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert found[k] == text if not expected(text) else not expected(found[k])


def test_nothing_of_a_private_key_is_left(spark):
    # Made up for the test: no key has these letters.
    line, last = "MIIEmadeUp+/" * 5 + "Key0", "madeUpEnd0=="
    body = "\n".join([*[line] * 30, last])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\n{end}"
    cases = {
        f"a {whole} b": "a [secret] b", f"a\n{whole}\n{whole}\nb": "a\n[secret]\n[secret]\nb",
        f'secret="{whole}" b': 'secret="[secret]" b',
        'a "' + whole.replace("\n", "\\n") + '\\n" b': 'a "[secret]\\n" b',
        f"a {begin}\n{body}\nThis is text.": "a [secret]\nThis is text.", f"a {begin}\n{body}": "a [secret]",
        f"a {begin} starts a key.": "a [secret] starts a key.",
        f"a {begin}\n{body}\n\nText.\n{whole} b": "a [secret]\n\nText.\n[secret] b",
        whole.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"): "[secret]",
        f"{begin}\n" + f"{line}\n" * 20_000 + f"- - -\n{end} b": "[secret] b",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    ledger = secret_scan.scan(rows)
    found = {r.doc_id: r.text for r in secret_scan.redact_documents(rows, ledger).collect()}
    assert found == dict(enumerate(cases.values()))
    assert ("key_block", 2, 2 + len(whole)) in spans(spark, ledger, rows)[0]


def test_findings_of_a_replaced_rule_are_gone(spark):
    rows = spark.createDataFrame([(1, "abc123 and def456")], "doc_id long, text string")  # made-up secrets
    loose, other = secret_scan.Rule("code", "[a-f]{3}[0-9]{3}"), secret_scan.Rule("and", "and")
    tight = secret_scan.Rule("code", "abc[0-9]{3}")
    ledger = secret_scan.scan(rows, rules=(loose, other))
    ledger = ledger.unionByName(secret_scan.scan(rows, ledger, rules=(tight, other)))
    found = secret_scan.findings(rows, ledger, ("doc_id",), rules=(tight, other)).first()
    assert [tuple(span) for span in found.spans] == [("code", 0, 6), ("and", 7, 10)]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.secret_report(rows, secret_scan.scan(rows)).collect() == []
