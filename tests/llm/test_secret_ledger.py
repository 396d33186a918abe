"""The stored ledger of secret scans, and the kinds of secrets known by their form.

All credentials are made up for the tests.
"""

import pytest

from shelfwise.llm import secret_scan


def spans(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = secret_scan.findings_by_path(docs, secret_scan.scan_unseen(docs)).collect()
    return {(s.kind, s.match) for s in row.spans}


BODY = "MIIB" + "Ab0+/" * 20
BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{BODY}\n{BODY}=\n-----END RSA PRIVATE KEY-----"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"key:\n{BLOCK}\nrest", ("private_key", BLOCK)),
        ("-----BEGIN PRIVATE KEY-----\nProc-Type: 4", ("private_key", "-----BEGIN PRIVATE KEY-----")),
        (f"use ghp_{'aB3' * 12} here", ("provider_token", f"ghp_{'aB3' * 12}")),
        (f"eyJhbGciOiJI.eyJzdWIiOiIx.{'x_-9' * 5}.", ("signed_token", f"eyJhbGciOiJI.eyJzdWIiOiIx.{'x_-9' * 5}")),
        ("postgres://shop:pa55word@db.example/sales", ("url_login", "shop:pa55word@")),
    ],
)
def test_secrets_known_by_their_form(spark, text, expected):
    assert expected in spans(spark, text)


@pytest.mark.parametrize("text", ["http://host.example:8080/a@b", "-----BEGIN PUBLIC KEY-----", "ghp_short eyJ.eyJ.x", "a://b c:d@e", None, ""])
def test_harmless_texts_have_no_secrets(spark, text):
    assert spans(spark, text) == set()


def test_second_run_scans_nothing(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(1, "token=abcdef"), (2, "clean"), (3, "token=abcdef"), (4, None)], "doc_id long, text string")
    found = lambda ledger: sorted((r.doc_id, len(r.spans)) for r in secret_scan.findings_by_path(docs, ledger).collect())
    first = secret_scan.update_ledger(docs, folder)
    before = first.count(), found(first)
    assert before == (3 * len(secret_scan.RULES), [(1, 1), (2, 0), (3, 1), (4, 0)])
    second = secret_scan.update_ledger(docs, folder)
    assert (second.count(), found(second)) == before
    assert found(second.union(second)) == before[1]  # as if two runs had added the same pairs
    more = secret_scan.update_ledger(spark.createDataFrame([("new",)], "text string"), folder)
    assert more.count() == before[0] + len(secret_scan.RULES)
    assert secret_scan.update_ledger(docs.limit(0), str(tmp_path / "empty")).count() == 0
