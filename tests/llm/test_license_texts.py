"""Licence notices within prose, and the usual headers and full texts."""

from pathlib import Path

from shelfwise.llm import license_scan


def licenses(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.scan_licenses(docs, license_scan.notice_templates(spark)).collect()
    return {i: {r.license: r.passages for r in rows if r.doc_id == i} for i in range(len(texts))}


def test_notices_within_running_prose(spark):
    mit = "Copyright 2020 Acme. Released under the MIT License."
    got = licenses(spark, [mit, f"We wrote this in spring. {mit} It was fun, and {mit} So we went home.", "The license was released under the bridge."])
    assert got == {0: {"mit": 1}, 1: {"mit": 2}, 2: {}}


def test_headers_and_full_texts(spark):
    folder = Path(license_scan.__file__).with_name("licenses")
    full = {f"{p.stem}-text": p.read_text(encoding="utf-8") for p in folder.glob("*.txt")}
    wanted = license_scan.HEADERS | full
    got = licenses(spark, [f"Some words before it. {' '.join(t.split())} And some more words after it." for t in wanted.values()])
    assert [name for i, name in enumerate(wanted) if name not in got[i]] == []
    versions = {"gpl-2.0-header", "gpl-3.0-header", "agpl-3.0-header"}
    assert versions & set(got[list(wanted).index("gpl-3.0-header")]) == {"gpl-3.0-header"}
