"""Strict JSON Lines classification and reading."""

from contractlens.sources.jsonlines import classify_lines, feed_file_summary, quarantine_lines, read_contract_jsonl

# Made-up feed lines: good objects, blanks, and every malformed shape the feed shows.
LINES = [
    '﻿{"contract_id": "A", "agency_name": "X", "raw_content": "R$ 1,00"}',
    "",
    "   ",
    "{'contract_id': 'B'}",
    '{"contract_id": "C", "raw_content": "trunc',
    '[{"contract_id": "D", "raw_content": "t"}]',
    '{"contract_id": 123, "raw_content": "t", "extra": 5}',
    '{"contract_id": "E", "raw_content": "t"} trailing',
    '{"contract_id": "F", "raw_content": "a\\u00e7b"}  ',
    '{"raw_content": NaN}',
    '{"contract_id": "G"}',
    '{"contract_id": "H", "raw_content": null}',
    '{"contract_id": "I", "raw_content": "t"}{"contract_id": "J"}',
    '{"contract_id": "F", "raw_content": "a\\u00e7b"}  ',
]


def _lines(spark):
    rows = [("f1.jsonl", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_classification(spark):
    got = {r["line_no"]: r for r in classify_lines(_lines(spark)).collect()}
    assert got[2]["blank"] and got[3]["blank"]
    objects = {n for n, r in got.items() if not r["blank"] and r["shape"]["is_object"]}
    assert objects == {1, 7, 9, 11, 12, 14}
    assert got[1]["contract_id"] == "A" and got[9]["raw_content"] == "açb"
    assert got[7]["contract_id"] == "123"


def test_quarantine_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(_lines(spark)).collect()}
    assert got == {4: "malformed", 5: "malformed", 6: "malformed", 7: "missing_id", 8: "malformed", 10: "malformed",
                   11: "missing_text", 12: "missing_text", 13: "malformed"}


def test_file_summary(spark):
    r = feed_file_summary(_lines(spark)).first()
    assert (r["n_lines"], r["n_blank"], r["n_objects"], r["n_malformed"], r["n_repeated"], r["max_line_no"]) == (
        14, 2, 6, 6, 1, 14)


def test_read_files_round_trip(spark, tmp_path):
    folder = tmp_path / "feed"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.jsonl").write_text("\n".join(LINES[:7]) + "\n", encoding="utf-8")
    (folder / "sub" / "b.json").write_text("\n".join(LINES[7:]), encoding="utf-8")
    rows = read_contract_jsonl(spark, str(folder)).collect()
    assert len(rows) == 12
    assert sum(r["malformed"] for r in rows) == 6
    assert sorted(r["contract_id"] for r in rows if r["contract_id"]) == ["123", "A", "F", "F", "G", "H"]
