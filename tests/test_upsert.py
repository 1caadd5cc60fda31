"""Merging batches of raw contracts into the processed table."""

import datetime as dt

from contractlens.plans import feeds
from contractlens.sources.versioned import open_latest

SCHEMA = "contract_id string, agency_name string, raw_content string, published_at timestamp, received_at timestamp, source_file string"


def _batch(spark, *rows):
    days = [dt.datetime(2026, 1, 1) + dt.timedelta(days=day) for *_, day in rows]
    return spark.createDataFrame([(c, "x", text, day, day, "f") for (c, text, _), day in zip(rows, days, strict=True)], SCHEMA)


def _texts(df):
    return {r["contract_id"]: r["cleaned_content"] for r in df.collect()}


def test_latest_received_wins_and_ties_go_to_the_greater_text(spark, tmp_path):
    first = _batch(spark, ("a", "old", 1), ("b", "same day b", 2), ("b", "same day a", 2), ("c", None, 3), (None, "lost", 4))
    second = _batch(spark, ("a", "new", 5), ("b", "earlier", 1), ("b", "same day c", 2), ("c", "text", 3), ("d", "more", 1))
    assert _texts(feeds.upsert_processed_contracts(spark, first, str(tmp_path))) == {"a": "old", "b": "same day b", "c": None}
    expected = {"a": "new", "b": "same day c", "c": "text", "d": "more"}
    merged = feeds.upsert_processed_contracts(spark, second, str(tmp_path))
    assert _texts(merged) == expected and merged.count() == 4 and "raw_content" not in merged.columns
    for batch in (second, first, _batch(spark, ("a", "old", 1)).limit(0)):  # merging again, late or nothing changes nothing
        again = feeds.upsert_processed_contracts(spark, batch, str(tmp_path))
        assert sorted(again.collect()) == sorted(merged.collect())


def test_files_without_a_contract_of_the_batch_stay(spark, tmp_path):
    rows = [(f"k{i:03d}", f"text {i}", 1) for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        feeds.upsert_processed_contracts(spark, _batch(spark, *rows), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    before = open_latest(spark, str(tmp_path), "processed_upsert").inputFiles()
    feeds.upsert_processed_contracts(spark, _batch(spark, ("k007", "changed", 2)), str(tmp_path))
    after = open_latest(spark, str(tmp_path), "processed_upsert")
    assert len(before) > 2 and len(set(before) - set(after.inputFiles())) == 1
    assert _texts(after) == {c: text for c, text, _ in rows} | {"k007": "changed"}
