"""Archive catalog, block-line decoding, LZ4 lines and resumable loading."""

from __future__ import annotations

import json
import tempfile
from datetime import date
from pathlib import Path

import pyarrow as pa

from perpscope.sources import archive, blocks, ledger
from pyspark.sql import functions as F


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "archive_key string, line_no long, line string")


FILL = {"coin": "BTC", "px": "100.50", "sz": "2", "side": "B", "time": 1770000000000, "startPosition": "0",
        "dir": "Open Long", "closedPnl": "0.0", "hash": "0xab", "oid": 5, "crossed": True, "fee": "0.1",
        "tid": 9, "feeToken": "USDC"}
KEY = "fills_by_block/hourly/20260202/8.lz4"


def block(events, **extra):
    return json.dumps({"block_time": "2026-02-02T08:00:00.000", "block_number": 1, "events": events, **extra})


def test_decoding_cases(spark):
    liq_fill = {**FILL, "tid": 10, "liquidation": {"method": "market", "liquidatedUser": "0xv", "markPx": "9"},
                "unknownKey": 1}
    number_px = json.dumps({"block_time": "t", "events": [["0xu", {**FILL, "tid": 11}]]}).replace(
        '"px": "100.50"', '"px": 100.50')
    rows = [
        (KEY, 1, block([["0xu", FILL], ["0xw", liq_fill]])),
        (KEY, 1, block([["0xu", FILL], ["0xw", liq_fill]])),       # repeated line: counts once
        (KEY, 2, "   "),                                          # blank: nothing
        (KEY, 3, json.dumps({"block_time": "t"})),                # no events: nothing
        (KEY, 4, block([])),                                      # empty events: nothing
        (KEY, 5, '{"block_time": "t", "events": [["0xu", {"px"'),  # truncated: quarantined
        (KEY, 6, number_px),                                      # px as a JSON number
    ]
    parsed = blocks.parse_blocks(blocks.distinct_lines(lines_df(spark, rows)))
    fills = {r.tid: r for r in blocks.block_fills(parsed).collect()}
    assert sorted(fills) == [9, 10, 11]
    assert fills[9].user_address == "0xu" and fills[9].px == "100.50" and fills[9].start_position == "0"
    assert fills[9].event_index == 0 and fills[10].event_index == 1
    assert fills[10].liquidation == '{"liquidatedUser":"0xv","markPx":"9","method":"market"}'
    assert fills[11].px == "100.50"
    bad = blocks.quarantine(parsed).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(5, "invalid JSON")]


def test_staging_twice_writes_nothing_twice(spark):
    rows = [(KEY, 1, block([["0xu", FILL]]))]
    fills = blocks.block_fills(blocks.parse_blocks(lines_df(spark, rows)))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    blocks.write_staged(fills, out)
    blocks.write_staged(fills, out)
    back = spark.read.parquet(out)
    assert back.count() == 1
    r = back.first()
    assert r.date == date(2026, 2, 2) and r.hour == 8


def test_lz4_lines_round_trip(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    written = {}
    for key, n in [("20260202/8.lz4", 3), ("20260202/9.lz4", 25)]:
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        text = [block([["0xu", {**FILL, "tid": i}]]) for i in range(n)]
        with pa.CompressedOutputStream(str(path), "lz4") as out:
            out.write(("\n".join(text) + "\n").encode())
        written[key] = text
    got = archive.read_lz4_lines(spark, str(root), lines_per_batch=7).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.archive_key, []).append((r.line_no, r.line))
    for key, text in written.items():
        assert sorted(by_key[key]) == list(enumerate(text, start=1))


def test_catalog_parsing(spark):
    listing = spark.createDataFrame([
        ("fills_by_block/hourly/20260202/8.lz4", 10), ("fills_by_block/hourly/", 0),
        ("fills/hourly/_SUCCESS", 0), ("fills_by_block/README.txt", 5),
        ("fills_by_block/hourly/2026xx/tmp.lz4.partial", 0), ("book_snapshots/20260131/12/BTC.lz4", 7),
        ("fills/hourly/20260230/1.lz4", 3), ("fills/hourly/20260201/24.lz4", 4),
    ], "key string, size long")
    cat = {r.key: r for r in archive.archive_catalog(listing).collect()}
    assert "fills_by_block/hourly/" not in cat
    assert cat["fills_by_block/hourly/20260202/8.lz4"].hour == 8
    assert cat["fills_by_block/hourly/20260202/8.lz4"].date == date(2026, 2, 2)
    assert cat["book_snapshots/20260131/12/BTC.lz4"].hour == 12
    assert cat["fills/hourly/20260230/1.lz4"].date is None
    assert cat["fills/hourly/20260201/24.lz4"].hour is None
    assert cat["fills_by_block/README.txt"].dataset == "fills_by_block"
    cov = {r.dataset: r for r in archive.archive_coverage(archive.archive_catalog(listing)).collect()}
    assert cov["fills"].files == 1 and cov["book_snapshots"].total_bytes == 7


def test_ledger_resume_and_failures(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listing = spark.createDataFrame([
        ("fills_by_block/hourly/20260202/8.lz4", 10), ("fills_by_block/hourly/20260202/9.lz4", 10),
        ("fills_by_block/hourly/20260202/10.lz4", 10), ("fills_by_block/hourly/20260202/11.lz4", 10),
    ], "key string, size long")
    spark.createDataFrame([("20260202/08.parquet", 1)], "file_id string, rows_loaded int") \
        .withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{root}/ledger")
    lines = lines_df(spark, [
        ("fills_by_block/hourly/20260202/8.lz4", 1, block([["0xu", FILL]])),
        ("fills_by_block/hourly/20260202/9.lz4", 1, block([["0xu", FILL], ["0xw", {**FILL, "tid": 3}]])),
        ("fills_by_block/hourly/20260202/10.lz4", 1, "{broken"),
    ])
    cat = archive.archive_catalog(listing)
    report = ledger.load_pending_files(spark, cat, lines, f"{root}/ledger", f"{root}/fills", f"{root}/r1")
    got = {r.archive_key.split("/")[-1]: (r.status, r.rows_loaded) for r in report.collect()}
    assert got == {"9.lz4": ("loaded", 2), "10.lz4": ("failed", 0), "11.lz4": ("loaded", 0)}
    ids = sorted(r.file_id for r in ledger.read_ledger(spark, f"{root}/ledger").collect())
    assert ids == ["20260202/08.parquet", "20260202/09.parquet", "20260202/11.parquet"]
    assert spark.read.parquet(f"{root}/fills").count() == 2
    again = ledger.load_pending_files(spark, cat, lines, f"{root}/ledger", f"{root}/fills", f"{root}/r2")
    assert [(r.status) for r in again.collect()] == ["failed"]
    assert spark.read.parquet(f"{root}/fills").count() == 2
