"""CSV fields of any length and numbers as text; texts with line breaks; reports with a fixed set of groups."""

from __future__ import annotations

import os

from basketlens.functions.labels import SNAPSHOT_HEADERS
from basketlens.plans.ingest import ingest_open_files
from basketlens.sources.raw_csv import parse_extract_files


def delivery(spark, ratings, item="Hat"):
    """A delivered file with one customer for each rating text."""
    values = {"Customer ID": "7", "Age": "30", "Purchase Amount (USD)": "5", "Previous Purchases": "1", "Item Purchased": item}
    lines = [",".join(h for h, _ in SNAPSHOT_HEADERS)]
    lines += [",".join({**values, "Review Rating": r}.get(h, "x") for h, _ in SNAPSHOT_HEADERS) for r in ratings]
    return spark.createDataFrame([("a.csv", n, line) for n, line in enumerate(lines, 1)], "file_name string, line_no long, line string")


def test_a_very_long_quoted_field_is_read(spark):
    text = 'wool, "fine" ' * 20_000
    quoted = '"' + text.replace('"', '""') + '"'
    assert parse_extract_files(delivery(spark, ["4.5"], quoted)).rows.first().item_purchased == text


def test_only_plain_numbers_are_ratings(spark):
    good, bad = ["4", "4.5", "+.5", "4.", "1e0", "NA"], ["3.5d", "3.5f", "Infinity", "-inf", "4,5".replace(",", ";"), "0x1", " 4", "."]
    parsed = parse_extract_files(delivery(spark, good + bad))
    assert [r.review_rating for r in parsed.rows.orderBy("line_no").collect()] == [4.0, 4.5, 0.5, 4.0, 1.0, None]
    assert [r.reason for r in parsed.quarantine.collect()] == ["not_a_number:review_rating"] * len(bad)


def test_any_header_gets_a_name_and_collisions_reject_the_file(spark, scratch_dir):
    files = {"a.csv": [" Purchase Amount (USD) ,Store\tNote,ÄGE!,x_1\r", '1,"a, b",NA,\r', "", "1,2", "1,2,3,4"],
             "b.csv": ["Age,AGE ,ok", "1,2,3"], "c.csv": ["ok,(USD)", "1,2"]}
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)] + [("d.csv", 2, "1,2")]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    cells = ingest_open_files(table, os.path.join(scratch_dir, "open"))
    got = {(r.line_no, r.column_name): r.value for r in cells.collect()}
    assert got == {(2, "purchase_amount"): "1", (2, "store_note"): "a, b", (2, "äge"): None, (2, "x_1"): None,
                   (5, "purchase_amount"): "1", (5, "store_note"): "2", (5, "äge"): "3", (5, "x_1"): "4"}
    written = lambda name: spark.read.parquet(os.path.join(scratch_dir, "open", name))
    assert {(r.file_name, r.reason, tuple(r.headers or ())) for r in written("rejected").collect()} == {
        ("b.csv", "unclear_names", ("Age", "AGE ")), ("c.csv", "unclear_names", ("(USD)",)), ("d.csv", "no_header", ())}
    assert {(r.line_no, r.reason) for r in written("quarantine").collect()} == {(3, "blank_line"), (4, "field_count")}
    assert written("rows").where("`_line:no` = 5").select("purchase_amount", "store_note", "äge").first()[:] == ("1", "2", "3")
