"""Exports and reviews in delimited text files."""

import csv
import datetime as dt
import os

import pytest
from dealscope.sources.tables import EXPORT_TEXT_FIELDS, REVIEW_SCHEMA, scan

# Texts made up for the test: separators, quotes, line breaks and backslashes inside a field.
NOTES = ["plain", 'say "now", later', "two\nlines", "cr\rhere", "crlf\r\nthere\r\n", "C:\\temp\\", '\\"', '"', ",", "  padded  ",
         "é\u2028ü", "#note", "'", "nan ", "tab\tend", '",\n"', "x" * 100_000]


def write(folder: str, name: str, rows: list[dict], line_end: str = "\n", fields=("line_id", *EXPORT_TEXT_FIELDS)) -> None:
    os.makedirs(f"{folder}/source_file={name}")
    with open(f"{folder}/source_file={name}/export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, fields, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


def test_reviews_in_delimited_text(spark, scratch):
    names = [f.name for f in REVIEW_SCHEMA.fields]
    with open(f"{scratch}/reviews.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, names)
        writer.writeheader()
        writer.writerows([{"row_id": 1, "amount": "NaN", "cadence_ts": "2018-03-04 05:06:07", "last_note": 'a "b",\r\nc\\'},
                          {"row_id": 2, "amount": "many", "last_note": "d"}])
    found = {r.row_id: r for r in scan(spark, f"{scratch}/reviews.csv", "csv", malformed="whole", lineSep="\r\n").collect()}
    assert (found[1].amount, found[1].cadence_ts, found[1].last_note, found[1].whole) == (
        None, dt.datetime(2018, 3, 4, 5, 6, 7), 'a "b",\r\nc\\', None)
    assert found[2].amount is None and found[2].last_note == "d" and "many" in found[2].whole
