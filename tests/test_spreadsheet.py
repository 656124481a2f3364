"""Tests that CSV exports round-trip through both Spark and a standard CSV reader."""

import csv
from collections import Counter
from itertools import product

from duebook.sources import spreadsheet
from tests.compare import to_multiset

# Synthetic strings, including every short combination of CSV special characters.
TEXTS = [
    None,
    "null",
    "\\N",
    "x" * 50_000,
    *(
        "".join(chars)
        for size in range(4)
        for chars in product('a,"\\ \n\r\t#😀', repeat=size)
    ),
]


def test_edge_case_strings_round_trip_in_any_column(spark, tmp_path):
    values = [(text, str(index), text) for index, text in enumerate(TEXTS)]
    df = spark.createDataFrame(values, "head string, number string, tail string")
    spreadsheet.write_csv(df, str(tmp_path), records_per_file=100)

    assert to_multiset(
        spreadsheet.read_csv(spark, str(tmp_path), df.schema)
    ) == to_multiset(df)
    csv_reader_rows = Counter()
    for file in tmp_path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            header, *records = csv.reader(lines)
        assert header == df.columns
        assert len(records) <= 100
        csv_reader_rows.update(map(tuple, records))
    assert csv_reader_rows == Counter(
        tuple(text or "" for text in row) for row in values
    )
