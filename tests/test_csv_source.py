"""Reading the raw price file from CSV: header rules, text values and file order."""

import os
import tempfile

from volspark.operators import cleaning
from volspark.sources.raw_bars import RAW_COLUMNS, load_raw_bars, read_price_csv

# Invented sample of a raw price CSV with an unnamed index column.
SAMPLE = """, open ,high,low,close,volume,marketCap,timestamp,crypto_name,date
0,10,11,9,10,100,1000,2021-01-01T23:59:59.999Z, Alpha ,2021-01-01
1,99,99,99,99,999,9999,2021-01-01T23:59:59.999Z,Alpha,2021-01-01
2,13,15,12,14,300,1400,2021-01-09T23:59:59.999Z,Alpha,2021-01-09
3,10,inf,10,oops,0,-1,2021-01-02T23:59:59.999Z,Alpha,2021-01-02
4,5,6,4,5,50,500,bad,Beta,bad
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_header_and_order(spark):
    folder = tempfile.mkdtemp(prefix="volspark-csv-")
    path = _write(folder, "bars.csv", SAMPLE)
    df = load_raw_bars(spark, path)
    assert df.columns == [*RAW_COLUMNS, "ingest_order"]
    rows = df.orderBy("ingest_order").collect()
    assert [r["close"] for r in rows] == ["10", "99", "14", "oops", "5"]
    assert rows[0]["crypto_name"] == " Alpha "
    assert [r["ingest_order"] for r in rows] == sorted(r["ingest_order"] for r in rows)
    clean = cleaning.clean_bars(df).orderBy("date").collect()
    assert [r["close"] for r in clean] == [10.0, 12.0, 14.0]


def test_csv_many_files_keep_file_order(spark):
    folder = tempfile.mkdtemp(prefix="volspark-csv-")
    lines = SAMPLE.strip().splitlines()
    header, body = lines[0], lines[1:]
    _write(folder, "part-0.csv", "\n".join([header, *body[:3]]) + "\n")
    _write(folder, "part-1.csv", "\n".join([header, *body[3:]]) + "\n")
    df = read_price_csv(spark, folder)
    got = [r["open"] for r in df.orderBy("ingest_order").collect()]
    assert got == ["10", "99", "13", "10", "5"]
    assert df.select("ingest_order").distinct().count() == 5
