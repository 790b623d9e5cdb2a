"""Importing CSV exports: the stored tables equal the originals, and the profile equals a plain count."""

from __future__ import annotations

import csv
import os

import pytest
from compare import diff_rows

from orderlens import queries as q
from orderlens.operators.profile import column_profile
from orderlens.plans import jobs
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import MissingInputError, load_dataset


def export(spark, data_dir: str, folder) -> str:
    """Writes one CSV file per table with Python's csv module; the columns come in reverse order."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLES:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(df.columns[::-1])
            writer.writerows([["" if v is None else v for v in row[::-1]] for row in df.collect()])
    return str(folder)


def test_import_equals_the_tables(spark, small_dir, tmp_path):
    exports, out = export(spark, small_dir, tmp_path / "csv"), str(tmp_path / "tables")
    once = [tuple(r) for r in jobs.csv_dataset_import(spark, exports, out).collect()]
    ds, expected = load_dataset(spark, out), []
    for name in TABLES:
        rows = [tuple(None if v in ("", "NA") else v for v in r) for r in load_dataset(spark, small_dir).table(name).collect()]
        assert diff_rows([tuple(r) for r in ds.table(name).collect()], rows) == []
        for i, field in enumerate(TABLES[name].fields):
            filled = [r[i] for r in rows if r[i] is not None]
            text = field.dataType.simpleString() == "string"
            expected.append((name, field.name, len(rows), len(filled), len(set(filled)),
                             sum(map(len, filled)) if text else None))
    assert sorted(once, key=str) == sorted(expected, key=str)
    assert diff_rows([tuple(r) for r in q.delay_review_impact(spark, out).collect()],
                     [tuple(r) for r in q.delay_review_impact(spark, small_dir).collect()]) == []
    again = [tuple(r) for r in jobs.csv_dataset_import(spark, exports, out).collect()]
    assert sorted(again, key=str) == sorted(once, key=str)


def test_odd_fields_and_a_missing_file(spark, small_dir, tmp_path):
    exports = export(spark, small_dir, tmp_path / "csv")
    messages = [' a, "b"\r\nc\n\n', "NA", "", "  ", "é \U0001f600 \\", "NA ", '"', "\\\"x", "00123", "a\rb"]
    with open(f"{exports}/order_reviews.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, TABLES["order_reviews"].names, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerows({"review_id": i, "order_id": "o", "review_score": "3.0", "review_comment_message": m}
                         for i, m in enumerate(messages))
    with open(f"{exports}/order_payments.csv", "w", encoding="utf-8") as file:
        file.write("payment_value,order_id,payment_sequential,payment_type,payment_installments\n"
                   "NaN,a,1,,\ninf,b,1,x,2\n-0.0,c,1,x,2\n0,d,1,x,2\n")
    jobs.csv_dataset_import(spark, exports, str(tmp_path / "tables"))
    ds = load_dataset(spark, str(tmp_path / "tables"))
    rows = {int(r.review_id): r for r in ds.reviews.collect()}
    assert [rows[i].review_comment_message for i in range(len(messages))] == [None if m in ("", "NA") else m for m in messages]
    assert {r.review_score for r in rows.values()} == {3}
    assert [r.payment_value for r in ds.payments.orderBy("order_id").collect()] == [None, None, 0.0, 0.0]
    profile = column_profile(spark, {"p": ds.payments, "none": ds.payments.limit(0)})
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.collect()}
    assert found["p", "payment_value"] == (4, 2, 1, None) and found["p", "payment_type"] == (4, 3, 1, 3)
    assert found["none", "payment_type"] == (0, 0, 0, 0) and found["none", "payment_value"] == (0, 0, 0, None)

    os.rename(f"{exports}/buyers.csv", f"{exports}/elsewhere.csv")
    with pytest.raises(MissingInputError, match="buyers.csv"):
        jobs.csv_dataset_import(spark, exports, str(tmp_path / "untouched"))
    assert not os.path.exists(tmp_path / "untouched")
    jobs.csv_dataset_import(spark, exports, str(tmp_path / "tables"), {"buyers": f"{exports}/elsewhere.csv"})
