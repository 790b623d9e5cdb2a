"""Reports given by name and query text: results, headers, errors and independence."""

from __future__ import annotations

import csv
import glob

import pytest
from compare import diff_rows

from orderlens import queries as q
from orderlens.plans.named_reports import STANDARD_REPORTS, ReportError, named_reports_export


def written(folder: str) -> list[list[str]]:
    """All lines of a report, the header of each further file left out."""
    lines: list[list[str]] = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            lines += list(csv.reader(file))[1 if lines else 0:]
    return lines


def test_standard_reports_equal_the_queries(spark, medium_dir, tmp_path):
    done = {r.report: r for r in named_reports_export(spark, medium_dir, out_dir=str(tmp_path)).collect()}
    assert set(done) == set(STANDARD_REPORTS)
    for name, row in done.items():
        expected = getattr(q, name)(spark, medium_dir)
        lines = written(f"{tmp_path}/{name}")
        assert row.header == ",".join(lines[0]) == ",".join(expected.columns)
        assert row.rows == len(lines) - 1 == expected.count() > 0
        rows = spark.createDataFrame([tuple(v or None for v in line) for line in lines[1:]], ", ".join(f"{c} string" for c in lines[0]))
        typed = rows.select(*[rows[f.name].cast(f.dataType) for f in expected.schema.fields])
        assert diff_rows([tuple(r) for r in typed.collect()], [tuple(r) for r in expected.collect()]) == []


def test_own_reports(spark, small_dir, tmp_path):
    spark.range(1).createOrReplaceTempView("operations_order_mart")  # the caller's own view stays
    reports = {
        "none late": "SELECT order_id, late FROM operations_order_mart WHERE false",
        "by-state": "SELECT customer_state, collect_set(order_status) AS statuses, 'a, \"b\"\nc' AS text FROM operations_order_mart GROUP BY 1 ORDER BY 1 DESC",
    }
    done = {r.report: tuple(r)[1:] for r in named_reports_export(spark, small_dir, reports, str(tmp_path)).collect()}
    assert done["none late"] == (0, "order_id,late") and written(f"{tmp_path}/none late") == [["order_id", "late"]]
    lines = written(f"{tmp_path}/by-state")
    states = [line[0] for line in lines[1:]]
    assert done["by-state"] == (len(states), "customer_state,statuses,text") and states == sorted(states, reverse=True)
    assert {line[2] for line in lines[1:]} == {'a, "b"\nc'} and lines[1][1].startswith("[")
    assert spark.table("operations_order_mart").columns == ["id"]
    again = named_reports_export(spark, small_dir, {"none late": reports["none late"]}, str(tmp_path)).collect()
    assert [tuple(r) for r in again] == [("none late", 0, "order_id,late")] and written(f"{tmp_path}/by-state") == lines


@pytest.mark.parametrize("query", ["SELECT no_such FROM operations_order_mart", "SELEC 1",
                                   "SELECT raise_error(order_id) FROM operations_order_mart"])
def test_an_error_names_its_report(spark, small_dir, tmp_path, query):
    with pytest.raises(ReportError, match="report broken one failed"):
        named_reports_export(spark, small_dir, {"fine": "SELECT 1 AS one", "broken one": query}, str(tmp_path))
    with pytest.raises(ReportError, match="can't name a file"):
        named_reports_export(spark, small_dir, {"../up": "SELECT 1 AS one"}, str(tmp_path))
