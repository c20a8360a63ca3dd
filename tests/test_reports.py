import datetime as dt

import pytest

from tests.oracle import diff, duck
from tidemill.plans import reports
from tidemill.plans.sql import reference_sql
from tidemill.sources.schemas import SCHEMAS


def _sheet(doc, sheet, grid):
    """Cells of a sheet given as {row: {col: value}}; numbers become int or float cells."""
    out = []
    for r, cols in grid.items():
        for c, v in cols.items():
            if isinstance(v, bool) or v is None:
                continue
            kind = "int" if isinstance(v, int) else "float" if isinstance(v, float) else "str"
            out.append((doc, sheet, r, c, str(v), kind))
    return out


SALES = {
    0: {0: "Period: Jan-01-2024 - Jan-05-2024"},
    1: {2: "Branch_Code: 001", 4: "Branch_Code:  002", 6: "Total"},
    2: {0: "Article", 1: "Description", 2: "Sales (Qty.)", 3: "Sales (THB)", 4: "Sales (Qty.)", 5: "Sales (THB)",
        6: "Sales (Qty.)", 7: "Sales (THB)"},
    3: {0: 8850001, 1: "Pillow", 2: 2, 3: 500, 6: 2, 7: 500},
    4: {0: 8850002, 1: "Blanket", 2: 0, 3: 0, 4: 1, 6: 1, 7: 0},
    5: {0: "Grand Total", 2: 2, 3: 500, 4: 1, 6: 3, 7: 500},
}


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["report_cells"])


def test_hand_worked_sheet(spark):
    cells = _cells(spark, _sheet("d.xlsx", "S", SALES))
    got = sorted(tuple(r) for r in reports.normalize_sales_report(cells).collect())
    day = dt.date(2024, 1, 5)
    assert got == [
        ("d.xlsx", "S", "8850001", "001", 2.0, 500.0, day),
        ("d.xlsx", "S", "8850002", "001", 0.0, 0.0, day),
        ("d.xlsx", "S", "8850002", "002", 1.0, None, day),
    ]
    hdr = {r.col_idx: r.column_name for r in reports.report_header_columns(cells).collect()}
    assert hdr == {2: "001/Qty", 3: "001/THB", 4: "002/Qty", 5: "002/THB", 6: "Total/Qty", 7: "Total/THB"}


def test_rejections_and_reasons(spark):
    dup = dict(SALES)
    dup[6] = {0: 8850001, 2: 9}  # the same article again
    text_article = dict(SALES)
    text_article[3] = {0: "8850001", 2: 2}  # article stored as text: not an article row
    no_period = {k: v for k, v in SALES.items() if k != 0}
    bad_date = dict(SALES)
    bad_date[0] = {0: "Period: Feb-01-2024 - Feb-30-2024"}
    no_header = {k: v for k, v in SALES.items() if k != 2}
    rows = (_sheet("d", "dup", dup) + _sheet("d", "text", text_article) + _sheet("d", "np", no_period)
            + _sheet("d", "bd", bad_date) + _sheet("d", "nh", no_header))
    cells = _cells(spark, rows + rows[:3])  # copies of cells change nothing
    errors = {r.sheet: r.reason for r in reports.report_sheet_errors(cells).collect()}
    assert errors == {"dup": "duplicate_measure", "np": "no_period", "bd": "bad_date", "nh": "no_header"}
    tidy = reports.normalize_sales_report(cells).collect()
    assert {r.sheet for r in tidy} == {"text"}
    assert sorted(r.shop_barcode for r in tidy) == ["8850002", "8850002"]
    periods = {r.sheet: r.period_end for r in reports.report_period_end(cells).collect()}
    assert periods["bd"] is None and periods["np"] is None and periods["dup"] == dt.date(2024, 1, 5)


def test_total_mismatches(spark):
    sheet = {**SALES, 3: {**SALES[3], 7: 501}, 5: {0: 8850003, 1: "Topper", 2: 2, 3: 500, 6: 2}}
    got = reports.report_total_mismatches(_cells(spark, _sheet("d.xlsx", "S", sheet)))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (3, "8850001", "THB", 500.0, 501.0), (5, "8850003", "THB", 500.0, None)]


def test_sheet_is_read_in_three_scans(spark, sf001):
    df = reports.normalize_sales_report_job(spark, sf001)
    assert df._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 3


def test_tidy_rows_write_replaces_one_workbook(spark, workdir):
    cells = _cells(spark, _sheet("a.xlsx", "S", SALES) + _sheet("b.xlsx", "S", SALES))
    tidy = reports.normalize_sales_report(cells)
    path = workdir + "/tidy"
    reports.write_tidy_rows(tidy, path)
    reports.write_tidy_rows(tidy.where("doc_id = 'a.xlsx' AND branch_id = '002'"), path)
    back = spark.read.parquet(path)
    assert back.where("doc_id = 'a.xlsx'").count() == 1 and back.where("doc_id = 'b.xlsx'").count() == 3


@pytest.mark.parametrize("name", [
    "normalize_sales_report", "report_header_columns", "report_measures_long", "report_duplicate_measures",
    "report_sheet_errors", "report_period_end",
])
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(reports, f"{name}_job")(spark, sf001)
    assert diff(df, duck(sf001, reference_sql(name))) is None
