"""Branch sales report sheets held as cells, normalised into tidy rows.

A sheet (``doc_id``, ``sheet``) carries a ``Period: Mmm-dd-yyyy - Mmm-dd-yyyy`` line, a
branch row (``Branch_Code: 001`` over each pair of measure columns, then ``Total``), a
header row (``Article``, ``Description``, ``Sales (Qty.)``, ``Sales (THB)`` ...) and article
rows. Everything works on the long cell table: a first pass finds each sheet's period and header row, a
second turns its header band (one branch row and one header row) into a layout of its measure columns,
and a third reads the figures by that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.sources.snapshots import write_groups
from tidemill.functions.dates import period_end
from tidemill.sources.tables import read_table
from tidemill.sources.workbooks import readable, unreadable

SHEET = ("doc_id", "sheet")


def load_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_cells")


def _first_column(test: Column) -> Column:
    """Row index of column-0 cells that pass a test, NULL for all others."""
    return F.when((F.col("col_idx") == 0) & test, F.col("row_idx"))


def sheet_marks(cells: DataFrame) -> DataFrame:
    """Per sheet: the text of its first ``Period`` line and the row of its last ``Article`` line."""
    return cells.groupBy(*SHEET).agg(
        F.min_by("value", _first_column(F.col("value").contains("Period"))).alias("period_text"),
        F.max(_first_column(F.col("value").startswith("Article"))).alias("hdr_row"),
    )


def report_period_end(cells: DataFrame) -> DataFrame:
    """Per sheet: the column-0 text of the first row containing ``Period``, and its end date."""
    return sheet_marks(cells).select(*SHEET, "period_text", period_end(F.col("period_text")).alias("period_end"))


def _measure_columns() -> Column:
    """Position, branch and unit of each column from the first ``Sales`` cell to the last header cell.

    The branch is the nearest cell at or left of the column in the row above (merged cells leave blanks),
    without ``Branch_Code:`` and spaces; the unit is the first parenthesised text of the header cell once
    dots are removed. NULL without a ``Sales`` cell.
    """
    first_sales = F.array_min(F.filter("header", lambda c: c.value.startswith("Sales"))).col_idx

    def column(i: Column) -> Column:
        branch = F.array_max(F.filter("branches", lambda c: c.col_idx <= i)).value
        head = F.replace(F.array_max(F.filter("header", lambda c: c.col_idx == i)).value, F.lit("."), F.lit(""))
        return F.struct(
            i.alias("col_idx"),
            F.regexp_replace(F.replace(branch, F.lit("Branch_Code:"), F.lit("")), " ", "").alias("branch_id"),
            F.when(head.rlike(r"\(.*?\)"), F.regexp_extract(head, r"\((.*?)\)", 1)).alias("unit"),
        )

    return F.transform(F.sequence(first_sales, F.array_max("header").col_idx), column)


def sheet_layouts(cells: DataFrame) -> DataFrame:
    """One row per sheet: period, header row, and its measure columns (NULL for a sheet without a header)."""
    band = cells.select(*SHEET, "row_idx", F.struct("col_idx", "value").alias("cell"))
    marks = sheet_marks(cells).alias("m")
    in_band = [F.col(f"m.{k}") == F.col(f"b.{k}") for k in SHEET]
    in_band.append(F.col("b.row_idx").between(F.col("m.hdr_row") - 1, F.col("m.hdr_row")))
    return marks.join(band.alias("b"), in_band, "left").groupBy("m.doc_id", "m.sheet", "period_text", "hdr_row").agg(
        F.collect_set(F.when(F.col("row_idx") < F.col("hdr_row"), F.col("cell"))).alias("branches"),
        F.collect_set(F.when(F.col("row_idx") == F.col("hdr_row"), F.col("cell"))).alias("header"),
    ).select(
        *SHEET, "period_text", period_end(F.col("period_text")).alias("period_end"), "hdr_row",
        _measure_columns().alias("columns"),
    )


def report_header_columns(cells: DataFrame) -> DataFrame:
    """Branch and unit of every measure column of every sheet with a header row."""
    return sheet_layouts(cells).select(*SHEET, F.inline("columns")).withColumn(
        "column_name", F.concat("branch_id", F.lit("/"), "unit"))


def sheet_figures(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every present cell of every article row in a measure column, with its branch and unit.

    Rows are put together first, so each figure knows its article without another join; copies of a cell
    (same position) count once.
    """
    headed = layouts.where(F.col("columns").isNotNull())
    below = cells.join(headed, list(SHEET)).where(F.col("row_idx") > F.col("hdr_row"))
    article = F.when((F.col("col_idx") == 0) & (F.col("cell_type") == "int"), F.col("value"))
    measure = F.get(F.filter("columns", lambda c: c.col_idx == F.col("col_idx")), F.lit(0))
    rows = below.select(
        *SHEET, "period_end", "row_idx", article.alias("article"),
        F.struct("col_idx", measure.branch_id.alias("branch_id"), measure.unit.alias("unit"),
                 F.col("value").try_cast("double").alias("value")).alias("figure"),
        measure.isNotNull().alias("is_measure"),
    ).groupBy(*SHEET, "period_end", "row_idx").agg(
        F.max("article").alias("shop_barcode"),
        F.collect_set(F.when(F.col("is_measure"), F.col("figure"))).alias("figures"),
    )
    return rows.where(F.col("shop_barcode").isNotNull()).select(
        *SHEET, "period_end", "row_idx", "shop_barcode", F.inline("figures"))


def _is_total() -> Column:
    return F.coalesce(F.col("branch_id").contains("Total"), F.lit(False))


def report_measures_long(cells: DataFrame) -> DataFrame:
    """Every present figure of every article row in a non-Total measure column, as a number."""
    return sheet_figures(cells, sheet_layouts(cells)).where(~_is_total()).select(
        *SHEET, "row_idx", "shop_barcode", "branch_id", "unit", "value")


def report_duplicate_measures(cells: DataFrame) -> DataFrame:
    """(article, branch, unit) combinations a sheet reports more than once."""
    m = report_measures_long(cells)
    return m.groupBy(*SHEET, "shop_barcode", "branch_id", "unit").agg(F.count(F.lit(1)).alias("n_cells")).where(
        F.col("n_cells") > 1
    )


def report_total_mismatches(cells: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Article rows whose branch figures do not add up to the sheet's own Total column, per unit.

    Units without a Total column are left out; a row whose Total cell is blank or no number is reported
    with a NULL total.
    """
    layouts = sheet_layouts(cells)
    columns = layouts.select(*SHEET, F.inline("columns")).where(F.col("unit").isNotNull())
    totalled = columns.where(_is_total()).select(*SHEET, "unit").distinct()
    articles = cells.where((F.col("col_idx") == 0) & (F.col("cell_type") == "int")).join(
        layouts.select(*SHEET, "hdr_row"), list(SHEET)).where(F.col("row_idx") > F.col("hdr_row")).select(
        *SHEET, "row_idx", F.col("value").alias("shop_barcode")).distinct()
    sums = sheet_figures(cells, layouts).groupBy(*SHEET, "row_idx", "unit").agg(
        F.coalesce(F.sum(F.when(~_is_total(), F.col("value"))), F.lit(0.0)).alias("branch_sum"),
        F.sum(F.when(_is_total(), F.col("value"))).alias("total"),
    )
    checked = articles.join(totalled, list(SHEET)).join(sums, [*SHEET, "row_idx", "unit"], "left").select(
        *SHEET, "row_idx", "shop_barcode", "unit", F.coalesce("branch_sum", F.lit(0.0)).alias("branch_sum"), "total")
    return checked.where(F.col("total").isNull() | (F.abs(F.col("total") - F.col("branch_sum")) > tolerance))


def report_sheet_errors(cells: DataFrame) -> DataFrame:
    """Sheets that cannot be normalised, with the first reason: no_period, bad_date, no_header, duplicate_measure."""
    repeated = report_duplicate_measures(cells).select(*SHEET).distinct().withColumn("_repeated", F.lit(True))
    reason = (
        F.when(F.col("period_text").isNull(), "no_period")
        .when(F.col("period_end").isNull(), "bad_date")
        .when(F.col("columns").isNull(), "no_header")
        .when(F.col("_repeated"), "duplicate_measure")
    )
    return sheet_layouts(cells).join(repeated, list(SHEET), "left").select(*SHEET, reason.alias("reason")).where(
        F.col("reason").isNotNull())


def normalize_sales_report(cells: DataFrame) -> DataFrame:
    """Tidy rows per sheet, article and branch: qty, amount and the period end as sale_date.

    Sheets that lack a period, a readable date or a header, or repeat a measure, yield nothing (see
    :func:`report_sheet_errors`).
    """
    dated = sheet_layouts(cells).where(F.col("period_end").isNotNull())
    figures = sheet_figures(cells, dated).where(~_is_total())
    per_unit = figures.groupBy(*SHEET, "period_end", "shop_barcode", "branch_id", "unit").agg(
        F.count(F.lit(1)).alias("_n"), F.max("value").alias("_v"))
    per_branch = per_unit.groupBy(*SHEET, "period_end", "shop_barcode", "branch_id").agg(
        F.max("_n").alias("_n"),
        F.max(F.when(F.col("unit") == "Qty", F.col("_v"))).alias("qty"),
        F.max(F.when(F.col("unit") == "THB", F.col("_v"))).alias("amount"),
    )
    # A spreadsheet holds about a million rows at most, which bounds this window.
    repeats = F.max("_n").over(Window.partitionBy(*SHEET))
    return per_branch.withColumn("_repeats", repeats).where(F.col("_repeats") == 1).select(
        *SHEET, "shop_barcode", "branch_id", "qty", "amount", F.col("period_end").alias("sale_date"))


def sales_reported_twice(tidy: DataFrame) -> DataFrame:
    """Figures that several report sheets give for one article, branch and period end, so that totals do not count them twice.

    ``tidy`` holds one row per sheet, article and branch. ``agree`` says whether all sheets give the same quantity and amount, where
    NULL equals only NULL.
    """
    figures = F.struct("qty", "amount")
    return tidy.groupBy("shop_barcode", "branch_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n_sheets"), F.min("qty").alias("low_qty"), F.max("qty").alias("high_qty"),
        F.min("amount").alias("low_amount"), F.max("amount").alias("high_amount"), (F.min(figures) == F.max(figures)).alias("agree"),
    ).where("n_sheets > 1")


def write_tidy_rows(rows: DataFrame, path: str, loaded: DataFrame | None = None) -> None:
    """Write rows partitioned by workbook; re-loading a workbook replaces its rows only.

    ``loaded`` lists the workbooks of this load (``doc_id``), including those that gave no rows; read the
    table with ``snapshots.read_groups``.
    """
    write_groups(rows, path, "doc_id", loaded)


def load_reports(cells: DataFrame, out: str) -> None:
    """Write the tidy rows of a load to ``out/rows`` and the sheets that give none to ``out/rejected_sheets``.

    Workbooks that cannot be read are rejected as a whole, without a sheet name. Whatever an earlier load left of the same workbooks is replaced.
    """
    loaded = cells.select("doc_id").distinct()
    sheets = readable(cells)
    broken = unreadable(cells).select("doc_id", F.lit(None).cast("string").alias("sheet"), F.lit("unreadable").alias("reason"))
    write_tidy_rows(normalize_sales_report(sheets), f"{out}/rows", loaded)
    write_tidy_rows(report_sheet_errors(sheets).unionByName(broken), f"{out}/rejected_sheets", loaded)


# Jobs over a lake folder.

def _cells(spark: SparkSession, root: str) -> DataFrame:
    return load_cells(spark, root)


def normalize_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_sales_report(_cells(spark, root))


def report_header_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return report_header_columns(_cells(spark, root))


def report_measures_long_job(spark: SparkSession, root: str) -> DataFrame:
    return report_measures_long(_cells(spark, root))


def report_duplicate_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return report_duplicate_measures(_cells(spark, root))


def report_sheet_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return report_sheet_errors(_cells(spark, root))


def report_period_end_job(spark: SparkSession, root: str) -> DataFrame:
    return report_period_end(_cells(spark, root))


def report_total_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return report_total_mismatches(_cells(spark, root))


def sales_reported_twice_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_reported_twice(normalize_sales_report(_cells(spark, root)))
