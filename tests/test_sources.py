import io
import zipfile

from tidemill.sources.jdbc import FEED_DATE_COLUMNS, day_window_predicate
from tidemill.sources.workbooks import date_text, shows_date, workbook_cells


def test_day_window_predicate_is_index_friendly():
    assert day_window_predicate("ORDER_CDATE", "2024-01-01", "2024-01-31") == (
        "ORDER_CDATE >= '2024-01-01' AND ORDER_CDATE < '2024-02-01'"
    )
    assert set(FEED_DATE_COLUMNS) == {"order_data", "md_sell_out", "mtts_order", "stf_order"}


def _xlsx(sheets, styles=None):
    """A tiny workbook with shared strings, inline strings, numbers and a boolean (made up for the test)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{book}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Article</t></si><si><r><t>Pil</t></r><r><t>low</t></r></si></sst>')
        if styles:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}">{styles}</styleSheet>')
        for i, (_, xml) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells_types_and_positions():
    s1 = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t xml:space="preserve"> x </t></is></c></row>'
          '<row r="3"><c r="A3"><v>8850001</v></c><c r="B3" t="s"><v>1</v></c><c r="C3"><v>2269.80</v></c>'
          '<c r="D3" t="b"><v>1</v></c><c r="E3"/></row>')
    s2 = '<row r="2"><c r="B2"><v>-5</v></c></row>'
    data = _xlsx([("Jan", s1), ("Feb", s2)])
    cells = list(workbook_cells("d.xlsx", data))
    assert cells == [
        ("d.xlsx", "Jan", 0, 0, "Article", "str"), ("d.xlsx", "Jan", 0, 27, " x ", "str"),
        ("d.xlsx", "Jan", 2, 0, "8850001", "int"), ("d.xlsx", "Jan", 2, 1, "Pillow", "str"),
        ("d.xlsx", "Jan", 2, 2, "2269.80", "float"), ("d.xlsx", "Jan", 2, 3, "True", "bool"),
        ("d.xlsx", "Feb", 1, 1, "-5", "int"),
    ]
    assert [c[1] for c in workbook_cells("d.xlsx", data, first_only=True)] == ["Jan"] * 6
    assert [c[1] for c in workbook_cells("d.xlsx", data, sheets=["Feb"])] == ["Feb"]


def test_sheet_table_from_workbook_files(spark, workdir):
    import os

    from pyspark.sql import types as T

    from tidemill.sources.workbooks import scan_sheet_cells, scan_sheet_table

    head = ('<row r="1"><c r="A1" t="inlineStr"><is><t>ORDER_NO</t></is></c><c r="B1" t="inlineStr"><is><t>QUANTITY</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t>IGNORED</t></is></c></row>')
    rows = ('<row r="2"><c r="A2" t="inlineStr"><is><t>o1</t></is></c><c r="B2"><v>2.7</v></c></row>'
            '<row r="3"><c r="A3" t="inlineStr"><is><t>o2</t></is></c><c r="B3" t="inlineStr"><is><t>n/a</t></is></c></row>')
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(workdir, name), "wb") as fh:
            fh.write(_xlsx([("Orders", head + rows), ("Other", '<row r="1"><c r="A1"><v>1</v></c></row>')]))
    schema = T.StructType([T.StructField("ORDER_NO", T.StringType()), T.StructField("QUANTITY", T.DoubleType()),
                           T.StructField("MISSING", T.StringType())])
    got = sorted(tuple(r) for r in scan_sheet_table(spark, workdir, schema).collect())
    assert got == [("o1", 2.7, None, "a.xlsx", 1), ("o1", 2.7, None, "b.xlsx", 1),
                   ("o2", None, None, "a.xlsx", 2), ("o2", None, None, "b.xlsx", 2)]
    assert scan_sheet_cells(spark, workdir).where("sheet = 'Other'").count() == 2


def test_number_formats_that_show_dates():
    assert shows_date("dd/mm/yyyy\\ hh:mm:ss") and shows_date("[$-409]mmm-yy") and shows_date("[h]:mm")
    assert not shows_date("0.0;[Red]-0.0") and not shows_date('0 "days"') and not shows_date("General")
    assert date_text(45292) == "2024-01-01 00:00:00" and date_text(1) == "1900-01-01 00:00:00"
    assert date_text(43830, from_1904=True) == "2024-01-01 00:00:00"


def test_stored_workbooks_become_typed_tables(spark):
    from datetime import datetime

    from tidemill.plans.workbooks import load_report_workbooks, master_workbook_rows, order_workbook_lines

    # Made-up workbooks: date cells, a cell without a position, a number as text, an empty row, a cut file.
    def text(value):
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    styles = ('<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs>')
    orders = _xlsx([("Orders", "<row>" + "".join(map(text, ["QUANTITY", "ORDER_CDATE", "ORDER_NO", "MATERIAL"])) + "</row>"
                     '<row/><row><c><v>2.0</v></c><c s="1"><v>45292.5</v></c>' + text("o1") + "<c><v>1011001</v></c></row>"
                     "<row>" + text("3") + text("2024-02-29 10:00:00") + text("o2") + "</row>"),
                    ("Notes", "<row>" + text("ORDER_NO") + "</row><row>" + text("o3") + "</row>")], styles)
    master = _xlsx([("Master", "<row>" + "".join(map(text, ["MATERIAL", "MATERIAL REF", "CHANGED", "DESCRIPTION"])) + "</row>"
                     "<row><c><v>7</v></c>" + text("8") + '<c s="2"><v>45292</v></c></row>')], styles)
    books = spark.createDataFrame(
        [(1, "orders", "a.xlsx", orders), (2, "orders", "cut.xlsx", orders[:200]), (3, "master", "m.xlsx", master),
         (4, "report", "r.xlsx", orders), (5, "report", "cut.xlsx", orders[:200]), (6, "report", "none.xlsx", None)],
        "book_id long, kind string, file_name string, content binary")
    assert sorted(tuple(r)[:4] for r in order_workbook_lines(books).collect()) == [
        ("o1", datetime(2024, 1, 1, 12), "1011001", 2.0), ("o2", datetime(2024, 2, 29, 10), None, 3.0)]
    assert [tuple(r)[:4] for r in master_workbook_rows(books).collect()] == [("7", "8", None, datetime(2024, 1, 1))]
    cells = load_report_workbooks(books)
    assert {r.sheet for r in cells.where("doc_id = 'r.xlsx'").collect()} == {"Orders", "Notes"}
    assert {r.doc_id for r in cells.where("cell_type = 'unreadable'").collect()} == {"cut.xlsx", "none.xlsx"}
