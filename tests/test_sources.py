"""Workbook decoding and feed fetching, with inputs built by the tests."""

import datetime as dt
import io
import os
import zipfile

import pytest

from pricekpi.operators import feeds
from pricekpi.operators.history import history_load

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx_bytes(sheet_xml: str, shared=None, sheet_target="worksheets/sheet1.xml", styles=None) -> bytes:
    """A minimal workbook; cell texts in the tests are made up."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Prices" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
            f'<Relationship Id="rId7" Target="{sheet_target}"/></Relationships>',
        )
        zf.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        zf.writestr("xl/" + sheet_target, f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if styles is not None:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>Fonte: inventada</t></is></c></row>'
    '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="s"><v>2</v></c></row>'
    '<row r="5"><c r="A5" t="s"><v>3</v></c><c r="B5"><v>300.5</v></c><c r="D5"/></row>'
    '<row r="6"><c r="B6"><v>12</v></c></row>'
)


STYLES = (
    '<numFmts><numFmt numFmtId="170" formatCode="mm/yyyy"/><numFmt numFmtId="171" formatCode="#,##0.00 &quot;day&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="17"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
)


def test_bodies_that_are_not_one_json_array_are_no_feeds(spark):
    # Bodies made up for the test.
    record = '{"data": "01/12/2022", "valor": "0.5"}'
    usable = {f"[{record}]": "ok", f" [ {record} ]\n": "ok", "[]": "empty", '[{"data": null, "valor": 1.5}]': "ok"}
    broken = [f"[{record}]</html>", f'[{record}]{{"x":1}}', "[] trailing", "[] []", "[],[]", f"[{record}", record, "", "null", "[1]"]
    broken += [f"[{record}]".replace('"', "'"), '[{"data": "01/12/2022", "valor": "n/d"}]']
    expected = usable | dict.fromkeys(broken, "bad_body")
    responses = spark.createDataFrame(
        [(k, "a", None, dt.datetime(2024, 1, 1), 200, body, None) for k, body in enumerate(expected)],
        "response_id long, index_code string, url string, fetched_at timestamp_ntz, status int, body string, error string",
    )
    found = {r.response_id: r.outcome for r in feeds.index_response_status(responses).collect()}
    assert [found[k] for k in range(len(expected))] == list(expected.values())
