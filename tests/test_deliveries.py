"""Ledger files under their own headers, as facts."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

from fleetcost.operators.enrichment import build_facts
from fleetcost.sources import deliveries

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path: str, rows: list[list]) -> None:
    """A workbook with one sheet of text cells."""
    cells = ["".join(f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(c)}</t></is></c>' for i, c in enumerate(row) if c)
             for n, row in enumerate(rows, 1)]
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="MASTER_DATA" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   + "".join(f'<row r="{n}">{c}</row>' for n, c in enumerate(cells, 1)) + "</sheetData></worksheet>")


def write_csv(path: str, rows: list[list]) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.writelines(",".join('"' + (c or "").replace('"', '""') + '"' for c in row) + "\n" for row in rows)


ONE = [["VALOR", "PLACA", None, "MONTH_LABEL", "Marca", "TIPO_LANCAMENTO", "FUNDO"],
       ["100", "abc1d23", "x", "Maio/2025", "NA", "ROUBO", "FAP"], ["100", "abc1d23", "x", "Maio/2025", 'Vol"vo, A', "ROUBO", "FAP"],
       ["70", "ABC1D23 ", "", "Maio/2025", "Scania\nB", "COLISAO", "DPA"]]
TWO = [["LICENSE_PLATE", "TRANSACTION_AMOUNT", "MONTH_LABEL"], ["ABC1D23", "5", "Maio/2025"], ["", "", "Junho/2025"]]
UNKNOWN = [["a", "b"], ["1", "2"]]


def facts_of(spark, folder: str) -> tuple[list, dict]:
    lines, problems = deliveries.read_deliveries(spark, folder)
    lookup = spark.createDataFrame([], "plate string, equip_value decimal(38,6), manuf_year double, model_year double")
    facts = build_facts(deliveries.clean_deliveries(lines), lookup)
    return sorted(facts.collect(), key=str), {r.path.rsplit("/", 1)[1]: r.problem for r in problems.collect()}


def test_equal_lines_all_count_and_both_formats_agree(spark, tmp_path):
    found = []
    for kind, write in (("csv", write_csv), ("xlsx", write_workbook)):
        folder = tmp_path / kind
        folder.mkdir()
        for name, rows in (("a", ONE), ("b", TWO), ("c", UNKNOWN)):
            write(f"{folder}/{name}.{kind}", rows)
        (folder / f"d.{kind}").write_bytes(b"\n")
        facts, problems = facts_of(spark, str(folder))
        assert set(problems) == {f"c.{kind}", f"d.{kind}"} and problems[f"c.{kind}"] == "no known header"
        found.append(facts)
    assert found[0] == found[1]
    by_key = {(r.month, r.plate): r for r in found[0]}
    may = by_key["Maio/2025", "ABC1D23"]
    assert (may.current_payment, may.brand, may.entry_type, may.fund) == (275, "Desconhecido", "ROUBO", "FAP")
    assert by_key["Junho/2025", "NAN"].current_payment == 0 and by_key["Unknown", "UNKNOWN"].entry_type == "Unknown"
    assert len(by_key) == 3


def test_a_folder_without_ledgers(spark, tmp_path):
    (tmp_path / "note.md").write_text("no ledger")
    assert facts_of(spark, str(tmp_path)) == ([], {})
