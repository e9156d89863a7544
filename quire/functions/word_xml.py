"""Pieces of a Word document's main part, as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that XML 1.0 cannot hold.
_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

PAGE_BREAK = '<w:p><w:r><w:br w:type="page"/></w:r></w:p>'


def escape_xml(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), _ENTITIES.items(), F.regexp_replace(text, _FORBIDDEN, ""))


def _property(code: Column) -> Column:
    value = escape_xml(F.substring_index(code, "=", -1))
    font = escape_xml(F.substring(code, 6, 1 << 30))
    return (F.when(code.isin("b", "i"), F.concat(F.lit("<w:"), code, F.lit("/>")))
            .when(code == "u", '<w:u w:val="single"/>')
            .when(code.startswith("sz="), F.concat(F.lit('<w:sz w:val="'), value, F.lit('"/>')))
            .when(code.startswith("font="), F.concat(F.lit('<w:rFonts w:ascii="'), font, F.lit('" w:hAnsi="'), font, F.lit('"/>')))
            .otherwise(F.concat(F.lit('<w:lang w:val="'), escape_xml(code), F.lit('"/>'))))  # unknown codes ride along unchanged


def run_xml(kind: str, w_id: str, props: str, text: str) -> Column:
    """One run from the columns of a run row.  Opaque runs become tabs, and a run without text
    keeps no text element, so null stays distinct from an empty text."""
    codes = F.filter(F.split(F.coalesce(props, F.lit("")), ";"), lambda c: c != "")
    style = F.when(F.col(props) != "", F.concat(F.lit("<w:rPr>"), F.array_join(F.transform(codes, _property), ""), F.lit("</w:rPr>")))
    tag = F.when(F.col(kind) == "del", "w:delText").otherwise("w:t")
    words = F.concat(F.lit("<"), tag, F.lit(' xml:space="preserve">'), escape_xml(F.col(text)), F.lit("</"), tag, F.lit(">"))
    content = F.when(F.col(kind) == "opaque", "<w:tab/>").otherwise(F.coalesce(words, F.lit("")))
    run = F.concat(F.lit("<w:r>"), F.coalesce(style, F.lit("")), content, F.lit("</w:r>"))
    change_id = F.coalesce(F.concat(F.lit(' w:id="'), escape_xml(F.col(w_id)), F.lit('"')), F.lit(""))
    return F.when(F.col(kind).isin("ins", "del"), F.concat(
        F.lit("<w:"), kind, change_id, F.lit(' w:author="quire">'), run, F.lit("</w:"), kind, F.lit(">"))).otherwise(run)


def paragraph_xml(runs: Column) -> Column:
    return F.concat(F.lit("<w:p>"), runs, F.lit("</w:p>"))


def text_paragraph(text: Column, bold: Column) -> Column:
    return paragraph_xml(F.concat(
        F.lit("<w:r>"), F.when(bold, "<w:rPr><w:b/></w:rPr>").otherwise(""), F.lit('<w:t xml:space="preserve">'),
        escape_xml(text), F.lit("</w:t></w:r>")))


def table_xml(headers: Column, rows: Column) -> Column:
    """A bordered table with a bold first row that is repeated on every page."""
    def row(cells: Column, bold: bool) -> Column:
        return F.array_join(F.transform(cells, lambda c: F.concat(
            F.lit("<w:tc>"), text_paragraph(c, F.lit(bold)), F.lit("</w:tc>"))), "")

    edges = "".join(f'<w:{e} w:val="single" w:sz="4"/>' for e in ("top", "left", "bottom", "right", "insideH", "insideV"))
    return F.concat(
        F.lit(f'<w:tbl><w:tblPr><w:tblW w:w="5000" w:type="pct"/><w:tblBorders>{edges}</w:tblBorders></w:tblPr><w:tblGrid>'),
        F.repeat(F.lit("<w:gridCol/>"), F.size(headers)), F.lit("</w:tblGrid><w:tr><w:trPr><w:tblHeader/></w:trPr>"),
        row(headers, True), F.lit("</w:tr>"),
        F.array_join(F.transform(rows, lambda r: F.concat(F.lit("<w:tr>"), row(r, False), F.lit("</w:tr>"))), ""),
        # Word needs a paragraph between a table and whatever follows it.
        F.lit("</w:tbl><w:p/>"))
