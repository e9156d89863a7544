"""Word files to run rows and back.

``write_docx`` renders each version's runs as a minimal Word file (only the main document
part): plain runs, tracked insertions (``w:ins``) and deletions (``w:del``) with their ids,
formatting codes (b, i, u, sz=N, font=NAME) as run properties, and opaque runs as tabs.
``docx_to_runs`` reads Word files back into run rows, walking body paragraphs including
those inside tables and content controls; a file that cannot be read becomes an error row.
Spark's string functions build the XML; Python only packs and unpacks the archives.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.word_xml import paragraph_xml, run_xml
from quire.operators.documents import distinct_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
_Q = "{" + W + "}"

RUNS_SCHEMA = ("document_id BIGINT, version_id BIGINT, para_idx INT, run_idx INT, kind STRING, w_id STRING, props STRING, "
               "text STRING, error STRING")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/word/document.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"/></Types>')
_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="word/document.xml"/></Relationships>')


def _pack(body: str) -> bytes:
    """A Word file (a zip archive) around the XML of its document body."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _RELS)
        z.writestr("word/document.xml", f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><w:document xmlns:w="{W}">'
                                        f"<w:body>{body}</w:body></w:document>")
    return buf.getvalue()


def pack_files(blocks: DataFrame, order: list[str]) -> DataFrame:
    """(version_id, docx): one Word file per version from the XML of its blocks (column ``xml``),
    sorted by the columns ``order``."""
    def pack(batches, most=500):
        for pdf in batches:
            for at in range(0, len(pdf), most):  # files in small frames, however long the batch
                part = pdf.iloc[at:at + most]
                yield pd.DataFrame({"version_id": part["version_id"], "docx": part["body"].map(_pack)})

    rows = F.array_sort(F.collect_list(F.struct(*order, "xml")))
    bodies = blocks.groupBy("version_id").agg(F.array_join(F.transform(rows, lambda b: b["xml"]), "").alias("body"))
    return bodies.mapInPandas(pack, "version_id BIGINT, docx BINARY")


def _props_of(rpr) -> str:
    if rpr is None:
        return ""
    out = []
    for el in rpr:
        tag = el.tag.replace(_Q, "")
        if tag in ("b", "i"):
            out.append(tag)
        elif tag == "u":
            out.append("u")
        elif tag == "sz":
            out.append("sz=" + el.get(_Q + "val", ""))
        elif tag == "rFonts":
            out.append("font=" + (el.get(_Q + "ascii") or ""))
        elif tag == "lang":
            out.append(el.get(_Q + "val", ""))
    return ";".join(out)


def _runs_of_paragraph(p):
    """(kind, w_id, props, text) for each run of a paragraph, in order."""
    for child in p:
        tag = child.tag.replace(_Q, "")
        if tag == "r":
            yield _plain_run(child, "plain", None)
        elif tag in ("ins", "del"):
            for r in child.iter(_Q + "r"):
                yield _plain_run(r, tag, child.get(_Q + "id"))
        elif tag in ("sdt", "smartTag", "customXml"):
            for r in child.iter(_Q + "r"):
                yield _plain_run(r, "plain", None)


def _plain_run(r, kind, w_id):
    texts = [t.text or "" for t in r if t.tag in (_Q + "t", _Q + "delText")]
    props = _props_of(r.find(_Q + "rPr"))
    if texts:
        return (kind, w_id, props, "".join(texts))
    content = [c for c in r if c.tag != _Q + "rPr"]
    if content:  # tabs, breaks, drawings and other non-text content
        return ("opaque", None, props, None)
    return (kind, w_id, props, None)


def _paragraphs(body):
    """Body paragraphs in order, descending into tables and content controls."""
    for el in body:
        tag = el.tag.replace(_Q, "")
        if tag == "p":
            yield el
        elif tag in ("tbl", "tr", "tc", "sdt", "sdtContent", "customXml"):
            yield from _paragraphs(el)


def parse_docx(data: bytes):
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        name = next((n for n in z.namelist() if n.replace("\\", "/") == "word/document.xml"), None)
        if name is None:
            raise ValueError("no main document part")
        root = ET.fromstring(z.read(name))
    body = root.find(_Q + "body")
    for pi, p in enumerate(_paragraphs(body if body is not None else [])):
        for ri, run in enumerate(_runs_of_paragraph(p)):
            yield (pi, ri, *run)


def write_docx(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """One Word file per version present in ``runs`` (binary column ``docx``)."""
    # Partitioned by version once, which serves both groupings.
    r = distinct_runs(runs).repartition("version_id").select(
        "document_id", "version_id", "para_idx", "run_idx", run_xml("kind", "w_id", "props", "text").alias("xml"))
    in_order = F.array_sort(F.collect_list(F.struct("run_idx", "xml")))
    paragraphs = r.groupBy("version_id", "para_idx").agg(
        paragraph_xml(F.array_join(F.transform(in_order, lambda x: x["xml"]), "")).alias("xml"))
    owners = runs.groupBy("version_id").agg(F.min("document_id").alias("document_id"))
    names = versions.select("version_id", F.regexp_extract("storage_path", r"([^/]+)$", 1).alias("filename"))
    return pack_files(paragraphs, ["para_idx"]).join(owners, "version_id").join(names, "version_id", "left").select(
        "document_id", "version_id", "filename", F.length("docx").cast("long").alias("size_bytes"), "docx")


def run_frames(batches: Iterable[pd.DataFrame], most: int = 5000) -> Iterator[pd.DataFrame]:
    """Run rows of batches of Word files, in frames of ``most`` rows at most, so that memory does not
    grow with the number of files in a batch."""
    names = ["document_id", "version_id", "para_idx", "run_idx", "kind", "w_id", "props", "text", "error"]
    rows = []
    for pdf in batches:
        for d, v, data in zip(pdf["document_id"], pdf["version_id"], pdf["docx"]):
            try:
                found = [(d, v, *run, None) for run in parse_docx(bytes(data))]
            except Exception as exc:  # a bad file becomes an error row, the others go on
                found = [(d, v, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            rows += found
            while len(rows) >= most:
                yield pd.DataFrame(rows[:most], columns=names)
                rows = rows[most:]
    if rows:
        yield pd.DataFrame(rows, columns=names)


def docx_to_runs(files: DataFrame) -> DataFrame:
    """Run rows of Word files (document_id, version_id, docx); unreadable files give one
    row with ``error`` set."""
    return files.select("document_id", "version_id", "docx").mapInPandas(run_frames, RUNS_SCHEMA)


_STORAGE_IDS = r"(\d+)/(\d+)\.docx$"


def read_docx_files(spark, path: str) -> DataFrame:
    """Word files under ``path`` laid out as <document_id>/<version_id>.docx."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.docx").option("recursiveFileLookup", "true").load(path)
    return raw.select(F.regexp_extract("path", _STORAGE_IDS, 1).cast("long").alias("document_id"),
                      F.regexp_extract("path", _STORAGE_IDS, 2).cast("long").alias("version_id"),
                      F.col("content").alias("docx"))
