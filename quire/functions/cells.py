"""Grid-cell rules shared by the review operators.

* The *current* cell of a (review, document, column) key is the row with the latest
  ``created_at``, ties broken by the larger ``cell_id``; the key is not unique in storage.
* Stored content is loose JSON written by a model: it is decoded with the variant
  functions, so malformed text never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import col_of, ws_trim
from quire.schemas import FLAGS

CELL_KEY = ["review_id", "document_id", "column_index"]

# Inline citation [[page:N||quote:TEXT]]: keys in any case, 'quote:' optional, one level of
# [...] allowed inside the quote.  Possessive quantifiers keep long quotes off the JVM stack.
CITATION_PATTERN = r"(?i)\[\[page:(\d+)\|\|(?:quote:)?((?:[^\[\]]++|\[[^\]]*+\])++)\]\]"

# Any other double-bracketed value tag [[X]].
TAG_PATTERN = r"\[\[([^\]]+)\]\]"


def current_cells(cells: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per cell key: the latest write (created_at, then cell_id).

    A single hash aggregate with map-side partial aggregation; repeated writes of one key
    collapse before the shuffle.
    """
    payload = ["created_at", "cell_id", "status", "content"] + (extra or [])
    latest = F.max(F.struct(*payload)).alias("_c")
    return cells.groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, *[F.col("_c." + c).alias(c) for c in payload])


def flag_or(value: Column, default) -> Column:
    """The flag if it is exactly one of the four known flags, else ``default``."""
    return F.when(value.isin(*FLAGS), value).otherwise(default)


def variant_is_string(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING")


def variant_text(v: Column, path: str) -> Column:
    """A JSON field as text (numbers and booleans in their JSON spelling), null when absent or null."""
    return F.try_variant_get(v, path, "string")


def strict_json(text) -> Column:
    """The JSON value that makes up the whole of ``text``, else null.  Of a repeated key the last
    value counts, if the session allows repeated keys (see :func:`quire.session.allow_repeated_keys`).

    The parser ignores what follows the first value.  As the first of two array elements, a
    value with anything behind it hides or moves the second: a digest of the text, which the
    text itself cannot hold."""
    mark = F.md5(col_of(text))
    v = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(',"'), mark, F.lit('"]')))
    whole = (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2) & (F.try_variant_get(v, "$[1]", "string") == mark)
    return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))


def decode_content(content) -> Column:
    """Stored cell text -> struct(summary, flag, reasoning), as the detail view shows it.

    Empty -> null struct fields; JSON -> summary (else value) trimmed, known flag or null,
    string reasoning or ''; anything else -> the raw text, grey, ''.
    """
    c = col_of(content)
    v = strict_json(c)
    parsed = v.isNotNull() & ~F.is_variant_null(v)
    empty = c.isNull() | (c == F.lit(""))
    summary = F.coalesce(variant_text(v, "$.summary"), variant_text(v, "$.value"), F.lit(""))
    flag = variant_text(v, "$.flag")
    reasoning = F.when(variant_is_string(v, "$.reasoning"), variant_text(v, "$.reasoning")).otherwise(F.lit(""))
    null_s = F.lit(None).cast("string")
    return F.struct(
        F.when(empty, null_s).when(parsed, ws_trim(summary)).otherwise(c).alias("summary"),
        F.when(empty, null_s).when(parsed, flag_or(flag, null_s)).otherwise(F.lit("grey")).alias("flag"),
        F.when(empty, null_s).when(parsed, reasoning).otherwise(F.lit("")).alias("reasoning"),
    )


def answer_fields(v: Column) -> list[Column]:
    """summary / flag / reasoning of one parsed answer object, as written to a cell."""
    summary = ws_trim(F.coalesce(variant_text(v, "$.summary"), F.lit("")))
    return [
        F.when(summary == F.lit(""), F.lit("Not addressed")).otherwise(summary).alias("summary"),
        flag_or(variant_text(v, "$.flag"), F.lit("grey")).alias("flag"),
        F.coalesce(variant_text(v, "$.reasoning"), F.lit("")).alias("reasoning"),
    ]


def strip_citations(text) -> Column:
    return F.regexp_replace(col_of(text), CITATION_PATTERN, "")


def number_column_index(v: Column) -> Column:
    """The JSON column_index when it is a JSON number (a quoted '2' does not count), as double."""
    t = F.schema_of_variant(F.variant_get(v, "$.column_index", "variant"))
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$.column_index", "double"))
