"""Column presets and prompt drafting for review columns.

What a column should hold shows in its title: "Signing date" asks for a date, "Is subletting
allowed" for a yes or no.  A column without a prompt takes the answer format of the first kind
of question whose words occur in its title, and a prompt that fits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ws_trim
from quire.operators.grid import review_columns

# (kind of question, words that signal it, format, tags, prompt), in order of precedence.
PRESETS = [
    ("currency", ["currency", "currencies"], "currency", None, "In which currencies is \"{title}\" stated?"),
    ("date", ["date", "deadline", "expiry", "when"], "date", None, "Which date does the document set for \"{title}\"?"),
    ("percentage", ["percent", "percentage", "rate", "ratio"], "percentage", None,
     "Which percentage applies to \"{title}\"?"),
    ("amount", ["amount", "cap", "cost", "costs", "fee", "fees", "price", "rent", "salary"], "monetary_amount", None,
     "Which sum of money does the document give for \"{title}\"?"),
    ("count", ["count", "days", "months", "number", "quantity", "years"], "number", None,
     "Which number does the document give for \"{title}\"?"),
    ("assessment", ["exposure", "priority", "rating", "risk", "severity"], "tag", ["Low", "Medium", "High"],
     "Assess \"{title}\" from what the document says."),
    ("decision", ["allowed", "are", "can", "does", "is", "may", "permitted", "required", "whether"], "yes_no", None,
     "Answer yes or no, with the clause that decides it: \"{title}\"."),
    ("list", ["conditions", "exceptions", "list", "names", "obligations", "parties", "who"], "bulleted_list", None,
     "List everything the document names under \"{title}\", one item a line."),
]

FALLBACK = "Summarise what the document says about \"{title}\" and cite it; if it says nothing, answer Not addressed."


def _matching_preset(title: Column) -> Column:
    """The first preset with a word of ``title``, as a struct; null if none has."""
    words = F.split(F.lower(title), r"[^\p{L}]+")
    kind = "struct<preset:string,format:string,tags:array<string>,prompt:string>"
    found = F.lit(None).cast(kind)
    for name, signals, answer, tags, prompt in reversed(PRESETS):
        preset = F.struct(F.lit(name), F.lit(answer), F.array(*map(F.lit, tags)) if tags else F.lit(None), F.lit(prompt))
        found = F.when(F.arrays_overlap(words, F.array(*map(F.lit, signals))), preset.cast(kind)).otherwise(found)
    return found


def resolve_presets(reviews: DataFrame) -> DataFrame:
    """Every column with its prompt, format and tags.  Stored prompts win, with the format and
    tags beside them; a column without a prompt takes the first matching preset, else a generic
    prompt.  Columns without a title and a prompt have none."""
    title = ws_trim(F.coalesce("name", F.lit("")))
    cols = review_columns(reviews).withColumn("p", _matching_preset(title))
    needs = F.coalesce(ws_trim("prompt"), F.lit("")) == ""
    matched = needs & F.col("p").isNotNull()
    template = F.coalesce(F.col("p.prompt"), F.lit(FALLBACK))
    return cols.select(
        "review_id", "column_index", "name",
        F.when(~needs, F.col("prompt")).when(title != "", F.replace(template, F.lit("{title}"), title)).alias("prompt"),
        F.when(matched, F.col("p.format")).otherwise(F.col("format")).alias("format"),
        F.when(matched, F.col("p.tags")).otherwise(F.col("tags")).alias("tags"),
        F.when(needs, F.coalesce(F.col("p.preset"), F.lit("generic"))).alias("preset"),
    )


_FORMAT_HINTS = {
    "yes_no": "Answer [[Yes]] or [[No]].",
    "date": "Answer with a date such as 1 January 2025.",
    "number": "Answer with a number only.",
    "percentage": "Answer with a percentage such as 4.5%.",
    "monetary_amount": "Answer with the amount and its currency.",
    "currency": "Answer with currency codes in double brackets, such as [[EUR]].",
    "bulleted_list": "Answer as a bulleted list.",
    "tag": "Answer with exactly one of the tags in double brackets.",
}


def template_prompt_replies(columns: DataFrame) -> DataFrame:
    """A deterministic stand-in for the model that drafts prompts: one JSON reply per column."""
    hint = F.lit(None).cast("string")
    for f, h in _FORMAT_HINTS.items():
        hint = F.when(F.col("format") == f, F.lit(h)).otherwise(hint)
    tags = F.when(F.size(F.coalesce("tags", F.array().cast("array<string>"))) > 0,
                  F.concat(F.lit(" Tags: "), F.array_join("tags", ", "), F.lit(".")))
    prompt = F.concat_ws(" ", F.concat(F.lit("Find what the document says about "), ws_trim("name"), F.lit(".")), hint, tags)
    return columns.select("review_id", "column_index",
                          F.when(F.coalesce(ws_trim("name"), F.lit("")) != "", F.to_json(F.struct(prompt.alias("prompt"))))
                          .alias("reply"))


def draft_column_prompts(reviews: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """A drafted prompt per column from a backend's JSON reply ({"prompt": ...}); an empty
    or non-JSON reply is an error."""
    cols = review_columns(reviews)
    r = replies if replies is not None else template_prompt_replies(cols)
    j = cols.select("review_id", "column_index", "name", "format").join(r, ["review_id", "column_index"], "left")
    prompt = F.get_json_object("reply", "$.prompt")
    ok = prompt.isNotNull() & (ws_trim(prompt) != "")
    return j.select("review_id", "column_index", "name", "format", F.when(ok, ws_trim(prompt)).alias("prompt"),
                    F.when(ok, "ok").otherwise("error").alias("status"))
