"""Saved workflows (assistant prompts and column templates) as each user sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank, ws_trim
from quire.operators.access import registered_emails


def visible_workflows(workflows: DataFrame, hidden: DataFrame, profiles: DataFrame) -> DataFrame:
    """(user_id, workflow_id, source, can_edit, shared_by_id), one row per registered user and
    workflow: built-ins the user has not hidden, their own, and those shared with their email.

    A workflow reached in several ways counts as own before shared.  Built-ins are a short list
    that every user sees, so they are paired with all users."""
    users = profiles.select("user_id").distinct()
    nobody = F.lit(None).cast("bigint").alias("shared_by_id")
    builtin = (users.crossJoin(workflows.where("is_system").select("workflow_id"))
               .join(hidden.select("user_id", "workflow_id"), ["user_id", "workflow_id"], "left_anti")
               .select("user_id", "workflow_id", F.lit(2).alias("rank"), F.lit(False).alias("can_edit"), nobody))
    own = (workflows.where(~F.col("is_system")).select(F.col("owner_id").alias("user_id"), "workflow_id")
           .join(users, "user_id", "left_semi")
           .select("user_id", "workflow_id", F.lit(0).alias("rank"), F.lit(True).alias("can_edit"), nobody))
    shared = (workflows.select("workflow_id", F.explode("shares").alias("s"))
              .select("workflow_id", F.lower("s.shared_with_email").alias("email_lc"), "s.allow_edit", "s.shared_by_id")
              .join(registered_emails(profiles), "email_lc")
              .select("user_id", "workflow_id", F.lit(1).alias("rank"), F.coalesce("allow_edit", F.lit(False)).alias("can_edit"), "shared_by_id"))
    # The smallest struct wins; of several shares, one that allows editing.
    way = F.struct("rank", (~F.col("can_edit")).alias("read_only"), "shared_by_id")
    best = builtin.unionByName(own).unionByName(shared).groupBy("user_id", "workflow_id").agg(F.min(way).alias("w"))
    source = F.element_at(F.array(F.lit("own"), F.lit("shared"), F.lit("builtin")), F.col("w.rank") + 1)
    return best.select("user_id", "workflow_id", source.alias("source"), (~F.col("w.read_only")).alias("can_edit"), "w.shared_by_id")


def workflow_catalog(workflows: DataFrame, hidden: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user's workflow list: title, type and practice as stored, whether they may edit it,
    who shared it (display name, else email), and for assistant workflows the prompt.

    ``priority`` orders the prompts an assistant is offered: own ones first, then shared, then
    built-in; it is null for templates and for workflows without a prompt."""
    sharer = profiles.select(F.col("user_id").alias("shared_by_id"),
                             F.when(is_blank("display_name"), F.col("email")).otherwise(ws_trim("display_name")).alias("shared_by"))
    listed = visible_workflows(workflows, hidden, profiles).join(
        workflows.select("workflow_id", "title", "type", "practice", "prompt_md"), "workflow_id").join(sharer, "shared_by_id", "left")
    has_prompt = (F.col("type") == "assistant") & ~is_blank("prompt_md")
    place = F.when(F.col("source") == "own", 1).when(F.col("source") == "shared", 2).otherwise(3)
    return listed.select("user_id", "workflow_id", "title", "type", "practice", "source", "can_edit", "shared_by",
                         F.when(has_prompt, F.col("prompt_md")).alias("prompt"), F.when(has_prompt, place).alias("priority"))
