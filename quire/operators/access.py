"""Entitlements computed for all users at once, for filtering and audit.

The service answers "may this caller open X?" one request at a time; here each relation
is a table.  Share lists are exploded and equi-joined on the lower-cased email, so no step
compares every user with every resource.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ws_trim


def registered_emails(profiles: DataFrame) -> DataFrame:
    """(email_lc, user_id) for every profile with an email."""
    return profiles.where(F.col("email").isNotNull()).select(
        F.lower("email").alias("email_lc"), "user_id"
    )


def shared_users(resources: DataFrame, id_col: str, profiles: DataFrame) -> DataFrame:
    """(id_col, user_id) for registered users whose lower-cased email is a lower-cased,
    untrimmed entry of the resource's ``shared_with``; repeats collapse."""
    entries = resources.select(id_col, F.explode("shared_with").alias("_e")).select(
        id_col, F.lower("_e").alias("email_lc")
    ).distinct()
    return entries.join(registered_emails(profiles), "email_lc").select(id_col, "user_id").distinct()


def project_access(projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """Who can open each project: its owner, plus registered users on its share list.

    Output: project_id, user_id, is_owner.
    """
    owners = projects.select("project_id", F.col("owner_id").alias("user_id"), F.lit(True).alias("is_owner"))
    shared = shared_users(projects, "project_id", profiles).withColumn("is_owner", F.lit(False))
    return (
        owners.unionByName(shared)
        .groupBy("project_id", "user_id")
        .agg(F.max("is_owner").alias("is_owner"))
    )


def readable_by(pairs: DataFrame, catalog: DataFrame, access: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Keep the (document_id, user) rows of ``pairs`` where the user may read the document:
    the uploader, or anyone with access to the document's project.

    Applied to requested pairs only, never to all users x documents.  Unknown documents drop.
    """
    docs = catalog.select(
        "document_id", F.col("owner_id").alias("_doc_owner"), F.col("project_id").alias("_doc_project")
    )
    members = access.select(
        F.col("project_id").alias("_doc_project"), F.col("user_id").alias(user_col), F.lit(True).alias("_member")
    )
    return (
        pairs.join(docs, "document_id")
        .join(members, ["_doc_project", user_col], "left")
        .where((F.col("_doc_owner") == F.col(user_col)) | F.col("_member").isNotNull())
        .drop("_doc_owner", "_doc_project", "_member")
    )


def document_access(catalog: DataFrame, projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """Who can read each document: its uploader ('owner') or any member of its project
    ('project').  Output: document_id, user_id, via."""
    pa = project_access(projects, profiles)
    owners = catalog.select("document_id", F.col("owner_id").alias("user_id"), F.lit(0).alias("_p"))
    via_project = (
        catalog.where(F.col("project_id").isNotNull())
        .select("document_id", "project_id")
        .join(pa.select("project_id", "user_id"), "project_id")
        .select("document_id", "user_id", F.lit(1).alias("_p"))
    )
    return (
        owners.unionByName(via_project)
        .groupBy("document_id", "user_id")
        .agg(F.min("_p").alias("_p"))
        .select("document_id", "user_id", F.when(F.col("_p") == 0, "owner").otherwise("project").alias("via"))
    )


def review_access(reviews: DataFrame, projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """Who can open each review, via the first that applies: 'own', 'project', 'shared'."""
    pa = project_access(projects, profiles)
    own = reviews.select("review_id", F.col("owner_id").alias("user_id"), F.lit(0).alias("_p"))
    via_project = (
        reviews.where(F.col("project_id").isNotNull())
        .select("review_id", "project_id")
        .join(pa.select("project_id", "user_id"), "project_id")
        .select("review_id", "user_id", F.lit(1).alias("_p"))
    )
    shared = shared_users(reviews, "review_id", profiles).withColumn("_p", F.lit(2))
    via = F.element_at(F.array(F.lit("own"), F.lit("project"), F.lit("shared")), F.col("_p") + 1)
    return (
        own.unionByName(via_project)
        .unionByName(shared)
        .groupBy("review_id", "user_id")
        .agg(F.min("_p").alias("_p"))
        .select("review_id", "user_id", via.alias("via"))
    )


def chat_headers(messages: DataFrame) -> DataFrame:
    """One row per chat with its header fields (carried on every message row)."""
    return messages.groupBy("chat_id").agg(
        F.first("chat_user_id").alias("chat_user_id"),
        F.first("chat_project_id", ignorenulls=True).alias("chat_project_id"),
        F.first("chat_review_id", ignorenulls=True).alias("chat_review_id"),
        F.first("chat_title", ignorenulls=True).alias("chat_title"),
        F.min("chat_created_at").alias("chat_created_at"),
    )


def chat_access(messages: DataFrame, projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """can_open: the author or any project member; listed: the author or the project owner."""
    chats = chat_headers(messages)
    pa = project_access(projects, profiles)
    author = chats.select("chat_id", F.col("chat_user_id").alias("user_id"), F.lit(True).alias("can_open"),
                          F.lit(True).alias("listed"))
    members = (
        chats.where(F.col("chat_project_id").isNotNull())
        .select("chat_id", F.col("chat_project_id").alias("project_id"))
        .join(pa, "project_id")
        .select("chat_id", "user_id", F.lit(True).alias("can_open"), F.col("is_owner").alias("listed"))
    )
    return (
        author.unionByName(members)
        .groupBy("chat_id", "user_id")
        .agg(F.max("can_open").alias("can_open"), F.max("listed").alias("listed"))
    )


def normalise_share_list(entries) -> F.Column:
    """Trim, lower-case, drop blanks and repeats keeping first occurrences in order."""
    cleaned = F.transform(entries, lambda e: F.lower(ws_trim(e)))
    return F.array_distinct(F.filter(cleaned, lambda e: e != F.lit("")))


def normalise_shares(projects: DataFrame, reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each project's and review's share list as a request by its owner; a list naming
    the owner's own email is rejected whole (emails null)."""
    owner_email = profiles.select(F.col("user_id").alias("owner_id"), F.lower("email").alias("_owner_email"))

    def one(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        d = df.select(F.col(id_col).alias("resource_id"), "owner_id", normalise_share_list("shared_with").alias("_e"))
        d = d.join(owner_email, "owner_id", "left")
        rejected = F.coalesce(F.array_contains("_e", F.col("_owner_email")), F.lit(False))
        return d.select(
            F.lit(kind).alias("kind"), "resource_id", (~rejected).alias("accepted"),
            F.when(~rejected, F.col("_e")).alias("emails"),
        )

    return one(projects, "project", "project_id").unionByName(one(reviews, "review", "review_id"))


def roster(projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """People list of every project: the owner at position 0, then each share entry."""
    prof = profiles.select("user_id", "email", "display_name")
    owners = projects.select("project_id", F.col("owner_id").alias("user_id")).join(prof, "user_id", "left").select(
        "project_id", F.lit(0).alias("position"), F.lit("owner").alias("role"), "email", "display_name"
    )
    by_email = profiles.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("email")).agg(
        F.min_by("display_name", "user_id").alias("display_name")
    )
    members = (
        projects.select("project_id", F.posexplode("shared_with").alias("_pos", "_e"))
        .select("project_id", (F.col("_pos") + 1).alias("position"), F.lit("member").alias("role"),
                F.lower("_e").alias("email"))
        .join(by_email, "email", "left")
        .select("project_id", "position", "role", "email", "display_name")
    )
    return owners.unionByName(members)


DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
MONTHLY_CREDITS = 999_999


def roll_credits(profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Past the reset date, usage returns to 0 and the next reset is as_of + 30 days."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    rolled = as_of_ts > F.col("credits_reset_at")
    used = F.when(rolled, F.lit(0)).otherwise(F.col("credits_used"))
    return profiles.select(
        "user_id",
        used.cast("int").alias("credits_used"),
        F.when(rolled, as_of_ts + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("credits_reset_at")).alias("credits_reset_at"),
        F.greatest(F.lit(MONTHLY_CREDITS) - used, F.lit(0)).cast("int").alias("remaining"),
        F.coalesce(rolled, F.lit(False)).alias("rolled"),
    )
