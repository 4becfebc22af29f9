"""Identity resolution: link user ids that share a cookie or email address."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.json_text import string_member
from boardpulse.graphs.components import connected_components
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace, materialize


def _extract_identifiers(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each known user's distinct non-empty cookies and ASCII-lowercased email."""
    cookie = string_member(F.col("response_details"), "cookie")
    cookies = (
        logs.select("user_id", F.lit("cookie").alias("kind"), cookie.alias("sign"))
        .filter(F.col("sign") != "")
        .distinct()
    )
    user_ids = users.select("user_id")
    cookies = lookup(
        cookies, user_ids, ["user_id"], "sign", how="inner", skewed_like=logs
    )
    email = F.translate("email", ascii_uppercase, ascii_lowercase)
    return cookies.union(
        users.filter(F.col("email") != "").select("user_id", F.lit("email"), email)
    )


def resolve_identities(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Group users that are transitively linked by shared identifiers.

    Returns every user with their group's minimum user id and size. Users sharing an identifier are
    linked to the minimum user id among them rather than pairwise, so a cookie shared by a million
    users produces only a million edges.
    """
    with Workspace(logs.sparkSession) as workspace:
        identifiers = workspace.save(_extract_identifiers(logs, users))
        min_user_ids = identifiers.groupBy("kind", "sign").agg(
            F.min("user_id").alias("anchor")
        )
        edges = lookup(identifiers, min_user_ids, ["kind", "sign"], spread_by="user_id")
        components = connected_components(edges.select("user_id", "anchor"), workspace)
        linked_users = materialize(components.toDF("user_id", "identity_id"))
    sizes = linked_users.groupBy("identity_id").agg(
        (F.count("*") + 1).alias("identity_size")
    )
    identities = users.join(linked_users, "user_id", "left").select(
        "user_id", F.coalesce("identity_id", "user_id").alias("identity_id")
    )
    joined = lookup(
        identities,
        sizes,
        ["identity_id"],
        spread_by="user_id",
        skewed_like=linked_users,
    )
    return joined.select("user_id", "identity_id", "identity_size").fillna(
        {"identity_size": 1}
    )
