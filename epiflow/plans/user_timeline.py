"""Users, accounts and sessions after all logged requests, each on the state before it.

Requests of all kinds are applied in one order (received_at, request_id).  Only
stored users can be named, so who exists when follows from the first deletion
of each.  Who holds which e-mail is decided for creates, edits and deletions
together.  All else is the last value given by the requests that count, one
aggregate per user, whatever the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions import json_fields as J
from epiflow.functions.common import normalise_email, trim_unicode
from epiflow.plans import users as U
from epiflow.plans.requests import last_segment, segment_from_end
from epiflow.sources import shared_dir

STEP_COLUMNS = ["request_id", "received_at", "at", "kind", "target", "new_email", "name", "role", "banned", "image", "reason", "password"]


def user_steps(log: DataFrame) -> DataFrame:
    """All valid user requests in one shape: what kind each is, whom it names and
    what it gives.  ``image`` is a struct, so that one set to null can be told from one left out."""
    body, kind = F.col("body"), F.col("route")
    image, reason = (trim_unicode(J.string_field(body, c)) for c in ("image", "reason"))
    target = (F.when(kind == "create", F.concat(F.lit("new:"), F.col("request_id"))).when(kind == "update", last_segment())
              .when(kind == "update_me", F.col("user_id")).when(kind == "deactivate", U.target_user(me_means_caller=True))
              .when(kind == "password", segment_from_end(2)))
    bodied = U.validated_requests(log).where("valid").select(
        "request_id", "received_at", F.struct("received_at", "request_id").alias("at"), kind.alias("kind"), target.alias("target"),
        F.when(kind.isin("create", "update"), normalise_email(J.string_field(body, "email"))).alias("new_email"),
        F.when(kind.isin("create", "update", "update_me"), trim_unicode(J.string_field(body, "name"))).alias("name"),
        F.when(kind.isin("create", "update"), J.string_field(body, "role")).alias("role"),
        F.when(kind == "deactivate", True).when(kind == "update", J.boolean_field(body, "banned")).alias("banned"),
        F.when((kind == "update_me") & J.present(body, "image"), F.struct(F.when(image != "", image).alias("v"))).alias("image"),
        F.when(kind == "deactivate", F.coalesce(F.when(reason != "", reason), F.lit(U.DEFAULT_BAN_REASON))).alias("reason"),
        F.when(kind.isin("create", "password"), J.string_field(body, "password")).alias("password"))
    plain = [requests.select("request_id", "received_at", F.struct("received_at", "request_id").alias("at"), F.lit(name).alias("kind"), "target",
                             F.lit(banned).cast("boolean").alias("banned"))
             for requests, name, banned in ((U.activate_requests(log), "activate", False), (U.delete_requests(log), "delete", None))]
    return bodied.unionByName(plain[0], allowMissingColumns=True).unionByName(plain[1], allowMissingColumns=True).select(*STEP_COLUMNS)


def _last(value: str | Column, given: Column) -> Column:
    """The value of the last request for which ``given`` holds, in a struct; null if there is none."""
    return F.max_by(F.struct((F.col(value) if isinstance(value, str) else value).alias("v")), F.when(given, F.col("at")))


def _accounts(accounts: DataFrame, passwords: DataFrame, gone: DataFrame) -> DataFrame:
    """All accounts at the end: those of deleted users and those linked to one are
    removed, and passwords set go to the credential account that the user had then, or to a new one.

    ``passwords`` are the requests that count, of users who remain."""
    gone = gone.select(F.col("target").alias("_gone"), F.col("gone").alias("removed"))
    ends = accounts.join(gone.select("_gone"), F.col("userId") == F.col("_gone"), "left_anti").join(
        gone, F.col("accountId") == F.col("_gone"), "left").drop("_gone")
    credential = F.col("providerId") == U.CREDENTIAL_PROVIDER
    # of a removed account only the moment matters: passwords set after it make a new one
    old = ends.where(credential).select(F.col("userId").alias("target"), "removed", F.col("id").alias("old_id"))
    after = passwords.join(old, "target", "left").where(F.col("removed").isNull() | (F.col("at") > F.col("removed"))).groupBy("target").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("password", "at").alias("clear"),
        F.first(F.when(F.col("removed").isNull(), F.col("old_id"))).alias("old_id"))
    new_id = F.concat(F.lit(U.NEW_ACCOUNT_PREFIX), F.col("first.request_id"))
    made = after.select(F.col("target").alias("_user"), F.coalesce("old_id", new_id).alias("_id"), "old_id", "first", "last", "clear").withColumn(
        "_password", U.password_hash(F.col("clear"), F.col("_id"))).drop("clear")
    kept = ends.where(F.col("removed").isNull()).join(made.where("old_id is not null"), F.col("id") == F.col("old_id"), "left").select(*[
        F.coalesce("_password", "password").alias(c) if c == "password" else F.coalesce("last.received_at", "updatedAt").alias(c) if c == "updatedAt"
        else F.col(c) for c in U.ACCOUNT_COLUMNS])
    return kept.unionByName(made.where("old_id is null").select(
        F.col("_id").alias("id"), F.col("_user").alias("userId"), F.col("_user").alias("accountId"), F.lit(U.CREDENTIAL_PROVIDER).alias("providerId"),
        F.col("_password").alias("password"), F.col("first.received_at").alias("createdAt"), F.col("last.received_at").alias("updatedAt")),
        allowMissingColumns=True)


def user_replay(log: DataFrame, users: DataFrame, accounts: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """The tables ``users``, ``accounts`` and ``sessions`` at the end; ``refused``
    requests, whose e-mail was taken; ``unknown`` ones, whose user did not exist
    then; and ``summary``, one row per user with ref (the stored id, or 'new:' and the
    request_id), the number of sessions and whether a password can be used."""
    shared_dir(log.sparkSession)
    steps = user_steps(log).checkpoint()  # bodies are decoded once for all that follows
    made, naming = steps.where("kind = 'create'"), steps.where("kind != 'create'")
    known = users.select("id").join(naming.select(F.col("target").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("target"), F.lit(True).alias("known"))
    gone = naming.where("kind = 'delete'").join(known, "target").groupBy("target").agg(F.min("at").alias("gone"))
    judged = naming.join(known, "target", "left").join(gone, "target", "left").withColumn(
        "counts", F.coalesce(F.col("known") & (F.col("gone").isNull() | (F.col("at") <= F.col("gone"))), F.lit(False)))
    counting = judged.where("counts").select(*STEP_COLUMNS, "gone")

    given = counting.where("new_email is not null").select(*STEP_COLUMNS).unionByName(made)
    taken = U.refused_email_changes(given, users, counting.where("kind = 'delete'")).where("refused").select("request_id")
    applied = counting.where("gone is null").join(taken, "request_id", "left_anti")
    created = made.join(taken, "request_id", "left_anti")

    lifts = F.coalesce(~F.col("banned"), F.lit(False))
    last = applied.groupBy(F.col("target").alias("id")).agg(
        *[_last(c, F.col(c).isNotNull()).alias(f"_{c}") for c in ("name", "role", "banned")],
        _last("new_email", F.col("new_email").isNotNull()).alias("_email"), _last("image.v", F.col("image").isNotNull()).alias("_image"),
        _last("reason", F.col("reason").isNotNull() | lifts).alias("_banReason"),
        _last(F.lit(None).cast("timestamp"), F.col("reason").isNotNull() | lifts).alias("_banExpires"),
        _last("received_at", F.col("kind") != "password").alias("_updatedAt"),
        F.bool_or(F.col("kind") == "deactivate").alias("signed_out"))
    left = users.select(*U.USER_COLUMNS).join(gone.select(F.col("target").alias("id")), "id", "left_anti").join(last, "id", "left")
    stored = left.select(F.col("id").alias("ref"), *[
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c) if f"_{c}" in last.columns else F.col(c)
        for c in U.USER_COLUMNS])
    new_id = F.concat(F.lit(U.NEW_USER_PREFIX), F.col("request_id"))
    new = created.select(
        F.col("target").alias("ref"), new_id.alias("id"), "name", F.col("new_email").alias("email"), F.lit(True).alias("emailVerified"),
        F.coalesce("role", F.lit(U.DEFAULT_ROLE)).alias("role"), F.lit(False).alias("banned"), F.col("received_at").alias("createdAt"),
        F.col("received_at").alias("updatedAt"))
    everyone = stored.unionByName(new, allowMissingColumns=True)

    ended = gone.select(F.col("target").alias("userId")).unionByName(last.where("signed_out").select(F.col("id").alias("userId")))
    open_sessions = sessions.join(ended, "userId", "left_anti").select(*sessions.columns)
    passwords = applied.where("kind = 'password'").select("target", "at", "password").unionByName(
        created.where("password is not null").select(new_id.alias("target"), "at", "password"))
    final_accounts = _accounts(accounts, passwords, gone)
    counts = open_sessions.groupBy(F.col("userId").alias("id")).agg(F.count("*").alias("sessions"))
    usable = final_accounts.where(F.col("providerId") == U.CREDENTIAL_PROVIDER).select(F.col("userId").alias("id"), F.lit(True).alias("has_credential")).distinct()
    return {
        "summary": everyone.join(counts, "id", "left").join(usable, "id", "left").select(
            "ref", *[c for c in U.USER_COLUMNS if c != "id"], F.coalesce("sessions", F.lit(0)).alias("sessions"),
            F.coalesce("has_credential", F.lit(False)).alias("has_credential")),
        "users": everyone.select(*U.USER_COLUMNS), "accounts": final_accounts, "sessions": open_sessions,
        "refused": steps.join(taken, "request_id", "left_semi").select("request_id", "received_at", "target", F.lit("email already in use").alias("reason")),
        "unknown": judged.where("not counts").select("request_id", "received_at", "target"),
    }
