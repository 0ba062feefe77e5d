"""Jobs over the user, account and session tables.

Listings (public view, paged search, e-mail conflicts), validation of
logged user requests, and replays of those requests: create, admin and
self-service edits, deactivation, activation, deletion with dependents,
password upserts and the administrator seed.  Each replay returns the
changed rows and its side outputs as DataFrames; ``write_*`` functions in
``epiflow.plans.writes`` persist them as new table snapshots.

Requests are reduced to one row per user (or per e-mail) with
``max_by``/``min_by`` aggregations before they meet the tables, so a
replay never fans out, and a busy user is folded by partial aggregation
instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import json_fields as J
from epiflow.functions.common import containing, normalise_email, trim_unicode, utc_millis_text
from epiflow.operators.paging import DEFAULT_LIMIT, DEFAULT_PAGE, page_of, with_pages
from epiflow.operators.ranking import with_positions
from epiflow.plans.requests import segment_from_end, with_decoded_body

USER_COLUMNS = ["id", "name", "email", "emailVerified", "image", "role", "banned", "banReason",
                "banExpires", "createdAt", "updatedAt"]
ACCOUNT_COLUMNS = ["id", "userId", "accountId", "providerId", "password", "accessToken", "refreshToken",
                   "idToken", "accessTokenExpiresAt", "refreshTokenExpiresAt", "scope", "createdAt",
                   "updatedAt"]
ROLES = ("user", "admin")
DEFAULT_ROLE = "user"
CREDENTIAL_PROVIDER = "credential"
DEFAULT_BAN_REASON = "Account deactivated"
MIN_PASSWORD_LENGTH = 8
MAX_REASON_LENGTH = 500
NEW_USER_PREFIX = "usr_req_"
NEW_ACCOUNT_PREFIX = "acc_req_"
SEED_USER_PREFIX = "usr_seed_"
SEED_ACCOUNT_PREFIX = "acc_seed_"

# E-mail form accepted by the user routes (anchored at the very end of the
# text, so a trailing line break does not pass).
EMAIL_PATTERN = (r"^(?!\.)(?!.*\.\.)[A-Za-z0-9_'+.-]*[A-Za-z0-9_+-]@"
                 r"([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}\z")

USERS_PATH = "/api/users"


def js_length(c: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript counts string length."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


# --- public view and listings ---

def serialize(users: DataFrame, *others: str) -> DataFrame:
    """The public view of users, with ``others`` of their columns unchanged."""
    role = F.col("role")
    return users.select(
        "id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("name", F.lit("")).alias("fullName"),
        F.coalesce(normalise_email("email"), F.lit("")).alias("email"),
        "emailVerified", "image",
        F.when(role.isin(*ROLES), role).otherwise(F.lit(DEFAULT_ROLE)).alias("role"),
        F.when(F.col("banned"), F.lit("inactive")).otherwise(F.lit("active")).alias("status"),
        "banned", "banReason",
        utc_millis_text("banExpires").alias("banExpires"),
        utc_millis_text("createdAt").alias("createdAt"),
        utc_millis_text("updatedAt").alias("updatedAt"),
        *others,
    )


def email_normalise(users: DataFrame) -> DataFrame:
    """Stored e-mail and its normalised form (outer white space removed,
    lower-cased), the form every e-mail comparison uses."""
    return users.select("id", "email", normalise_email("email").alias("email_normalised"))


def role_normalise(users: DataFrame) -> DataFrame:
    """Stored role and the role the service acts on: 'user' or 'admin'
    exactly, anything else counts as 'user'."""
    role = F.col("role")
    return users.select("id", "role", F.when(role.isin(*ROLES), role).otherwise(F.lit(DEFAULT_ROLE))
                        .alias("role_normalised"))


def matching_users(users: DataFrame, search: str | None, status: str | None) -> DataFrame:
    """Users whose stored name, e-mail or role contains the text, and who are active or inactive, if either is given."""
    if search:
        pattern = containing(search)
        users = users.where(F.coalesce(F.col("name").ilike(pattern), F.lit(False)) | F.coalesce(F.col("email").ilike(pattern), F.lit(False))
                            | F.coalesce(F.col("role").ilike(pattern), F.lit(False)))
    if status in ("active", "inactive"):
        users = users.where(F.col("banned") == (status == "inactive"))
    return users.select(*USER_COLUMNS)


def newest_users_first() -> list[Column]:
    return [F.col("createdAt").desc(), F.col("id").asc()]


def user_page(users: DataFrame, search: str | None = None, status: str | None = None,
              page: int = DEFAULT_PAGE, limit: int = DEFAULT_LIMIT) -> DataFrame:
    return serialize(page_of(matching_users(users, search, status), newest_users_first(), page, limit), "position", "total").orderBy("position")


def user_search_all(users: DataFrame, search: str | None, status: str | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """All matches of a search, newest first, each with its position, the page that shows it and the total."""
    placed = with_positions(matching_users(users, search, status), newest_users_first())
    return serialize(with_pages(placed, limit), "position", "page", "total")


def email_conflicts(users: DataFrame) -> DataFrame:
    return (users.where(F.col("email").isNotNull())
            .groupBy(normalise_email("email").alias("email"))
            .agg(F.count(F.lit(1)).alias("user_count"), F.sort_array(F.collect_list("id")).alias("user_ids"))
            .where(F.col("user_count") >= 2))


# --- validation of logged requests ---

def route_of() -> Column:
    """The user route a request addresses, or NULL."""
    m, p = F.col("method"), F.col("path")
    one = r"^/api/users/[^/]+$"
    return (F.when((m == "POST") & (p == USERS_PATH), F.lit("create"))
            .when((m == "PATCH") & (p == USERS_PATH + "/me"), F.lit("update_me"))
            .when((m == "PATCH") & p.rlike(one), F.lit("update"))
            .when((m == "POST") & p.rlike(r"^/api/users/[^/]+/deactivate$"), F.lit("deactivate"))
            .when((m == "POST") & p.rlike(r"^/api/users/[^/]+/password$"), F.lit("password")))


# fields each route reads, and which of them are required
ROUTE_FIELDS = {
    "create": {"name": True, "email": True, "password": False, "role": False},
    "update": {"name": False, "email": False, "role": False, "banned": False},
    "update_me": {"name": False, "image": False},
    "deactivate": {"reason": False},
    "password": {"password": True},
}


def _field_ok(b: Column, name: str) -> Column:
    """Whether a present field passes its rule."""
    text = J.string_field(b, name)
    if name == "name":
        return js_length(trim_unicode(text)) >= 1
    if name == "email":
        return text.rlike(EMAIL_PATTERN)
    if name == "password":
        return js_length(text) >= MIN_PASSWORD_LENGTH
    if name == "role":
        return text.isin(*ROLES)
    if name == "banned":
        return J.is_boolean(b, "banned")
    if name == "reason":
        return js_length(trim_unicode(text)) <= MAX_REASON_LENGTH
    if name == "image":
        return J.is_string(b, "image") | J.is_null(b, "image")
    raise ValueError(name)


def _errors(route: str) -> Column:
    b = F.col("body")
    checks = []
    for name, required in ROUTE_FIELDS[route].items():
        ok = F.coalesce(_field_ok(b, name), F.lit(False))
        failed = ~ok if required else (J.present(b, name) & ~ok)
        checks.append(F.when(failed, F.lit(name)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validated_requests(log: DataFrame) -> DataFrame:
    """Requests of the user routes with ``route``, ``valid``, ``errors`` and
    the decoded body (a VARIANT for objects)."""
    req = with_decoded_body(log.withColumn("route", route_of()).where(F.col("route").isNotNull()))
    not_object = F.coalesce(F.col("body_kind"), F.lit("absent")) != "object"
    errors = F.when(not_object, F.array(F.lit("body")))
    for route in ROUTE_FIELDS:
        errors = errors.when(F.col("route") == route, _errors(route))
    return (req.withColumn("errors", errors.otherwise(F.array().cast("array<string>")))
            .withColumn("valid", F.size("errors") == 0))


def user_validate(log: DataFrame) -> DataFrame:
    return validated_requests(log).select("request_id", "route", "valid", "errors")


# --- replays ---

def target_user(me_means_caller: bool) -> Column:
    seg = segment_from_end(2)
    if me_means_caller:
        return F.when(seg == "me", F.col("user_id")).otherwise(seg)
    return seg


def _existing(req: DataFrame, users: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(requests naming an existing user, requests naming none).

    The user table is first cut down to the ids the requests name (a semi
    join whose small side, the requests, can be broadcast), so the whole
    table is scanned once but never shuffled."""
    named = req.select(F.col(key).alias("id")).distinct()
    found = users.select("id").join(named, "id", "left_semi").select(F.col("id").alias(key))
    return req.join(found, key, "left_semi"), req.join(found, key, "left_anti")


def user_create_batch(log: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """New users, their credential accounts, users to invite, quarantine."""
    req = validated_requests(log).where(F.col("route") == "create")
    b = F.col("body")
    staged = req.where(F.col("valid")).select(
        "request_id", "received_at",
        normalise_email(J.string_field(b, "email")).alias("email"),
        trim_unicode(J.string_field(b, "name")).alias("name"),
        F.coalesce(J.string_field(b, "role"), F.lit(DEFAULT_ROLE)).alias("role"),
        J.string_field(b, "password").alias("_password"),
    )
    # stored e-mails that some request asks for (the requests are the small side)
    asked = staged.select("email").distinct()
    taken = (users.where(F.col("email").isNotNull()).select(normalise_email("email").alias("email"))
             .join(asked, "email", "left_semi").distinct())
    fresh = staged.join(taken, "email", "left_anti")
    # first request per e-mail wins; later repeats are refused
    first = fresh.groupBy("email").agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
    accepted = fresh.join(first.select("email", F.col("_first.request_id").alias("request_id")),
                          ["email", "request_id"], "left_semi")
    new_users = accepted.select(
        "request_id",
        F.concat(F.lit(NEW_USER_PREFIX), F.col("request_id").cast("string")).alias("id"),
        "name", "email", F.lit(True).alias("emailVerified"), F.lit(None).cast("string").alias("image"),
        "role", F.lit(False).alias("banned"), F.lit(None).cast("string").alias("banReason"),
        F.lit(None).cast("timestamp").alias("banExpires"),
        F.col("received_at").alias("createdAt"), F.col("received_at").alias("updatedAt"),
        F.col("_password").isNotNull().alias("has_password"), "_password",
    )
    accounts = new_users.where(F.col("has_password")).select(
        F.concat(F.lit(NEW_ACCOUNT_PREFIX), F.col("request_id").cast("string")).alias("id"),
        F.col("id").alias("userId"), F.col("id").alias("accountId"),
        F.lit(CREDENTIAL_PROVIDER).alias("providerId"),
        password_hash(F.col("_password"), F.col("id")).alias("password"),
        *[F.lit(None).cast("string").alias(c) for c in ("accessToken", "refreshToken", "idToken")],
        *[F.lit(None).cast("timestamp").alias(c) for c in ("accessTokenExpiresAt", "refreshTokenExpiresAt")],
        F.lit(None).cast("string").alias("scope"), "createdAt", "updatedAt",
    )
    invite = new_users.where(~F.col("has_password")).select("id", "email", "name")
    refused_taken = staged.join(taken, "email", "left_semi").select(
        "request_id", "received_at", F.lit("email already in use").alias("reason"))
    refused_repeat = fresh.join(accepted.select("request_id"), "request_id", "left_anti").select(
        "request_id", "received_at", F.lit("email repeated in batch").alias("reason"))
    invalid = req.where(~F.col("valid")).select(
        "request_id", "received_at", F.concat(F.lit("invalid: "), F.array_join("errors", ",")).alias("reason"))
    return {
        "users": new_users.drop("_password"),
        "accounts": accounts,
        "invite": invite,
        "quarantine": invalid.unionByName(refused_taken).unionByName(refused_repeat),
    }


def password_hash(password: Column, salt: Column) -> Column:
    """Salted SHA-256 of a password, as 'sha256$<salt>$<hex>'; the clear
    text is never stored."""
    return F.concat(F.lit("sha256$"), salt, F.lit("$"), F.sha2(F.concat(salt, F.lit(":"), password), 256))


def _last_by(value: Column, present: Column, order: Column) -> Column:
    """Value of the last request (by ``order``) in which the field is present;
    the value may be NULL.  Returns struct<v> or NULL when never present."""
    return F.max_by(F.struct(value.alias("v")), F.when(present, order))


def user_me_patch(log: DataFrame, users: DataFrame) -> DataFrame:
    req = validated_requests(log).where((F.col("route") == "update_me") & F.col("valid"))
    req, _ = _existing(req.withColumn("target", F.col("user_id")), users, "target")
    b = F.col("body")
    order = F.struct("received_at", "request_id")
    image = trim_unicode(J.string_field(b, "image"))
    last = req.groupBy("target").agg(
        _last_by(trim_unicode(J.string_field(b, "name")), J.present(b, "name"), order).alias("_name"),
        _last_by(F.when(image != "", image), J.present(b, "image"), order).alias("_image"),
        F.max("received_at").alias("_at"),
    )
    u = users.select(*USER_COLUMNS)
    joined = u.join(last, u.id == last.target)
    return joined.select(*[
        F.when(F.col("_name").isNotNull(), F.col("_name.v")).otherwise(F.col("name")).alias("name") if c == "name"
        else F.when(F.col("_image").isNotNull(), F.col("_image.v")).otherwise(F.col("image")).alias("image")
        if c == "image" else F.col("_at").alias("updatedAt") if c == "updatedAt" else F.col(c)
        for c in USER_COLUMNS])


def user_deactivate(log: DataFrame, users: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    req = validated_requests(log).where((F.col("route") == "deactivate") & F.col("valid"))
    req = req.withColumn("target", target_user(me_means_caller=True))
    known, unknown = _existing(req, users, "target")
    reason = trim_unicode(J.string_field(F.col("body"), "reason"))
    last = known.groupBy("target").agg(
        F.max_by(F.struct(F.coalesce(F.when(reason != "", reason), F.lit(DEFAULT_BAN_REASON)).alias("reason"),
                          F.col("received_at").alias("at")),
                 F.struct("received_at", "request_id")).alias("_last"))
    targets = last.select(F.col("target").alias("userId"))
    per_user_sessions = (sessions.join(targets, "userId", "left_semi")
                         .groupBy(F.col("userId").alias("target")).agg(F.count(F.lit(1)).alias("_n")))
    changed = (last.join(per_user_sessions, "target", "left")
               .select(F.col("target").alias("id"), F.lit(True).alias("banned"),
                       F.col("_last.reason").alias("banReason"),
                       F.lit(None).cast("timestamp").alias("banExpires"),
                       F.col("_last.at").alias("updatedAt"),
                       F.coalesce("_n", F.lit(0)).cast("bigint").alias("sessions_removed")))
    remaining_sessions = (sessions.join(changed.select(F.col("id").alias("userId")), "userId", "left_anti")
                          .select(*sessions.columns))
    return {"changes": changed, "sessions": remaining_sessions,
            "unknown": unknown.select("request_id", "received_at", "target")}


def activate_requests(log: DataFrame) -> DataFrame:
    return log.where((F.col("method") == "POST") & F.col("path").rlike(r"^/api/users/[^/]+/activate$")).withColumn(
        "target", segment_from_end(2))


def user_activate(log: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    known, unknown = _existing(activate_requests(log), users, "target")
    changed = known.groupBy(F.col("target").alias("id")).agg(F.max("received_at").alias("updatedAt")).select(
        "id", F.lit(False).alias("banned"), F.lit(None).cast("string").alias("banReason"),
        F.lit(None).cast("timestamp").alias("banExpires"), "updatedAt")
    return {"changes": changed, "unknown": unknown.select("request_id", "received_at", "target")}


def delete_requests(log: DataFrame) -> DataFrame:
    req = log.where((F.col("method") == "DELETE") & F.col("path").rlike(r"^/api/users/[^/]+$"))
    last = F.element_at(F.split(F.col("path"), "/"), -1)
    return req.withColumn("target", F.when(last == "me", F.col("user_id")).otherwise(last))


def user_delete_cascade(log: DataFrame, users: DataFrame, accounts: DataFrame,
                        sessions: DataFrame) -> dict[str, DataFrame]:
    known, unknown = _existing(delete_requests(log), users, "target")
    deleted = known.select(F.col("target").alias("id")).distinct()
    per_user_sessions = (sessions.join(deleted.select(F.col("id").alias("userId")), "userId", "left_semi")
                         .groupBy(F.col("userId").alias("id")).agg(F.count(F.lit(1)).alias("sessions_removed")))
    # an account linked by both owner and account id counts once for that user
    linked = (accounts.select(F.explode(F.array_distinct(F.array("userId", "accountId"))).alias("id"))
              .join(deleted, "id", "left_semi"))
    per_user_accounts = linked.groupBy("id").agg(F.count(F.lit(1)).alias("accounts_removed"))
    summary = (deleted.join(per_user_sessions, "id", "left").join(per_user_accounts, "id", "left")
               .select("id", F.coalesce("sessions_removed", F.lit(0)).cast("bigint").alias("sessions_removed"),
                       F.coalesce("accounts_removed", F.lit(0)).cast("bigint").alias("accounts_removed")))
    gone = deleted.select(F.col("id").alias("_gone"))
    remaining_accounts = (accounts.join(gone, accounts.userId == gone._gone, "left_anti")
                          .join(gone, accounts.accountId == gone._gone, "left_anti"))
    return {
        "summary": summary,
        "users": users.join(deleted, "id", "left_anti"),
        "accounts": remaining_accounts,
        "sessions": sessions.join(gone, sessions.userId == gone._gone, "left_anti"),
        "unknown": unknown.select("request_id", "received_at", "target"),
    }


# what an account keeps when only its password changes; null for a new account
SIGN_IN_COLUMNS = ["accessToken", "refreshToken", "idToken", "accessTokenExpiresAt", "refreshTokenExpiresAt", "scope"]


def credential_upsert(log: DataFrame, users: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    req = validated_requests(log).where((F.col("route") == "password") & F.col("valid"))
    req = req.withColumn("target", segment_from_end(2))
    known, unknown = _existing(req, users, "target")
    last = known.groupBy(F.col("target").alias("userId")).agg(F.max_by(
        F.struct("request_id", "received_at", J.string_field(F.col("body"), "password").alias("pw")),
        F.struct("received_at", "request_id")).alias("_r"))
    creds = (accounts.where(F.col("providerId") == CREDENTIAL_PROVIDER)
             .join(last.select("userId"), "userId", "left_semi"))
    merged = last.join(creds.select("userId", F.col("id").alias("_id"), F.col("accountId").alias("_acc"),
                                    F.col("createdAt").alias("_created"), *SIGN_IN_COLUMNS), "userId", "left")
    new_id = F.concat(F.lit(NEW_ACCOUNT_PREFIX), F.col("_r.request_id").cast("string"))
    exists = F.col("_id").isNotNull()
    result = merged.select(
        "userId",
        F.when(exists, F.col("_id")).otherwise(new_id).alias("id"),
        F.when(exists, F.col("_acc")).otherwise(F.col("userId")).alias("accountId"),
        (~exists).alias("created"),
        F.col("_r.received_at").alias("updatedAt"),
        F.when(exists, F.col("_created")).otherwise(F.col("_r.received_at")).alias("_createdAt"),
        F.col("_r.pw").alias("_pw"),
        *SIGN_IN_COLUMNS,
    )
    rows = result.select(
        "id", "userId", "accountId", F.lit(CREDENTIAL_PROVIDER).alias("providerId"),
        password_hash(F.col("_pw"), F.col("id")).alias("password"))
    upserted = (accounts.join(result.select("userId", F.lit(True).alias("_hit")), "userId", "left")
                .where(~(F.coalesce("_hit", F.lit(False)) & (F.col("providerId") == CREDENTIAL_PROVIDER)))
                .select(*ACCOUNT_COLUMNS)
                .unionByName(rows.join(result.select("id", "_createdAt", "updatedAt", *SIGN_IN_COLUMNS), "id").select(
                    "id", "userId", "accountId", "providerId", "password", *SIGN_IN_COLUMNS,
                    F.col("_createdAt").alias("createdAt"), "updatedAt")))
    return {"result": result.select("userId", "id", "accountId", "created", "updatedAt"),
            "accounts": upserted, "unknown": unknown.select("request_id", "received_at", "target")}


def admin_upsert(users: DataFrame, accounts: DataFrame, seeds: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """Seeds: (position, full_name, email, password); the last position wins
    per normalised e-mail.  Returns the report and both merged tables."""
    s = seeds.select("position", "full_name", normalise_email("email").alias("email"), "password")
    latest = s.groupBy("email").agg(F.max_by(F.struct("full_name", "password"), "position").alias("_s"))
    holders = (users.where(F.col("email").isNotNull())
               .select(normalise_email("email").alias("email"), "createdAt", "id")
               .join(latest.select("email"), "email", "left_semi")
               .groupBy("email")
               .agg(F.min(F.struct("createdAt", "id")).alias("_u")))
    matched = latest.join(holders, "email", "left")
    seed_id = F.concat(F.lit(SEED_USER_PREFIX), F.substring(F.sha2(F.col("email"), 256), 1, 20))
    plan = matched.select(
        "email", F.col("_s.full_name").alias("name"), F.col("_s.password").alias("_pw"),
        F.coalesce(F.col("_u.id"), seed_id).alias("user_id"), F.col("_u").isNull().alias("created"))
    creds = (accounts.where(F.col("providerId") == CREDENTIAL_PROVIDER)
             .join(plan.select(F.col("user_id").alias("userId")), "userId", "left_semi")
             .select(F.col("userId").alias("user_id"), F.col("id").alias("_acc_id"),
                     F.col("createdAt").alias("_acc_created"), *SIGN_IN_COLUMNS))
    plan = plan.join(creds, "user_id", "left").withColumn("account_created", F.col("_acc_id").isNull())
    report = plan.select("email", "user_id", "created", "account_created")

    u = users.select(*USER_COLUMNS)
    updates = plan.where(~F.col("created")).select(F.col("user_id").alias("id"), F.col("name").alias("_name"),
                                                    F.col("email").alias("_email"))
    kept = u.join(updates, "id", "left").select(*[
        F.coalesce("_name", "name").alias("name") if c == "name"
        else F.coalesce("_email", "email").alias("email") if c == "email"
        else F.when(F.col("_email").isNotNull(), F.lit("admin")).otherwise(F.col("role")).alias("role")
        if c == "role" else F.when(F.col("_email").isNotNull(), as_of).otherwise(F.col("updatedAt")).alias(c)
        if c == "updatedAt" else F.col(c) for c in USER_COLUMNS])
    created = plan.where(F.col("created")).select(
        F.col("user_id").alias("id"), "name", "email", F.lit(True).alias("emailVerified"),
        F.lit(None).cast("string").alias("image"), F.lit("admin").alias("role"), F.lit(False).alias("banned"),
        F.lit(None).cast("string").alias("banReason"), F.lit(None).cast("timestamp").alias("banExpires"),
        as_of.alias("createdAt"), as_of.alias("updatedAt"))
    new_users = kept.unionByName(created)

    account_rows = plan.select(
        F.coalesce("_acc_id", F.concat(F.lit(SEED_ACCOUNT_PREFIX), F.col("user_id"))).alias("id"),
        F.col("user_id").alias("userId"), F.col("user_id").alias("accountId"),
        F.lit(CREDENTIAL_PROVIDER).alias("providerId"),
        password_hash(F.col("_pw"), F.col("user_id")).alias("password"),
        *SIGN_IN_COLUMNS,
        F.coalesce("_acc_created", as_of).alias("createdAt"), as_of.alias("updatedAt"))
    touched = plan.select(F.col("user_id").alias("userId"), F.lit(True).alias("_hit"))
    new_accounts = (accounts.join(touched, "userId", "left")
                    .where(~(F.coalesce("_hit", F.lit(False)) & (F.col("providerId") == CREDENTIAL_PROVIDER)))
                    .select(*ACCOUNT_COLUMNS).unionByName(account_rows))
    return {"report": report, "users": new_users, "accounts": new_accounts}


def _decided_again(events: DataFrame) -> DataFrame:
    """The same events, each refused if another user holds its address by what was decided before.

    ``was_refused`` keeps the earlier decision.  An accepted event takes its
    address and gives it back at the user's next accepted one, so the holders
    of an address at any moment are a running sum.  Events without an address
    only give back, as when a user is deleted, and are never refused."""
    later_first = Window.partitionBy("user").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    moves = events.withColumn("until", F.last(F.when(~F.col("refused"), F.col("at")), ignorenulls=True).over(later_first))
    takes = moves.where(F.col("email").isNotNull()).select("user", "email", "at", "refused", F.when(F.col("refused"), 0).otherwise(1).alias("step"))
    leaves = moves.where(F.col("email").isNotNull() & ~F.col("refused") & F.col("until").isNotNull()).select(
        "user", "email", F.col("until").alias("at"), F.lit(None).cast("boolean").alias("refused"), F.lit(-1).alias("step"))
    everyone = F.sum("step").over(Window.partitionBy("email").orderBy("at"))
    same_user = F.sum("step").over(Window.partitionBy("email", "user").orderBy("at"))
    return (takes.unionByName(leaves).withColumn("others", everyone - same_user).where(F.col("refused").isNotNull())
            .select("user", "email", "at", F.col("refused").alias("was_refused"),
                    (F.col("at.is_request") & (F.col("others") > 0)).alias("refused"))
            .unionByName(events.where(F.col("email").isNull()).select("user", "email", "at", F.lit(False).alias("was_refused"), "refused")))


def refused_email_changes(email_req: DataFrame, users: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """(request_id, refused) for requests (target, new_email, received_at, request_id)
    that give a user an e-mail; ``deleted`` are requests after which their target holds none.

    An edit is refused when another user holds its normalised e-mail at that
    moment, which depends on earlier edits.  All edits are first taken as
    accepted and then decided anew together until no decision changes.  As a
    decision depends on earlier ones only, the result is that of a replay one
    by one; the rounds grow with the longest chain of refusals that cause one another."""
    from epiflow.sources import shared_dir
    shared_dir(users.sparkSession)
    targeted = email_req.select(F.col("new_email").alias("email")).distinct()
    given = email_req.select("target", "new_email", "received_at", "request_id")
    if deleted is not None:
        given = given.unionByName(deleted.select("target", F.lit(None).cast("string").alias("new_email"), "received_at", "request_id"))
    held = (users.where(F.col("email").isNotNull()).select(F.col("id").alias("user"), normalise_email("email").alias("email"))
            .join(targeted, "email", "left_semi").distinct())
    events = held.select("user", "email", F.struct(
        F.lit(False).alias("is_request"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("request_id")).alias("at")).unionByName(given.select(
            F.col("target").alias("user"), F.col("new_email").alias("email"),
            F.struct(F.lit(True).alias("is_request"), "received_at", "request_id").alias("at")))
    events = _decided_again(events.withColumn("refused", F.lit(False))).checkpoint()
    while not events.where("refused != was_refused").isEmpty():
        events = _decided_again(events).checkpoint()
    return events.where("at.is_request and email is not null").select("at.request_id", "refused")


def user_patch(log: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Admin edits replayed in order per user; an edit whose e-mail another
    user holds at that moment is refused whole."""
    req = validated_requests(log).where((F.col("route") == "update") & F.col("valid"))
    req = req.withColumn("target", F.element_at(F.split(F.col("path"), "/"), -1))
    known, unknown = _existing(req, users, "target")
    b = F.col("body")
    staged = known.select(
        "request_id", "received_at", "target",
        normalise_email(J.string_field(b, "email")).alias("new_email"),
        trim_unicode(J.string_field(b, "name")).alias("new_name"),
        J.string_field(b, "role").alias("new_role"),
        J.boolean_field(b, "banned").alias("new_banned"),
    )
    # the staged edits feed four branches below; keep them once in the
    # shared checkpoint folder instead of decoding the bodies four times
    from epiflow.sources import shared_dir
    shared_dir(log.sparkSession)
    staged = staged.checkpoint()
    email_req = staged.where(F.col("new_email").isNotNull())
    refused = refused_email_changes(email_req, users).where(F.col("refused")).select("request_id")
    applied = staged.join(refused, "request_id", "left_anti")
    order = F.struct("received_at", "request_id")

    def last(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    per_user = applied.groupBy("target").agg(
        last("new_email").alias("_email"), last("new_name").alias("_name"),
        last("new_role").alias("_role"), last("new_banned").alias("_banned"),
        F.bool_or(F.coalesce(~F.col("new_banned"), F.lit(False))).alias("_unbanned"),
        F.max("received_at").alias("_at"))
    u = users.select(*USER_COLUMNS)
    changed = u.join(per_user, u.id == per_user.target).select(
        "id", F.coalesce("_name", "name").alias("name"), F.coalesce("_email", "email").alias("email"),
        "emailVerified", "image", F.coalesce("_role", "role").alias("role"),
        F.coalesce("_banned", "banned").alias("banned"),
        F.when(F.col("_unbanned"), F.lit(None).cast("string")).otherwise(F.col("banReason")).alias("banReason"),
        F.when(F.col("_unbanned"), F.lit(None).cast("timestamp")).otherwise(F.col("banExpires")).alias("banExpires"),
        "createdAt", F.col("_at").alias("updatedAt"))
    refused_rows = staged.join(refused, "request_id", "left_semi").select(
        "request_id", "received_at", "target", F.lit("email already in use").alias("reason"))
    return {"users": changed, "refused": refused_rows,
            "unknown": unknown.select("request_id", "received_at", "target")}
