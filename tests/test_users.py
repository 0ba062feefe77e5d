import datetime as dt
import json

import pandas as pd
import pytest

from epiflow import schemas
from epiflow.plans import users as U

from .compare import assert_same, duck

ORACLE = ["email_normalise", "role_normalise", "user_serialize", "user_page", "email_conflicts", "user_validate", "user_create_batch",
          "user_me_patch", "user_deactivate", "user_activate", "user_delete_cascade", "credential_upsert"]
ORDERED = {"user_page"}


def _rows(spark, schema, rows):
    base = {f.name: None for f in schema.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], schema)


def test_email_conflicts_ignore_case_and_outer_space(spark):
    t = dt.datetime(2026, 1, 1)
    # made-up addresses for the test
    rows = [{"id": i, "email": e, "emailVerified": True, "role": "user", "banned": False,
             "createdAt": t, "updatedAt": t}
            for i, e in [("u1", " A@x.org"), ("u2", "a@X.ORG "), ("u3", "\ta@x.org"), ("u4", "a @x.org"),
                         ("u5", None)]]
    out = U.email_conflicts(_rows(spark, schemas.APP_USERS, rows)).collect()
    assert [(r.email, r.user_count, r.user_ids) for r in out] == [("a@x.org", 3, ["u1", "u2", "u3"])]


def test_patch_email_taken_then_released(spark):
    # made-up users and addresses for the test
    t = dt.datetime(2026, 1, 1)
    users = _rows(spark, schemas.APP_USERS, [
        {"id": "a", "email": "one@x.org", "emailVerified": True, "role": "user", "banned": False,
         "createdAt": t, "updatedAt": t},
        {"id": "b", "email": "two@x.org", "emailVerified": True, "role": "user", "banned": False,
         "createdAt": t, "updatedAt": t},
    ])

    def req(i, uid, body):
        return {"request_id": i, "received_at": t + dt.timedelta(minutes=i), "method": "PATCH",
                "path": f"/api/users/{uid}", "body": json.dumps(body)}
    log = _rows(spark, schemas.REQUEST_LOG, [
        req(1, "b", {"email": "ONE@x.org"}),       # refused: a holds it
        req(2, "a", {"email": "three@x.org"}),     # a moves away
        req(3, "b", {"email": "one@x.org"}),       # now free
        req(4, "a", {"email": "Two@x.org"}),       # b released two at 3
    ])
    out = U.user_patch(log, users)
    got = {r.id: r.email for r in out["users"].collect()}
    assert got == {"a": "two@x.org", "b": "one@x.org"}
    assert [r.request_id for r in out["refused"].collect()] == [1]


def test_user_page_with_search_and_status(spark, sf001):
    users = spark.read.parquet(f"{sf001}/app_users.parquet")
    got = U.user_page(users, search="AR", status="inactive", page=1, limit=5)
    sql = """
    WITH ordered AS (
      SELECT *, row_number() OVER (ORDER BY createdAt DESC, id ASC) AS position, count(*) OVER () AS total
      FROM app_users
      WHERE banned AND (lower(name) LIKE '%ar%' OR lower(email) LIKE '%ar%' OR lower(role) LIKE '%ar%'))
    SELECT id, position::BIGINT AS position, total::BIGINT AS total FROM ordered WHERE position <= 5"""
    assert_same(got.select("id", "position", "total"), duck(sf001), sql, ordered=True)


def test_me_patch_later_null_image_clears_it(spark):
    # made-up user and edits for the test
    t = dt.datetime(2026, 1, 1)
    users = _rows(spark, schemas.APP_USERS, [
        {"id": "u1", "name": "A", "email": "a@x.org", "emailVerified": True, "image": "/old.png",
         "role": "user", "banned": False, "createdAt": t, "updatedAt": t}])
    log = _rows(spark, schemas.REQUEST_LOG, [
        {"request_id": 1, "received_at": t + dt.timedelta(hours=1), "method": "PATCH", "path": "/api/users/me",
         "user_id": "u1", "body": json.dumps({"name": "  Bea  ", "image": " /new.png "})},
        {"request_id": 2, "received_at": t + dt.timedelta(hours=2), "method": "PATCH", "path": "/api/users/me",
         "user_id": "u1", "body": json.dumps({"image": None})},
        {"request_id": 3, "received_at": t + dt.timedelta(hours=3), "method": "PATCH", "path": "/api/users/me",
         "user_id": "u1", "body": json.dumps({"name": "   "})},
    ])
    row = U.user_me_patch(log, users).collect()[0]
    assert row.name == "Bea" and row.image is None
    assert row.updatedAt == t + dt.timedelta(hours=2)


def test_create_batch_side_outputs(spark):
    # made-up users and create requests for the test
    t = dt.datetime(2026, 1, 1)
    users = _rows(spark, schemas.APP_USERS, [
        {"id": "u1", "name": "A", "email": " Taken@X.org", "emailVerified": True, "role": "user",
         "banned": False, "createdAt": t, "updatedAt": t}])

    def create(i, body):
        return {"request_id": i, "received_at": t + dt.timedelta(minutes=i), "method": "POST",
                "path": "/api/users", "body": json.dumps(body)}
    log = _rows(spark, schemas.REQUEST_LOG, [
        create(1, {"name": " New ", "email": "NEW@x.org", "password": "longenough1"}),
        create(2, {"name": "Again", "email": "new@x.org"}),
        create(3, {"name": "Dup", "email": "taken@x.org"}),
        create(4, {"email": "nobody@x.org"}),
        create(5, {"name": "Invitee", "email": "invite@x.org", "role": "admin"}),
    ])
    out = U.user_create_batch(log, users)
    created = {r.request_id: r for r in out["users"].collect()}
    assert set(created) == {1, 5}
    assert created[1].name == "New" and created[1].email == "new@x.org" and created[1].has_password
    assert created[5].role == "admin" and not created[5].has_password
    reasons = {r.request_id: r.reason for r in out["quarantine"].collect()}
    assert reasons == {2: "email repeated in batch", 3: "email already in use", 4: "invalid: name"}
    assert [r.email for r in out["invite"].collect()] == ["invite@x.org"]
    accounts = out["accounts"].collect()
    assert len(accounts) == 1 and accounts[0].userId == created[1].id and "longenough1" not in accounts[0].password


def test_delete_cascade_counts_links_by_owner_and_account_id(spark):
    # made-up users, accounts and sessions for the test
    t = dt.datetime(2026, 1, 1)
    def user(i):
        return {"id": i, "name": i, "email": f"{i}@x.org", "emailVerified": True, "role": "user",
                "banned": False, "createdAt": t, "updatedAt": t}
    users = _rows(spark, schemas.APP_USERS, [user("a"), user("b"), user("c")])
    accounts = _rows(spark, schemas.AUTH_ACCOUNTS, [
        {"id": "x1", "userId": "a", "accountId": "a", "providerId": "credential", "createdAt": t, "updatedAt": t},
        {"id": "x2", "userId": "c", "accountId": "b", "providerId": "credential", "createdAt": t, "updatedAt": t},
        {"id": "x3", "userId": "a", "accountId": "b", "providerId": "github", "createdAt": t, "updatedAt": t},
    ])
    sessions = _rows(spark, schemas.AUTH_SESSIONS, [
        {"id": "s1", "userId": "a", "createdAt": t, "updatedAt": t},
        {"id": "s2", "userId": "c", "createdAt": t, "updatedAt": t}])
    log = _rows(spark, schemas.REQUEST_LOG, [
        {"request_id": 1, "received_at": t, "method": "DELETE", "path": "/api/users/me", "user_id": "a"},
        {"request_id": 2, "received_at": t, "method": "DELETE", "path": "/api/users/b"},
        {"request_id": 3, "received_at": t, "method": "DELETE", "path": "/api/users/b"},
        {"request_id": 4, "received_at": t, "method": "DELETE", "path": "/api/users/zz"},
    ])
    out = U.user_delete_cascade(log, users, accounts, sessions)
    summary = {r.id: (r.sessions_removed, r.accounts_removed) for r in out["summary"].collect()}
    # x3 links a (owner) and b (account id): it counts for both
    assert summary == {"a": (1, 2), "b": (0, 2)}
    assert sorted(r.id for r in out["accounts"].collect()) == []
    assert [r.id for r in out["users"].collect()] == ["c"]
    assert [r.id for r in out["sessions"].collect()] == ["s2"]
    assert [r.target for r in out["unknown"].collect()] == ["zz"]


def test_deactivate_and_password_upsert(spark):
    # made-up users, accounts, sessions and requests for the test
    t = dt.datetime(2026, 1, 1)

    def user(i):
        return {"id": i, "name": i, "email": f"{i}@x.org", "emailVerified": True, "role": "user",
                "banned": False, "banExpires": t, "createdAt": t, "updatedAt": t}
    users = _rows(spark, schemas.APP_USERS, [user("a"), user("b")])
    sessions = _rows(spark, schemas.AUTH_SESSIONS, [
        {"id": f"s{i}", "userId": "a", "createdAt": t, "updatedAt": t} for i in range(3)])
    accounts = _rows(spark, schemas.AUTH_ACCOUNTS, [
        {"id": "acc-a", "userId": "a", "accountId": "a", "providerId": "credential", "password": "old",
         "createdAt": t, "updatedAt": t}])

    def req(i, method, path, body=None, user_id=None):
        return {"request_id": i, "received_at": t + dt.timedelta(minutes=i), "method": method, "path": path,
                "user_id": user_id, "body": None if body is None else json.dumps(body)}
    log = _rows(spark, schemas.REQUEST_LOG, [
        req(1, "POST", "/api/users/me/deactivate", {"reason": "first"}, user_id="a"),
        req(2, "POST", "/api/users/a/deactivate", {"reason": "   "}),
        req(3, "POST", "/api/users/nobody/deactivate", {}),
        req(4, "POST", "/api/users/a/password", {"password": "password-one"}),
        req(5, "POST", "/api/users/b/password", {"password": "password-two"}),
        req(6, "POST", "/api/users/b/password", {"password": "short"}),
    ])
    out = U.user_deactivate(log, users, sessions)
    (row,) = out["changes"].collect()
    assert (row.id, row.banned, row.banReason, row.banExpires, row.sessions_removed) == (
        "a", True, U.DEFAULT_BAN_REASON, None, 3)
    assert row.updatedAt == t + dt.timedelta(minutes=2)
    assert out["sessions"].count() == 0
    assert [r.target for r in out["unknown"].collect()] == ["nobody"]
    up = U.credential_upsert(log, users, accounts)
    result = {r.userId: (r.id, r.accountId, r.created) for r in up["result"].collect()}
    assert result == {"a": ("acc-a", "a", False), "b": ("acc_req_5", "b", True)}
    merged = up["accounts"].where("providerId = 'credential'").collect()
    assert sorted(r.userId for r in merged) == ["a", "b"]
    assert all(r.password.startswith("sha256$") for r in merged)


@pytest.mark.parametrize("first_is_free", [True, False])
def test_long_chain_of_address_changes(spark, first_is_free):
    # made-up users: each asks for the address that the one before has just left, or could not leave
    n = 300 if first_is_free else 8
    t = dt.datetime(2026, 1, 1)
    users = _rows(spark, schemas.APP_USERS, [
        {"id": f"u{i}", "email": f"{i}@x.org", "emailVerified": True, "role": "user", "banned": False,
         "createdAt": t, "updatedAt": t} for i in range(n)] + [
        {"id": "owner", "email": "taken@x.org", "emailVerified": True, "role": "user", "banned": False,
         "createdAt": t, "updatedAt": t}])
    wanted = ["free@x.org" if first_is_free else "taken@x.org", *(f"{i}@x.org" for i in range(n - 1))]
    log = _rows(spark, schemas.REQUEST_LOG, [
        {"request_id": i, "received_at": t + dt.timedelta(minutes=i), "method": "PATCH", "path": f"/api/users/u{i}",
         "body": json.dumps({"email": e})} for i, e in enumerate(wanted)])
    out = U.user_patch(log, users)
    assert {r.id: r.email for r in out["users"].collect()} == ({f"u{i}": e for i, e in enumerate(wanted)} if first_is_free else {})
    assert out["refused"].count() == (0 if first_is_free else n)
