"""Migration jobs: SQL statements where results are fixed, invariants where
new random ids are involved."""

import pytest

from tests.oracle import assert_same, duck
from tidemark.plans import migrate as pm

CASES = [
    (pm.legacy_load, pm.LEGACY_LOAD_SQL),
    (pm.import_new_users, pm.IMPORT_NEW_USERS_SQL),
    (pm.import_resequence, pm.IMPORT_RESEQUENCE_SQL),
    (pm.import_orphan_rows, pm.IMPORT_ORPHAN_ROWS_SQL),
    (pm.import_email_near_matches, pm.IMPORT_EMAIL_NEAR_MATCHES_SQL),
    (pm.import_cursor_translate, pm.IMPORT_CURSOR_TRANSLATE_SQL),
    (pm.import_overwrites_live, pm.IMPORT_OVERWRITES_LIVE_SQL),
    (pm.import_dry_run, pm.IMPORT_DRY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_import_legacy_invariants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    rows = pm.import_legacy(spark, data_dir).toPandas()
    hwm = con.execute("SELECT max(id) FROM user_data").fetchall()[0][0]
    want = con.execute(
        """SELECT d.id AS legacy_id, d.user_id AS legacy_user_id, a.user_id AS account,
             d.key, d.value FROM legacy_data d JOIN legacy_users l ON d.user_id = l.id
           LEFT JOIN accounts a ON a.email = l.email ORDER BY d.id"""
    ).fetchdf()
    rows = rows.sort_values("legacy_id").reset_index(drop=True)
    assert list(rows["legacy_id"]) == list(want["legacy_id"])
    assert list(rows["id"]) == list(range(hwm + 1, hwm + 1 + len(rows)))
    assert (rows["app"] == "gallery").all()
    assert list(rows["key"]) == list(want["key"])
    assert list(rows["value"].fillna("<null>")) == list(want["value"].fillna("<null>"))
    accounts = set(con.execute("SELECT user_id FROM accounts").fetchdf()["user_id"])
    by_legacy = {}
    for got_user, legacy_user, account in zip(rows["user_id"], want["legacy_user_id"], want["account"]):
        if account is not None and account == account:
            assert got_user == account
        else:
            assert got_user not in accounts
            assert len(got_user) == 32 and int(got_user, 16) >= 0
            assert got_user[12] == "4"
        assert by_legacy.setdefault(legacy_user, got_user) == got_user
    new_ids = [u for u in by_legacy.values() if u not in accounts]
    assert len(new_ids) == len(set(new_ids))


def test_merge_users_adds_one_account_per_new_user(spark, sf001):
    con = duck(sf001)
    merged = pm.import_merge_users(spark, sf001).toPandas()
    n_accounts = con.execute("SELECT count(*) FROM accounts").fetchall()[0][0]
    n_new = con.execute(pm.IMPORT_NEW_USERS_SQL.replace("SELECT id, email", "SELECT count(*)")).fetchall()[0][0]
    assert len(merged) == n_accounts + n_new
    assert merged["email"].is_unique
    added = merged[merged["password_hash"] == ""]
    assert added["verified"].all()


def test_wipe_keeps_other_apps_and_ids_above_hwm(spark, sf001):
    con = duck(sf001)
    hwm = con.execute("SELECT max(id) FROM user_data").fetchall()[0][0]
    out = pm.import_legacy_wipe(spark, sf001).toPandas()
    kept = con.execute("SELECT count(DISTINCT id) FROM user_data WHERE app <> 'gallery'").fetchall()[0][0]
    imported = con.execute(
        "SELECT count(*) FROM legacy_data WHERE user_id IN (SELECT id FROM legacy_users)"
    ).fetchall()[0][0]
    assert len(out) == kept + imported
    assert out["id"].is_unique
    assert (out[out["app"] == "gallery"]["id"] > hwm).all()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_legacy_exports_in_other_formats_load_the_same(spark, sf001, scratch, fmt):
    from tidemark.operators import migrate as mg
    from tidemark.sources.tables import read_export, read_table

    src = read_table(spark, sf001, "legacy_data")
    path = f"{scratch}/legacy_data.{fmt}"
    if fmt == "csv":
        src.write.option("header", "true").option("nullValue", "\\N").option("escape", '"').csv(path)
    else:
        src.write.json(path)
    again = read_export(spark, path, "legacy_data", fmt)
    a, _ = mg.legacy_load(src)
    b, _ = mg.legacy_load(again)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
