"""Sketches within their error bounds, and the JSON audits against an
independent validator."""

import pytest

from tests.oracle import duck
from tidemark.plans import maintenance as mt


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_registers_within_five_percent(spark, folder):
    got = {r["app"]: r for r in mt.approx_distinct_registers(spark, folder).collect()}
    want = duck(folder).execute(
        "SELECT app, count(DISTINCT (user_id, key)) AS regs, count(DISTINCT user_id) AS users "
        "FROM user_data GROUP BY app"
    ).fetchall()
    assert set(got) == {w[0] for w in want}
    for app, regs, users in want:
        assert abs(got[app]["registers_est"] - regs) <= 0.05 * regs
        assert abs(got[app]["users_est"] - users) <= 0.05 * users


def test_daily_active_users_within_five_percent(spark, folder):
    got = {(r["app"], r["day"]): r["users_est"] for r in mt.approx_daily_active_users(spark, folder).collect()}
    want = duck(folder).execute(
        "SELECT app, CAST(ts AS DATE) AS day, count(DISTINCT user_id) FROM user_data GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(want)
    for app, day, users in want:
        assert abs(got[(app, day)] - users) <= 0.05 * users


def test_value_size_quantiles_rank_error(spark, folder):
    con = duck(folder)
    got = {r["app"]: r for r in mt.approx_value_size_quantiles(spark, folder).collect()}
    sizes = {}
    for app, size in con.execute(
        "SELECT app, strlen(value) FROM (SELECT DISTINCT * FROM user_data) WHERE value IS NOT NULL"
    ).fetchall():
        sizes.setdefault(app, []).append(size)
    assert set(got) == set(sizes)
    for app, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[app]["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[app][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_registers_bounds(spark, folder):
    con = duck(folder)
    n = con.execute("SELECT count(DISTINCT id) FROM user_data").fetchall()[0][0]
    exact = {
        (u, a, k): c
        for u, a, k, c in con.execute(
            "SELECT user_id, app, key, count(DISTINCT id) FROM user_data GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["user_id"], r["app"], r["key"]): r["versions_est"] for r in mt.approx_heavy_registers(spark, folder).collect()}
    for reg, c in exact.items():
        if c > 0.001 * n:
            assert reg in got
    for reg, est in got.items():
        assert exact[reg] > 0.0005 * n
        assert abs(est - exact[reg]) <= 0.0005 * n


def test_invalid_json_matches_an_independent_validator(spark, folder):
    got = {tuple(r) for r in mt.invalid_json_values(spark, folder).collect()}
    con = duck(folder)
    want = set()
    for source, table in (("user_data", "user_data"), ("legacy_data", "legacy_data")):
        for column in ("key", "value"):
            # DuckDB accepts NaN and Infinity literals, which are not JSON.
            rows = con.execute(
                f"""SELECT DISTINCT id FROM {table} WHERE {column} IS NOT NULL
                    AND (NOT json_valid({column})
                         OR regexp_matches({column}, '^[^"]*(NaN|Infinity)'))"""
            ).fetchall()
            want |= {(source, r[0], column) for r in rows}
    assert got == want
