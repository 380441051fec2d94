"""Small hand-built scenarios: sync sequences, rejections, retention,
imports, and the chunked helpers against direct computation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidemark.operators import log as lo
from tidemark.operators import migrate as mg
from tidemark.operators import requests as rq
from tidemark.operators.ordered import neighbours, running_total
from tidemark.plans.sync import prepare_batch
from tidemark.sources.tables import (
    ACCOUNTS_SCHEMA,
    LEGACY_DATA_SCHEMA,
    LEGACY_USERS_SCHEMA,
    LOG_SCHEMA,
    RAW_REQUESTS_SCHEMA,
)

# A made-up caller id: URL-safe base64 of fb ff bf 00 ... 00.
USER_B64 = "-_-_AAAAAAAAAAAAAAAAAA=="
USER = "fbffbf00000000000000000000000000"
T0 = dt.datetime(2024, 2, 1, 0, 0, 0)

K1, V1 = '[1,"test-key"]', '{"my":"data","is":"here"}'
K2, V2 = '"test-key2"', '{"my":"data2","is":"here2"}'

F1_BODIES = [
    '{ "lastSyncId": 0, "data": [ { "key": [1, "test-key"], "data": { "my": "data",  "is": "here" }, "id": 0 },'
    ' { "key": "test-key2", "data": { "my": "data2", "is": "here2" }, "id": 0 } ] }',
    '{ "lastSyncedId": 1, "data": [ { "key": "test-key2", "data": { "my": "data", "is": "here" }, "id": 0 } ] }',
    '{ "lastSyncedId": 0 }',
    '{ "lastSyncedId": 3 }',
]


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _requests(spark, bodies, user=USER_B64, app="test", start=1):
    rows = [(start + i, user, app, b, T0 + dt.timedelta(seconds=i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RAW_REQUESTS_SCHEMA)


def _answers(batch):
    return {r["req_seq"]: r for r in batch.responses.collect()}


def _check_f1(answers):
    r1, r2, r3, r4 = (answers[i] for i in (1, 2, 3, 4))
    assert r1["data"] == [] and r1["conflicted"] == []
    assert [tuple(x) for x in r1["saved"]] == [(K1, 1), (K2, 2)] and r1["last_synced_id"] == 2
    assert r2["data"] == [] and [tuple(x) for x in r2["saved"]] == [(K2, 3)]
    assert [tuple(x)[:3] for x in r2["conflicted"]] == [(K2, V2, 2)] and r2["last_synced_id"] == 3
    assert [tuple(x) for x in r3["data"]] == [(K1, V1, 1), (K2, V1, 3)]
    assert r3["saved"] == [] and r3["conflicted"] == [] and r3["last_synced_id"] == 3
    assert r4["data"] == [] and r4["saved"] == [] and r4["last_synced_id"] == 3


def test_sync_sequence_in_one_batch(spark):
    batch = prepare_batch(spark, _log(spark, []), _requests(spark, F1_BODIES), hwm=0)
    _check_f1(_answers(batch))


def test_sync_sequence_one_request_per_batch(spark):
    log = _log(spark, [])
    hwm = 0
    answers = {}
    for i, body in enumerate(F1_BODIES):
        batch = prepare_batch(spark, log, _requests(spark, [body], start=i + 1), hwm=hwm)
        answers.update(_answers(batch))
        saved = batch.saved.select(*LOG_SCHEMA.fieldNames())
        log = log.unionByName(spark.createDataFrame(saved.collect(), LOG_SCHEMA))
        hwm = batch.next_hwm
    _check_f1(answers)


def test_rejections(spark):
    # Made-up requests, each breaking one rule (bad ids, apps and bodies).
    raw = spark.createDataFrame(
        [
            (1, None, "test", '{"lastSyncedId":0,"data":[]}', T0),
            (2, USER_B64, "test", '{"lastSyncedId":-1}', T0),
            (3, USER_B64, "test", '{"lastSyncedId":0,"data":[{"key":"","data":null,"id":0}]}', T0),
            (4, "!!", "test", "{}", T0),
            (5, USER_B64, "", "{}", T0),
            (6, USER_B64, None, "{}", T0),
            (7, USER_B64, "test", '{"lastSyncedId":-1,"data":[{"key":""}]}', T0),
            (8, USER_B64, "test", '{"data":[{"key":"a"},{"key":null},{"key":""}]}', T0),
            (9, USER_B64, "test", "{} x", T0),
            (10, USER_B64.rstrip("="), "test", "{}", T0),
            (11, USER_B64, "test", '{"data":[{"key":0},{"key":false},{"key":[]},{"key":{}},{"key":" "},{"key":"null"}]}', T0),
        ],
        RAW_REQUESTS_SCHEMA,
    )
    batch = prepare_batch(spark, _log(spark, []), raw, hwm=0)
    got = _answers(batch)
    assert (got[1]["status"], got[1]["message"]) == (401, "Unauthorized")
    assert (got[2]["status"], got[2]["message"]) == (400, 'Last Sync ID must be whole number but is "-1".')
    assert (got[3]["status"], got[3]["message"]) == (400, "Key [0] is required.")
    assert (got[4]["status"], got[4]["message"]) == (500, "bad user id")
    assert (got[5]["status"], got[5]["message"]) == (400, "app id is required")
    assert (got[6]["status"], got[6]["message"]) == (400, "app id is required")
    assert got[7]["message"].startswith("Last Sync ID")
    assert got[8]["message"] == "Key [1] is required."
    assert got[9]["status"] == 400 and got[9]["message"].startswith("bad json: ")
    assert got[10]["message"] == "bad user id"
    assert got[11]["status"] == 200
    assert [s["id"] for s in got[11]["saved"]] == [1, 2, 3, 4, 5, 6]
    assert all(got[i]["data"] is None and got[i]["last_synced_id"] is None for i in range(1, 11))


def test_sync_edge_cases(spark):
    other = "AAAAAAAAAAAAAAAAAAAAAA=="
    log = _log(
        spark,
        [
            (1, USER, "test", '"a"', '"x"', dt.datetime(2024, 1, 2)),
            (2, USER, "test", '"a"', '"y"', dt.datetime(2024, 1, 1)),
            (3, USER, "other", '"a"', '"z"', dt.datetime(2024, 1, 3)),
        ],
    )
    raw = spark.createDataFrame(
        [
            (1, USER_B64, "test", '{"lastSyncedId":100,"data":[{"key":"b"}]}', T0),
            (2, USER_B64, "test", '{"lastSyncedId":2,"data":[{"key":"a","data":"y"}]}', T0),
            (3, USER_B64, "test", '{"lastSyncedId":1,"data":[{"key":"a","data":"y"}]}', T0),
            (4, other, "test", '{"lastSyncedId":0}', T0),
            (5, USER_B64, "test", '{"lastSyncedId":0,"data":[{"key":"c"},{"key":"c","data":1}]}', T0),
            (6, USER_B64, "test", '{"lastSyncedId":0}', T0),
        ],
        RAW_REQUESTS_SCHEMA,
    )
    got = _answers(prepare_batch(spark, log, raw, hwm=3))
    assert [tuple(s) for s in got[1]["saved"]] == [('"b"', 4)] and got[1]["last_synced_id"] == 100
    assert got[2]["conflicted"] == [] and [tuple(s) for s in got[2]["saved"]] == [('"a"', 5)]
    assert [tuple(c)[:3] for c in got[3]["conflicted"]] == [('"a"', '"y"', 5)]
    assert got[4]["data"] == [] and got[4]["last_synced_id"] == 0
    assert [tuple(s) for s in got[5]["saved"]] == [('"c"', 7), ('"c"', 8)]
    pulled = [tuple(d) for d in got[6]["data"]]
    assert pulled == [('"b"', None, 4), ('"a"', '"y"', 6), ('"c"', "1", 8)]


def test_import_scenario(spark):
    # Made-up accounts, emails and password hash for the test.
    ub = "b" * 32
    t = dt.datetime(2024, 1, 1)
    accounts = spark.createDataFrame([(ub, "b@example.com", "h", True, False)], ACCOUNTS_SCHEMA)
    log = _log(spark, [(1, ub, "notes", '"k"', "0", t), (2, ub, "photos", '"k"', "0", t)])
    users = spark.createDataFrame(
        [(1, "a@example.com"), (2, "b@example.com"), (3, "c@example.com")], LEGACY_USERS_SCHEMA
    )
    data = spark.createDataFrame(
        [
            (10, 1, '"k"', "1", "2021-01-01 00:00:00"),
            (20, 2, '"k"', "2", "2021-01-02T00:00:00.123Z"),
            (30, 99, '"k"', "3", "2021-01-03 00:00:00"),
            (40, 1, '"k"', None, "2021-01-04 00:00:00"),
        ],
        LEGACY_DATA_SCHEMA,
    )
    report = mg.import_report(users, data, accounts).collect()[0]
    assert (report["new_users"], report["present_users"], report["data_rows"]) == (2, 1, 3)
    rows, bad = mg.legacy_load(data)
    assert bad.count() == 0
    umap = mg.import_user_map(users, accounts).checkpoint(eager=True)
    seq = mg.import_resequence(mg.import_remap_rows(rows, umap, "notes"), 2)
    got = {r["legacy_id"]: r for r in seq.collect()}
    assert {k: v["id"] for k, v in got.items()} == {10: 3, 20: 4, 40: 5}
    assert got[20]["user_id"] == ub and got[40]["value"] is None
    assert got[20]["ts"] == dt.datetime(2021, 1, 2, 0, 0, 0, 123000)
    assert got[10]["user_id"] == got[40]["user_id"] != ub
    merged = mg.import_merge_users(accounts, umap)
    assert merged.count() == 3 and merged.where(F.col("password_hash") == "").count() == 2
    after = log.unionByName(seq.select(*LOG_SCHEMA.fieldNames()))
    newest = {(r["user_id"], r["app"]): r["id"] for r in lo.latest_per_key(after).collect()}
    assert newest[(ub, "notes")] == 4 and newest[(ub, "photos")] == 2


def _hot_log(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, 400):
        reg = rnd.choice([("u1", "a", '"hot"')] * 6 + [("u1", "a", '"b"'), ("u2", "a", '"c"'), ("u1", "b", '"hot"')])
        value = rnd.choice(["1", "2", None])
        rows.append((2 * i + rnd.choice([0, 1]), *reg, value, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 10000))))
    rows += rows[:20]
    dedup = {}
    for r in rows:
        dedup[r[0]] = r
    return _log(spark, rows), list(dedup.values())


@pytest.mark.parametrize("chunk", [1, 3, 17, 1 << 20])
def test_neighbours_match_direct_computation(spark, chunk):
    log, rows = _hot_log(spark)
    got = {r["id"]: r for r in neighbours(log, lo.REGISTER, carry=["value"], chunk=chunk).collect()}
    by_reg = {}
    for r in sorted(rows):
        by_reg.setdefault(r[1:4], []).append(r)
    assert len(got) == len(rows)
    for group in by_reg.values():
        for i, r in enumerate(group):
            g = got[r[0]]
            assert g["pos"] == i + 1 and g["group_rows"] == len(group)
            assert g["prev_id"] == (group[i - 1][0] if i else None)
            assert g["next_id"] == (group[i + 1][0] if i + 1 < len(group) else None)
            assert g["prev_value"] == (group[i - 1][4] if i else None)


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_running_total_is_a_gapless_rank(spark, buckets):
    log, rows = _hot_log(spark)
    ids = sorted(r[0] for r in rows)
    df = lo.distinct_log(log).select("id")
    got = {r["id"]: r["running"] for r in running_total(df, ["id"], start=10, buckets=buckets).collect()}
    assert got == {i: 10 + n + 1 for n, i in enumerate(ids)}


def test_small_requests_item_by_item(spark):
    same_key = '{"lastSyncedId": 4, "data": [{"key": "a", "data": 1}, {"key": "b"}, {"key": "a", "data": [1, 2]}]}'
    parsed = rq.requests_ingest(_requests(spark, [same_key, "{", '{"lastSyncedId": -1}']))
    cursors = {r["req_seq"]: r["last_synced_id"] for r in parsed.collect()}
    assert cursors[1] == 4 and cursors[3] == -1
    items = rq.items_normalize(rq.accepted_requests(parsed))
    assert sorted((r["req_seq"], r["key"], r["value"]) for r in items.collect() if r["value"]) == [
        (1, '"a"', "1"), (1, '"a"', "[1,2]"),
    ]
    assert sorted(tuple(r) for r in rq.uploaded_keys(items).collect()) == [(1, '"a"'), (1, '"b"')]
