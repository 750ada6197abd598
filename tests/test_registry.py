"""Registry replay against a DuckDB statement and hand-made change logs."""

from __future__ import annotations

import datetime as dt

import pytest

from featurelab.operators import registry as R
from featurelab.plans import registry as P

from .conftest import assert_same


@pytest.mark.parametrize("job,sql", [("registry_current_state", "CURRENT_REGISTRY_SQL"),
                                     ("registry_meta_lookup", "PROBABILISTIC_FLAG_SQL")])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, base), base, getattr(P, sql))


def _log(spark, rows):
    t = dt.datetime(2025, 1, 1)
    data = [(i, "model", n, a, m, f"p/{n}/{v}", v, t + dt.timedelta(seconds=s)) for i, n, a, m, v, s in rows]
    return spark.createDataFrame(
        data, "event_id long, kind string, name string, action string, meta string, path string, version long, "
        "logged_at timestamp")


def _state(spark, rows):
    applied, quarantine = R.replay(R.prepare(_log(spark, rows)))
    cur = {r.name: (r.meta, r.version, r.n_events) for r in R.current_state(applied).collect()}
    bad = sorted((r.event_id, r.reason) for r in quarantine.collect())
    return cur, bad


def test_replay_rules(spark):
    cur, bad = _state(spark, [
        (1, "m", "put", '{"a": "1", "b": [1, 2]}', 10, 0),
        (2, "m", " UPDATE ", '{"b": "x", "c": true}', 20, 0),
        (3, "m", "update", '{"c": ', 30, 0),  # cut-off meta
        (4, "m", "frobnicate", "{}", 40, 0),
        (5, "m", "remove", None, 50, 0),
        (6, "m", "update", '{"d": "1"}', 60, 0),  # no record any more
        (7, "m", "put", '{"e": "2"}', 70, 0),
        (7, "m", "put", '{"e": "2"}', 70, 0),  # delivered twice
        (8, "n", "remove", None, 5, 0),
        (9, "n", "update", '{"a": 1}', 6, 0),
        (10, "n", "put", '{"a": 1}', 7, 0),
        (11, "n", "update", '{"b": 2}', 1, 99),  # arrives late, applies first by version
    ])
    assert cur["m"] == ({"e": "2"}, 70, 4)
    assert cur["n"] == ({"a": "1"}, 7, 1)
    assert bad == [(3, "meta is not a JSON object"), (4, "unknown action"), (6, "no current record"),
                   (8, "no current record"), (9, "no current record"), (11, "no current record")]


def test_update_merges_and_wins(spark):
    cur, _ = _state(spark, [
        (1, "m", "put", '{"a": "1", "b": "2"}', 10, 0),
        (2, "m", "update", '{"b": "3", "file": "f2"}', 20, 0),
        (3, "m", "update", '{"b": "4"}', 30, 0),
    ])
    assert cur["m"] == ({"a": "1", "b": "4", "file": "f2"}, 30, 3)


def test_copy_keeps_target_and_lists_files_once(spark, small):
    current, _ = P.current_registry(spark, small)
    names = [r.name for r in current.where("kind = 'model'").limit(2).collect()]
    copied = R.copy_records(current, names + names + ["no_such_model"])
    kinds = sorted((r.kind, r.name) for r in copied.collect())
    assert len(kinds) == len(set(kinds))
    assert {n for k, n in kinds if k == "model"} == set(names)
    target = spark.createDataFrame([("data", "old_set", {"x": "1"}, "p")], "kind string, name string, meta map<string,string>, path string")
    kept = R.copy_records(current, names, target)
    assert ("data", "old_set", "kept") in {(r.kind, r.name, r.source) for r in kept.collect()}
    assert R.copy_records(current, names, target, overwrite=True).where("source = 'kept'").count() == 0
    files = R.stored_files(copied)
    assert files.count() == files.distinct().count()


def test_replay_does_not_depend_on_chunking(spark):
    import json

    from featurelab.operators import registry as R

    # made-up log: one hot name with puts, removes and updates spread over the whole version range
    rows = []
    acts = ["put", "update", "update", "remove", "update", "put", "update", "remove", "remove", "put"]
    for i in range(400):
        act = acts[(i * 7) % len(acts)]
        meta = None if act == "remove" else json.dumps({"k": str(i)})
        rows.append((i, "model", "hot" if i % 3 else f"m{i % 5}", act, meta, f"/p/{i}", 1_000 + (i * 37) % 400))
    log = spark.createDataFrame(rows, "event_id long, kind string, name string, action string, meta string, "
                                      "path string, version long")
    log = log.withColumn("logged_at", log.version.cast("timestamp"))
    results = []
    for chunks in (1, 4, 400):
        applied, quarantine = R.replay(R.prepare(log), chunks=chunks)
        results.append((sorted(r["event_id"] for r in applied.collect()),
                        sorted(r["event_id"] for r in quarantine.collect())))
    assert results[0] == results[1] == results[2]
    assert results[0][0] and results[0][1]
