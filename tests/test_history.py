"""Version history, bucketed tables and ranking quality on small rows."""

import datetime as dt
import random
import uuid

import pytest

from strata.operators.history import TRACKED, versions
from strata.operators.ranking import ranking_quality
from strata.plans.history import keep_history
from strata.plans.silver import RefineSpec
from strata.sources.tables import Lake

BRONZE, HISTORY = "lake.bronze.t", "lake.silver.h"
SCHEMA = (
    "id long, trans_num string, event_ts timestamp, amt double, merchant string, category string, is_fraud int, "
    "ingestion_ts timestamp"
)


@pytest.fixture()
def lake(spark, workdir):
    return Lake(spark, workdir, namespace=f"h{uuid.uuid4().hex[:8]}")


def landed(day):
    return dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)


def made_up_rows(seed=5):
    draw = random.Random(seed)
    pick = draw.choice
    return [
        (pick([1, 1, 1, None]), pick(["a", "b", "c", None]), pick([landed(1), landed(2), None]), pick([1.0, 2.0, float("nan"), None]),
         pick(["m", "m", None]), "c", pick([0, None]), landed(pick(range(1, 15))))
        for _ in range(250)
    ]


def plain_history(rows):
    """Winner per key and landing time, then changes in landing order."""
    nan = float("nan")

    def rank(r):
        event = -r[2].timestamp() if r[2] else 1e18
        amount = (2, 0.0) if r[3] is None else (1, 0.0) if r[3] != r[3] else (0, r[3])
        return (event, amount, r[4], r[5], (r[6] is None, r[6] or 0))

    best = {}
    for r in rows:
        if None not in (r[0], r[1], r[4], r[5]):
            at = (r[1], r[7])
            best[at] = min(best.get(at, r), r, key=rank)
    out, last = [], {}
    for (key, at), r in sorted(best.items(), key=lambda x: (x[0][0], x[0][1])):
        values = tuple("NaN" if v is not None and v == v and False or (isinstance(v, float) and v != v) else v for v in r[2:7])
        if key not in last or last[key][1] != values:
            if key in last:
                out[last[key][0]][2] = at
            last[key] = (len(out), values)
            out.append([key, at, None, values])
    return sorted((k, a, b or at_end, v) for k, a, b, v in out for at_end in [dt.datetime.max.replace(tzinfo=dt.timezone.utc)])


def found_history(df):
    end = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    rows = []
    for r in df.collect():
        values = tuple("NaN" if isinstance(v, float) and v != v else v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in (r[c] for c in TRACKED))
        assert r.is_current == (r.valid_to is None)
        rows.append((r.trans_num, r.valid_from.astimezone(dt.timezone.utc), r.valid_to.astimezone(dt.timezone.utc) if r.valid_to else end, values))
    return sorted(rows)


@pytest.mark.parametrize("cuts", [[14], [3, 4, 9, 14]])
def test_runs_in_landing_order_give_one_history(spark, lake, cuts):
    rows = made_up_rows()
    lake.replace(BRONZE, spark.createDataFrame(rows, SCHEMA))
    spec = RefineSpec("2", BRONZE, HISTORY, ("trans_num",), "event_ts")
    for cut in cuts:
        keep_history(lake, spec, upto=landed(cut))
    assert found_history(lake.read(HISTORY)) == plain_history(rows)
    assert not keep_history(lake, spec).written


def test_history_of_nothing(spark):
    assert versions(spark.createDataFrame([], SCHEMA), ["trans_num"]).collect() == []


def test_buckets_change_together_and_others_keep_their_files(spark, lake):
    lake.create_bucketed("a.t", spark.range(200).selectExpr("id AS k", "0 AS v"), ["k"], 8)
    files = lake._folders(lake.read("a.t"))
    reader = lake.read("a.t")
    batch = spark.createDataFrame([(3, 1), (500, 1)], "k long, v int")
    staged = lake.stage_merge("a.t", batch, lambda stored, new: stored.join(new, "k", "left_anti").unionByName(new))
    assert lake.read("a.t").filter("v = 1").isEmpty()  # written, but not shown
    lake.publish(staged)
    assert sorted(r.k for r in lake.read("a.t").filter("v = 1").collect()) == [3, 500]
    assert lake.read("a.t").count() == 201 and reader.count() == 200
    after = lake._folders(lake.read("a.t"))
    assert {b for b in files if files[b] != after[b]} == set(staged.rewritten)
    assert lake.merge_buckets("a.t", batch.limit(0), lambda stored, new: stored) == 0


def test_replacing_a_layout_never_leaves_the_name_without_a_table(spark, lake, monkeypatch):
    lake.replace("a.t", spark.createDataFrame([(1, "x")], "k long, v string"))
    monkeypatch.setattr(lake, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        lake.replace("a.t", spark.createDataFrame([("y",)], "other string"))
    monkeypatch.undo()
    assert [tuple(r) for r in lake.read("a.t").collect()] == [(1, "x")]
    lake.replace("a.t", spark.createDataFrame([("y",)], "other string"))
    assert [tuple(r) for r in lake.read("a.t").collect()] == [("y",)]


def test_ranking_quality_equals_comparing_all_pairs(spark):
    draw = random.Random(2)
    rows = [(g, draw.choice([None, 0.5, -1.0, 3.0, 1e9]) if g != "none" else 1.0, int(draw.random() < 0.3) if g != "none" else 0)
            for g in ("a", "b", "none") for _ in range(60)]
    found = {r.g: r for r in ranking_quality(spark.createDataFrame(rows, "g string, s double, y int"), "g", "s", "y").collect()}
    for g in ("a", "b"):
        kept = [(s, y) for h, s, y in rows if h == g and s is not None]
        ones, others = [s for s, y in kept if y], [s for s, y in kept if not y]
        auc = sum((p > o) + (p == o) / 2 for p in ones for o in others) / len(ones) / len(others)
        precision = sum(sum(y for s, y in kept if s >= p) / sum(s >= p for s, _ in kept) for p in ones) / len(ones)
        assert (found[g].rows, found[g].positives) == (len(kept), len(ones))
        assert found[g].roc_auc == pytest.approx(auc) and found[g].average_precision == pytest.approx(precision)
    assert found["none"].roc_auc is None and found["none"].average_precision is None
