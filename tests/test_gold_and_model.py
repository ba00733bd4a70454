"""Gold jobs, the scorer and training on the given tables."""

import math
import os

import numpy as np
import pytest

from compare import duck
from strata.operators import mlp
from strata.plans import training
from strata.plans.common import load


FEATURE_SQL = """
SELECT id, is_fraud, amt, lat, long, city_pop, unix_time, merch_lat, merch_long FROM txn_silver
"""


def _numpy_logits(model, rows):
    x = np.array([[math.log1p(r[2]) if r[2] is not None and r[2] > -1 else np.nan, r[3], r[4],
                   math.log1p(r[5]) if r[5] is not None and r[5] > -1 else np.nan, r[6], r[7], r[8]]
                  for r in rows], dtype=float)
    return model.logits(model.standardize(x))


def test_scores_equal_numpy_forward_pass(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    rows = duck(folder).execute(FEATURE_SQL).fetchall()
    want = dict(zip([r[0] for r in rows], _numpy_logits(model, rows)))
    got = training.score_transactions(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        z = want[r["id"]]
        if np.isnan(z):
            assert r["logit"] is None
        else:
            assert r["logit"] == pytest.approx(z, rel=1e-6, abs=1e-9)
            assert r["fraud_probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-6, abs=1e-12)


def test_validation_loss_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    usable = duck(folder).execute(
        f"SELECT id, is_fraud, amt, lat, long, city_pop, unix_time, merch_lat, merch_long FROM ({training.USABLE_SILVER_SQL})"
        " ORDER BY event_ts, trans_num NULLS LAST, id"
    ).fetchall()
    cut = int(0.8 * len(usable))
    y = np.array([r[1] for r in usable], float)
    z = _numpy_logits(model, usable)
    w = (cut - y[:cut].sum()) / y[:cut].sum()
    losses = mlp.row_losses(z, y, w)
    want = {"train": losses[:cut].mean(), "validation": losses[cut:].mean()}
    got = {r["split"]: r for r in training.fraud_model_validation_loss(spark, folder).collect()}
    for split, value in want.items():
        assert got[split]["loss"] == pytest.approx(value, rel=1e-9)
        assert got[split]["pos_weight"] == pytest.approx(w, rel=1e-12)


@pytest.mark.parametrize("fit_on,shards", [("all", 1), ("all", 4), ("train", 4), ("all", 7)])
def test_training_laws(spark, data_root, fit_on, shards):
    folder = os.path.join(data_root, "sf0.01")
    silver = load(spark, folder, "txn_silver")
    run = training.train_classifier(spark, silver, fit_on=fit_on, cfg=mlp.TrainConfig(shards=shards))
    hist = sorted((r["epoch"], r["train_loss"], r["val_loss"]) for r in run.history.collect())
    assert [h[0] for h in hist] == list(range(1, 11))
    assert all(math.isfinite(v) and v > 0 for h in hist for v in h[1:])
    assert hist[-1][1] < hist[0][1]
    # The best constant logit on the validation rows, for this class weight.
    usable = duck(folder).execute(
        f"SELECT is_fraud FROM ({training.USABLE_SILVER_SQL}) ORDER BY event_ts, trans_num NULLS LAST, id"
    ).fetchall()
    y = np.array([r[0] for r in usable], float)[int(0.8 * len(usable)):]
    w = run.pos_weight
    c = math.log(w * y.sum() / (len(y) - y.sum()))
    best_constant = mlp.row_losses(np.full(len(y), c), y, w).mean()
    assert hist[-1][2] < best_constant
    back = mlp.load_model(spark, run.bundle_path)
    assert np.array_equal(back.flat(), run.model.flat())


def test_score_calibration_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = mlp.model_from_table(load(spark, folder, "model_params"))
    rows = duck(folder).execute(FEATURE_SQL).fetchall()
    z = _numpy_logits(model, rows)
    labels = np.array([np.nan if r[1] is None else r[1] for r in rows], float)
    keep = ~np.isnan(z) & ~np.isnan(labels)
    p = 1 / (1 + np.exp(-z[keep]))
    y = labels[keep]
    bins = np.minimum(np.floor(p * 10), 9).astype(int)
    got = {r["bin"]: r for r in training.score_calibration(spark, folder).collect()}
    assert set(got) == set(bins.tolist())
    for b in set(bins.tolist()):
        sel = bins == b
        assert got[b]["rows"] == sel.sum()
        assert got[b]["mean_probability"] == pytest.approx(p[sel].mean(), rel=1e-6)
        assert got[b]["fraud_rate"] == pytest.approx(y[sel].mean(), rel=1e-12)
        assert got[b]["low"] == pytest.approx(b / 10) and got[b]["high"] == pytest.approx((b + 1) / 10)
