"""The fraud scorer: a 7 -> 128 -> ReLU -> 64 -> ReLU -> 1 network (M5-M9).

Scoring is a vectorized pandas UDF: Arrow batches of the seven feature
columns go to NumPy, the weights travel once per executor as a broadcast.

Training is data-parallel mini-batch Adam with parameter mixing: the
training rows are hash-sharded once and written to the shared checkpoint
folder; every epoch each shard runs Adam over its rows (reshuffled with a
seeded permutation, batches of ``batch_size``) starting from the current
weights, and the new weights and Adam moments are averaged, weighted by
rows. The average is a Spark aggregation over (index, value) pairs, so the
driver only ever receives one model's worth of numbers. With one shard it is
ordinary mini-batch Adam.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from strata.functions.exprs import sigmoid, softplus
from strata.operators.features import feature_columns
from strata.schema import FEATURES
from strata.session import ship_library

LAYERS = ("layer1", "layer2", "layer3")
HIDDEN = (128, 64)

BUNDLE_SCHEMA = StructType(
    [
        StructField("tensor", StringType(), False),
        StructField("shape", ArrayType(IntegerType()), False),
        StructField("vals", ArrayType(DoubleType()), False),
    ]
)


@dataclass
class FraudModel:
    """Weights ([out, in], row-major), biases, scaler and feature order."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    scaler_mean: np.ndarray
    scaler_scale: np.ndarray
    features: tuple[str, ...] = FEATURES
    extra: dict = field(default_factory=dict)

    # -- construction -----------------------------------------------------
    @classmethod
    def initial(cls, n_in: int, seed: int, scaler_mean, scaler_scale, features=FEATURES) -> "FraudModel":
        """Uniform(+-1/sqrt(fan_in)) weights and biases, like PyTorch's
        default for linear layers."""
        rng = np.random.default_rng(seed)
        sizes = [n_in, *HIDDEN, 1]
        ws, bs = [], []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            bound = 1.0 / math.sqrt(fan_in)
            ws.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
            bs.append(rng.uniform(-bound, bound, size=(fan_out,)))
        return cls(ws, bs, np.asarray(scaler_mean, float), np.asarray(scaler_scale, float), tuple(features))

    @classmethod
    def from_rows(cls, rows, features: Sequence[str] = FEATURES) -> "FraudModel":
        """From ``(tensor, shape, vals)`` rows (row-major values)."""
        t = {r["tensor"]: np.asarray(r["vals"], float).reshape(r["shape"]) for r in rows}
        feats = tuple(features)
        return cls(
            [t[f"{name}.weight"] for name in LAYERS],
            [t[f"{name}.bias"] for name in LAYERS],
            t["scaler_mean"].reshape(-1),
            t["scaler_scale"].reshape(-1),
            feats,
        )

    def to_rows(self) -> list[tuple[str, list[int], list[float]]]:
        rows = [
            ("scaler_mean", [len(self.scaler_mean)], self.scaler_mean.tolist()),
            ("scaler_scale", [len(self.scaler_scale)], self.scaler_scale.tolist()),
        ]
        for name, w, b in zip(LAYERS, self.weights, self.biases):
            rows.append((f"{name}.weight", list(w.shape), w.reshape(-1).tolist()))
            rows.append((f"{name}.bias", list(b.shape), b.reshape(-1).tolist()))
        return rows

    # -- flat parameter vector -------------------------------------------
    def flat(self) -> np.ndarray:
        return np.concatenate([a.reshape(-1) for pair in zip(self.weights, self.biases) for a in pair])

    def with_flat(self, vec: np.ndarray) -> "FraudModel":
        ws, bs, pos = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(vec[pos:pos + w.size].reshape(w.shape))
            pos += w.size
            bs.append(vec[pos:pos + b.size].reshape(b.shape))
            pos += b.size
        return FraudModel(ws, bs, self.scaler_mean, self.scaler_scale, self.features)

    @property
    def n_params(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))

    # -- math -------------------------------------------------------------
    def standardize(self, x: np.ndarray) -> np.ndarray:
        return (x - self.scaler_mean) / self.scaler_scale

    def logits(self, x_std: np.ndarray) -> np.ndarray:
        h = x_std
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w.T + b
            if i < len(self.weights) - 1:
                h = np.maximum(h, 0.0)
        return h[:, 0]


# ---------------------------------------------------------------------------
# Loss
# ---------------------------------------------------------------------------
def np_softplus(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))


def np_sigmoid(z: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def row_losses(z: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    """w*y*softplus(-z) + (1-y)*softplus(z) per row."""
    return pos_weight * y * np_softplus(-z) + (1.0 - y) * np_softplus(z)


def weighted_log_loss(logit: str = "logit", label: str = "is_fraud", pos_weight: float | str | None = 1.0):
    """Column expression of the class-weighted row loss."""
    if pos_weight is None:
        w = F.lit(None).cast("double")
    else:
        w = F.col(pos_weight) if isinstance(pos_weight, str) else F.lit(float(pos_weight))
    y = F.col(label).cast("double")
    return w * y * softplus(-F.col(logit)) + (F.lit(1.0) - y) * softplus(logit)


def _gradients(model: FraudModel, x: np.ndarray, y: np.ndarray, pos_weight: float):
    """Loss (batch mean) and gradients of the flat parameters."""
    acts = [x]
    pre = []
    h = x
    for i, (w, b) in enumerate(zip(model.weights, model.biases)):
        a = h @ w.T + b
        pre.append(a)
        h = np.maximum(a, 0.0) if i < len(model.weights) - 1 else a
        acts.append(h)
    z = acts[-1][:, 0]
    n = len(y)
    losses = row_losses(z, y, pos_weight)
    # d loss / d z for the weighted logistic loss, averaged over the batch.
    s = np_sigmoid(z)
    dz = (pos_weight * y * (s - 1.0) + (1.0 - y) * s) / n
    grad = dz[:, None]
    gw, gb = [None] * len(model.weights), [None] * len(model.weights)
    for i in reversed(range(len(model.weights))):
        gw[i] = grad.T @ acts[i]
        gb[i] = grad.sum(axis=0)
        if i > 0:
            grad = (grad @ model.weights[i]) * (pre[i - 1] > 0)
    flat = np.concatenate([a.reshape(-1) for pair in zip(gw, gb) for a in pair])
    return losses, flat


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------
def score(df: DataFrame, model: FraudModel, logit: str = "logit", probability: str | None = "fraud_probability") -> DataFrame:
    """Add the model's logit and probability. Rows whose features are
    NULL, NaN or have no logarithm get NULL for both."""
    spark = df.sparkSession
    ship_library(spark)
    payload = spark.sparkContext.broadcast(
        {"w": model.weights, "b": model.biases, "m": model.scaler_mean, "s": model.scaler_scale}
    )

    @F.pandas_udf(DoubleType())
    def _logit(*cols: pd.Series) -> pd.Series:
        p = payload.value
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        h = (x - p["m"]) / p["s"]
        for i, (w, b) in enumerate(zip(p["w"], p["b"])):
            h = h @ w.T + b
            if i < len(p["w"]) - 1:
                h = np.maximum(h, 0.0)
        return pd.Series(h[:, 0])

    feats = feature_columns(model.features)
    valid = F.lit(True)
    for c in feats:
        valid = valid & c.isNotNull() & ~F.isnan(c)
    out = df.withColumn(logit, F.when(valid, _logit(*feats)))
    if probability:
        out = out.withColumn(probability, sigmoid(logit))
    return out


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------
@dataclass
class TrainConfig:
    epochs: int = 10
    batch_size: int = 256
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    seed: int = 42
    #: Parts that train side by side and are averaged after each epoch. It is
    #: never derived from the data: choose about as many as there are cores.
    shards: int = 4


def _arrays(rb: pa.RecordBatch, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and held-out flags of a batch."""
    columns = [rb.column(f"f{i}").to_numpy(zero_copy_only=False) for i in range(n_features)]
    label, held = (rb.column(name).to_numpy(zero_copy_only=False) for name in ("label", "holdout"))
    return np.column_stack(columns).astype(float), label.astype(float), held.astype(bool)


def _adam_epoch_fn(state_bc, cfg: TrainConfig, pos_weight: float, epoch: int, n_features: int):
    """mapInArrow body for one epoch on one shard.

    Held-out rows (``holdout`` true) are scored with the incoming weights,
    which gives the previous epoch's validation loss in the same job. Training
    rows run Adam as they stream in, in a seeded order within each Arrow batch,
    so a task holds one batch at any shard size. Emits row-weighted parameters
    and moments plus loss sums as (index, value) pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        st = state_bc.value
        model: FraudModel = st["model"]
        params = model.flat().copy()
        m, v, t = st["m"].copy(), st["v"].copy(), st["t"]
        n = steps = val_rows = 0
        loss_sum = val_loss = 0.0

        def step(x: np.ndarray, y: np.ndarray) -> None:
            nonlocal params, m, v, t, n, steps, loss_sum
            losses, g = _gradients(model.with_flat(params), x, y, pos_weight)
            n, steps, t = n + len(y), steps + 1, t + 1
            loss_sum += float(losses.sum())
            m = cfg.beta1 * m + (1 - cfg.beta1) * g
            v = cfg.beta2 * v + (1 - cfg.beta2) * g * g
            mhat = m / (1 - cfg.beta1 ** t)
            vhat = v / (1 - cfg.beta2 ** t)
            params = params - cfg.lr * mhat / (np.sqrt(vhat) + cfg.eps)

        order = np.random.default_rng([cfg.seed, epoch, TaskContext.get().partitionId()])
        x, y = np.zeros((0, n_features)), np.zeros(0)
        for rb in batches:
            more_x, more_y, held = _arrays(rb, n_features)
            if held.any():
                val_rows += int(held.sum())
                val_loss += float(row_losses(model.logits(more_x[held]), more_y[held], pos_weight).sum())
            chosen = order.permutation(np.flatnonzero(~held))
            x, y = np.concatenate([x, more_x[chosen]]), np.concatenate([y, more_y[chosen]])
            whole = len(y) - len(y) % cfg.batch_size
            for start in range(0, whole, cfg.batch_size):
                step(x[start:start + cfg.batch_size], y[start:start + cfg.batch_size])
            x, y = x[whole:], y[whole:]
        if len(y):
            step(x, y)
        vec = np.concatenate([params * n, m * n, v * n, [n, loss_sum, steps * n, val_rows, val_loss]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(vec), dtype=np.int32)), pa.array(vec)], names=["k", "v"]
        )

    return run


def shard_rows(rows: DataFrame, cfg: TrainConfig) -> DataFrame:
    """Deal training and held-out rows by hash into ``cfg.shards`` partitions
    in a mixed but fixed order, and checkpoint them in the shared folder, so
    every epoch reads the same shards without another shuffle."""
    mixed = F.xxhash64(F.lit(cfg.seed), *rows.columns)
    dealt = rows.repartitionById(cfg.shards, F.pmod(mixed, F.lit(cfg.shards)).cast("int"))
    return dealt.sortWithinPartitions(F.xxhash64(mixed), *rows.columns).checkpoint(eager=True)


@dataclass
class EpochResult:
    model: FraudModel
    m: np.ndarray
    v: np.ndarray
    t: int
    train_loss: float
    incoming_val_loss: float | None


def epoch_update(
    shards: DataFrame, model: FraudModel, m, v, t: int, cfg: TrainConfig, pos_weight: float, epoch: int
) -> EpochResult:
    """One epoch over all shards: the averaged model and moments, the
    row-mean training loss, and the validation loss of the incoming model."""
    spark = shards.sparkSession
    p = model.n_params
    state = spark.sparkContext.broadcast({"model": model, "m": m, "v": v, "t": t})
    fn = _adam_epoch_fn(state, cfg, pos_weight, epoch, len(model.features))
    sums = shards.mapInArrow(fn, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    state.unpersist()
    vec = np.zeros(3 * p + 5)
    for r in sums:
        vec[r["k"]] = r["v"]
    rows = vec[3 * p]
    if rows <= 0:
        raise ValueError("no training rows")
    val_rows = vec[3 * p + 3]
    return EpochResult(
        model.with_flat(vec[:p] / rows),
        vec[p:2 * p] / rows,
        vec[2 * p:3 * p] / rows,
        t + int(round(vec[3 * p + 2] / rows)),
        float(vec[3 * p + 1] / rows),
        float(vec[3 * p + 4] / val_rows) if val_rows else None,
    )


def mean_loss(df: DataFrame, model: FraudModel, pos_weight: float, label: str = "label") -> float | None:
    """Row-mean weighted loss of standardized feature rows ``f0..f6``."""
    unscaled = FraudModel(model.weights, model.biases, np.zeros(len(model.features)), np.ones(len(model.features)), model.features)
    spark = df.sparkSession
    payload = spark.sparkContext.broadcast({"w": unscaled.weights, "b": unscaled.biases})

    @F.pandas_udf(DoubleType())
    def _logit(*cols: pd.Series) -> pd.Series:
        p = payload.value
        h = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        for i, (w, b) in enumerate(zip(p["w"], p["b"])):
            h = h @ w.T + b
            if i < len(p["w"]) - 1:
                h = np.maximum(h, 0.0)
        return pd.Series(h[:, 0])

    cols = [F.col(f"f{i}") for i in range(len(model.features))]
    scored = df.withColumn("_z", _logit(*cols))
    return scored.agg(F.avg(weighted_log_loss("_z", label, pos_weight))).first()[0]


def bundle_frame(spark: SparkSession, model: FraudModel) -> DataFrame:
    """The model bundle as rows: tensors plus the feature order."""
    rows = model.to_rows()
    rows.append(("feature_order", [len(model.features)], [float(i) for i in range(len(model.features))]))
    df = spark.createDataFrame(rows, BUNDLE_SCHEMA)
    names = F.array(*[F.lit(f) for f in model.features])
    return df.withColumn("names", F.when(F.col("tensor") == "feature_order", names))


def save_model(spark: SparkSession, model: FraudModel, path: str) -> str:
    """Write weights, scaler and feature order together as one Parquet
    folder."""
    bundle_frame(spark, model).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_bundle(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_model(spark: SparkSession, path: str) -> FraudModel:
    """Read a bundle written by :func:`save_model` (one model's numbers)."""
    rows = load_bundle(spark, path).collect()
    names = next((r["names"] for r in rows if r["tensor"] == "feature_order"), None)
    tensors = [r for r in rows if r["tensor"] != "feature_order"]
    return FraudModel.from_rows(tensors, tuple(names) if names else FEATURES)


def model_from_table(df: DataFrame, features: Sequence[str] = FEATURES) -> FraudModel:
    """A model from a ``(tensor, shape, vals)`` table of one model."""
    return FraudModel.from_rows(df.select("tensor", "shape", "vals").collect(), features)
