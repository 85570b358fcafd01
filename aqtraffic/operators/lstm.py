"""Two-layer LSTM regression trained data-parallel on Spark.

The network: LSTM(units1, full sequence) -> dropout -> LSTM(units2, last state) -> dropout
-> dense(dense_units, linear or ReLU) -> dense(1, linear), trained on mean squared error
with Adam in mini-batches.

Spark does the data work: training rows are split into fixed shards by a hash of their key
and materialised once; each epoch broadcasts the current weights and optimiser state, every
shard runs one local epoch inside ``mapInPandas``, and the returned weights are averaged by
shard row count, each network's in one task (parameter averaging, McDonald, Hall and Mann,
2010). Only the averages and mean losses reach the driver, however many shards there are. The NumPy kernel below is the
per-shard step: a plain forward pass, backpropagation through time and the Adam update.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LstmConfig:
    units1: int = 50
    units2: int = 50
    dropout1: float = 0.2
    dropout2: float = 0.2
    dense_units: int = 25
    dense_activation: str = "linear"
    learning_rate: float = 0.001
    batch_size: int = 32
    steps: int = 6
    channels: int = 1


# ---------------------------------------------------------------- parameters

def shapes(cfg: LstmConfig) -> list[tuple[str, tuple[int, ...]]]:
    u1, u2, d = cfg.units1, cfg.units2, cfg.dense_units
    return [("W1", (cfg.channels, 4 * u1)), ("R1", (u1, 4 * u1)), ("b1", (4 * u1,)),
            ("W2", (u1, 4 * u2)), ("R2", (u2, 4 * u2)), ("b2", (4 * u2,)),
            ("D1", (u2, d)), ("c1", (d,)), ("D2", (d, 1)), ("c2", (1,))]


def n_weights(cfg: LstmConfig) -> int:
    return int(sum(np.prod(s) for _, s in shapes(cfg)))


def unpack(vec: np.ndarray, cfg: LstmConfig) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shp in shapes(cfg):
        size = int(np.prod(shp))
        out[name] = vec[pos:pos + size].reshape(shp)
        pos += size
    return out


def pack(params: dict[str, np.ndarray], cfg: LstmConfig) -> np.ndarray:
    return np.concatenate([params[name].ravel() for name, _ in shapes(cfg)])


def init_weights(cfg: LstmConfig, seed: int) -> np.ndarray:
    """Glorot-uniform input and dense kernels, orthogonal recurrent kernels, forget-gate bias 1."""
    rng = np.random.default_rng(seed)
    p = {}
    for name, shp in shapes(cfg):
        if name.startswith("R"):
            a = rng.standard_normal((shp[1], shp[0]))
            q, r = np.linalg.qr(a)
            p[name] = (q * np.sign(np.diag(r))).T
        elif len(shp) == 2:
            limit = np.sqrt(6.0 / (shp[0] + shp[1]))
            p[name] = rng.uniform(-limit, limit, shp)
        else:
            p[name] = np.zeros(shp)
    for b, u in (("b1", cfg.units1), ("b2", cfg.units2)):
        p[b][u:2 * u] = 1.0
    return pack(p, cfg)


# ---------------------------------------------------------------- kernel

def _lstm_forward(x, W, R, b):
    """Hidden states of every step for ``x`` (steps, rows, channels), with what the backward pass needs.

    A sigmoid is (1 + tanh(z / 2)) / 2, so one tanh call serves all four gates of a step.
    """
    steps, n, channels = x.shape
    u = R.shape[0]
    gates = (x.reshape(steps * n, channels) @ W + b).reshape(steps, n, 4 * u)
    h = np.zeros((steps + 1, n, u), x.dtype)
    c = np.zeros((steps + 1, n, u), x.dtype)
    tc = np.empty((steps, n, u), x.dtype)
    for t in range(steps):
        z = gates[t]
        z += h[t] @ R
        sigmoids = (z[:, :2 * u], z[:, 3 * u:])
        for part in sigmoids:
            part *= 0.5
        np.tanh(z, out=z)
        for part in sigmoids:
            part *= 0.5
            part += 0.5
        i, f, g, o = (z[:, k * u:(k + 1) * u] for k in range(4))
        c[t + 1] = f * c[t] + i * g
        np.tanh(c[t + 1], out=tc[t])
        h[t + 1] = o * tc[t]
    return h[1:], (x, gates, h, c, tc)


def _lstm_backward(dh_all, cache, R):
    """Gradients of the gate inputs per step and row, and of W, R and b."""
    x, gates, h, c, tc = cache
    steps, n, u = dh_all.shape
    dz = np.empty_like(gates)
    dh_next = dc_next = 0.0
    for t in reversed(range(steps)):
        i, f, g, o = (gates[t][:, k * u:(k + 1) * u] for k in range(4))
        dh = dh_all[t] + dh_next
        dc = dh * o * (1.0 - tc[t] * tc[t]) + dc_next
        dz[t, :, :u] = dc * g * i * (1.0 - i)
        dz[t, :, u:2 * u] = dc * c[t] * f * (1.0 - f)
        dz[t, :, 2 * u:3 * u] = dc * i * (1.0 - g * g)
        dz[t, :, 3 * u:] = dh * tc[t] * o * (1.0 - o)
        dh_next = dz[t] @ R.T
        dc_next = dc * f
    flat = dz.reshape(steps * n, 4 * u)
    dW = x.reshape(steps * n, -1).T @ flat
    dR = h[:-1].reshape(steps * n, u).T @ flat
    return flat, dW, dR, flat.sum(axis=0)


def _dropout(shape, rate: float, dtype, rng: np.random.Generator):
    return (rng.random(shape, dtype=dtype) >= rate).astype(dtype) * dtype.type(1.0 / (1.0 - rate))


def forward(vec: np.ndarray, cfg: LstmConfig, x: np.ndarray, rng: np.random.Generator | None = None):
    """Predictions for ``x`` (rows, steps, channels); dropout is applied only when ``rng`` is given."""
    p = unpack(vec, cfg)
    h1, cache1 = _lstm_forward(np.ascontiguousarray(x.swapaxes(0, 1)), p["W1"], p["R1"], p["b1"])
    m1 = _dropout(h1.shape, cfg.dropout1, x.dtype, rng) if rng is not None else 1.0
    h2, cache2 = _lstm_forward(h1 * m1, p["W2"], p["R2"], p["b2"])
    last = h2[-1]
    m2 = _dropout(last.shape, cfg.dropout2, x.dtype, rng) if rng is not None else 1.0
    lastd = last * m2
    a = lastd @ p["D1"] + p["c1"]
    act = np.maximum(a, 0.0) if cfg.dense_activation == "relu" else a
    y = (act @ p["D2"] + p["c2"])[:, 0]
    return y, (p, cache1, cache2, m1, m2, h2.shape, lastd, a, act)


def loss_and_grad(vec: np.ndarray, cfg: LstmConfig, x: np.ndarray, target: np.ndarray,
                  rng: np.random.Generator | None = None):
    """Mean squared error of one batch and its gradient with respect to every weight."""
    y, (p, cache1, cache2, m1, m2, h2_shape, lastd, a, act) = forward(vec, cfg, x, rng)
    n = x.shape[0]
    err = y - target
    loss = float(np.mean(err * err))
    dy = (2.0 / n) * err[:, None]
    g = {"D2": act.T @ dy, "c2": dy.sum(axis=0)}
    dact = dy @ p["D2"].T
    da = dact * (a > 0) if cfg.dense_activation == "relu" else dact
    g["D1"] = lastd.T @ da
    g["c1"] = da.sum(axis=0)
    dlast = (da @ p["D1"].T) * m2
    dh2 = np.zeros(h2_shape, x.dtype)
    dh2[-1] = dlast
    dz2, g["W2"], g["R2"], g["b2"] = _lstm_backward(dh2, cache2, p["R2"])
    dh1 = (dz2 @ p["W2"].T).reshape(cfg.steps, n, cfg.units1) * m1
    _, g["W1"], g["R1"], g["b1"] = _lstm_backward(dh1, cache1, p["R1"])
    return loss, pack(g, cfg)


def local_epoch(vec, m, v, step, cfg: LstmConfig, x, target, seed: int):
    """One pass of shuffled mini-batches with Adam, which updates the weights and moments given;
    returns them with the step and loss sum."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(target))
    b1, b2, eps = 0.9, 0.999, 1e-7
    loss_sum = 0.0
    for start in range(0, len(order), cfg.batch_size):
        idx = order[start:start + cfg.batch_size]
        loss, grad = loss_and_grad(vec, cfg, x[idx], target[idx], rng)
        loss_sum += loss * len(idx)
        step += 1
        m += (1 - b1) * (grad - m)
        v += (1 - b2) * (grad * grad - v)
        scale = np.sqrt(v / (1 - b2 ** step))
        scale += eps
        vec -= (cfg.learning_rate / (1 - b1 ** step)) * m / scale
    return vec, m, v, step, loss_sum


# ---------------------------------------------------------------- Spark side

#: Inputs are scaled to 0-1, so single precision is enough and halves the time of a batch.
PRECISION = np.float32


def _arrays(pdf: pd.DataFrame, cfg: LstmConfig):
    x = np.stack(pdf["x"].to_numpy()).astype(PRECISION).reshape(len(pdf), cfg.steps, cfg.channels)
    return x, pdf["label"].to_numpy(dtype=PRECISION)


def shard_rows(train: DataFrame, valid: DataFrame, shards: int, seed: int = 42, key: str = "ts_second") -> DataFrame:
    """Training and validation rows with flat inputs in ``shards`` fixed shards, materialised once.

    Rows are hash-partitioned on their key (a deterministic placement), the partition number
    becomes the shard, and the result is checkpointed so every epoch sees the same shards.
    ``_valid`` marks the validation rows.
    """
    def flat(df, is_valid):
        return df.select(key, F.flatten("x").alias("x"), "label", F.lit(is_valid).alias("_valid"))
    both = flat(train, False).unionByName(flat(valid, True))
    placed = both.repartition(shards, F.xxhash64(F.lit(seed), F.col(key)))
    return placed.withColumn("_shard", F.spark_partition_id()).checkpoint(eager=True)


_EPOCH_SCHEMA = ("kind string, trial int, shard int, n long, loss double, weights binary, m binary, v binary, "
                 "step long")
_MERGED_SCHEMA = "trial int, train_loss double, valid_loss double, weights binary, m binary, v binary, step long"


def run_epoch(data: DataFrame, states: dict[int, tuple], configs: dict[int, LstmConfig], epoch: int,
              seed: int, train: bool = True) -> list:
    """One data-parallel epoch for every trial.

    Each shard first scores its validation rows with the weights it received (the state after
    the previous epoch), then, if ``train``, runs one local epoch on its training rows. Returns
    one row per trial: mean losses and the averaged state.
    """
    sc = data.sparkSession.sparkContext
    payload = {t: (configs[t], *[np.asarray(a) for a in states[t][:3]], states[t][3]) for t in states}
    bc = sc.broadcast(payload)
    empty = np.zeros(0).tobytes()

    def one_shard(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        shard = int(pdf["_shard"].iloc[0])
        is_valid = pdf["_valid"].to_numpy(dtype=bool)
        for trial, (cfg, vec, m, v, step) in bc.value.items():
            if is_valid.any():
                x, y = _arrays(pdf[is_valid], cfg)
                err = forward(vec, cfg, x)[0] - y
                yield pd.DataFrame({"kind": ["valid"], "trial": [trial], "shard": [shard], "n": [len(y)],
                                    "loss": [float(err @ err)], "weights": [empty], "m": [empty], "v": [empty],
                                    "step": [step]})
            if train and (~is_valid).any():
                x, y = _arrays(pdf[~is_valid], cfg)
                w, m2, v2, s2, loss_sum = local_epoch(vec.copy(), m.copy(), v.copy(), step, cfg, x, y,
                                                      seed=seed * 1_000_003 + epoch * 10_007 + shard * 101 + trial)
                yield pd.DataFrame({"kind": ["train"], "trial": [trial], "shard": [shard], "n": [len(y)],
                                    "loss": [loss_sum], "weights": [w.tobytes()], "m": [m2.tobytes()],
                                    "v": [v2.tobytes()], "step": [s2]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        for _, rows in pdf.groupby("_shard"):
            yield from one_shard(rows)

    rows = data.mapInPandas(run, _EPOCH_SCHEMA).groupBy("trial").applyInPandas(merge_shards, _MERGED_SCHEMA).collect()
    bc.unpersist()
    return rows


def merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """One trial's shards as one row: the row-weighted average of weights and moments, and the mean losses."""
    rows = rows.sort_values("shard")
    train, valid = rows[rows["kind"] == "train"], rows[rows["kind"] == "valid"]
    counts = train["n"].tolist()  # plain numbers keep the precision of the arrays

    def avg(field):
        parts = [np.frombuffer(b, PRECISION) * (n / sum(counts)) for b, n in zip(train[field], counts)]
        return sum(parts).tobytes() if parts else b""

    def loss(part):
        return sum(part["loss"].tolist()) / sum(part["n"].tolist()) if len(part) else None

    return pd.DataFrame({"trial": [rows["trial"].iloc[0]], "train_loss": [loss(train)], "valid_loss": [loss(valid)],
                         "weights": [avg("weights")], "m": [avg("m")], "v": [avg("v")], "step": [rows["step"].max()]})


def predict(df: DataFrame, weights: dict[int, np.ndarray], configs: dict[int, LstmConfig],
            keys: Sequence[str] = ("ts_second",)) -> DataFrame:
    """Predictions of each trial's weights for every row: (trial, keys, actual, predicted)."""
    sc = df.sparkSession.sparkContext
    _single_threaded_workers(sc)
    bc = sc.broadcast({t: (configs[t], np.asarray(w, PRECISION)) for t, w in weights.items()})
    flat = df.select(*keys, F.flatten("x").alias("x"), "label")
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for trial, (cfg, vec) in bc.value.items():
                pred, _ = forward(vec, cfg, _arrays(pdf, cfg)[0])
                yield pd.DataFrame({"trial": trial, **{k: pdf[k] for k in keys}, "actual": pdf["label"].astype(np.float64),
                                    "predicted": pred.astype(np.float64)})

    return flat.mapInPandas(score, f"trial int, {key_types}, actual double, predicted double")


def _single_threaded_workers(sc) -> None:
    """Matrices here are tiny; one linear-algebra thread per Python worker avoids thread thrashing."""
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")


def fit(train: DataFrame, valid: DataFrame, configs: dict[int, LstmConfig], epochs: int, shards: int = 8,
        seed: int = 42):
    """Train every configuration for ``epochs``; returns final weights and per-epoch losses.

    History rows are (trial, epoch, train_loss, valid_loss): the mean squared error over
    the training rows during the epoch and over ``valid`` after it. The validation loss of
    epoch e is computed inside the job of epoch e + 1 (and one last pass after training).
    """
    _single_threaded_workers(train.sparkSession.sparkContext)
    data = shard_rows(train, valid, shards, seed)
    states = {}
    for t, cfg in configs.items():
        w = init_weights(cfg, seed + t).astype(PRECISION)
        states[t] = (w, np.zeros_like(w), np.zeros_like(w), 0)
    train_losses: dict[tuple[int, int], float] = {}
    valid_losses: dict[tuple[int, int], float | None] = {}
    for epoch in range(1, epochs + 2):
        merged = {r["trial"]: r for r in run_epoch(data, states, configs, epoch, seed, train=epoch <= epochs)}
        for t in configs:
            if epoch > 1:
                valid_losses[(t, epoch - 1)] = merged[t]["valid_loss"] if t in merged else None
            if epoch <= epochs:
                r = merged[t]
                states[t] = (*(np.frombuffer(r[k], PRECISION) for k in ("weights", "m", "v")), r["step"])
                train_losses[(t, epoch)] = r["train_loss"]
    history = [(t, e, train_losses[(t, e)], valid_losses.get((t, e))) for t in configs for e in range(1, epochs + 1)]
    return {t: states[t][0] for t in configs}, history


def config_dict(cfg: LstmConfig) -> dict:
    return asdict(cfg)
