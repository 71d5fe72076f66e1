"""Kalman filters over each trip's time series.

A filter is a recursion over the rows of one trip, so a trip is one unit of
work: rows are exchanged by trip (the exchange that ``kept_rows`` already
made, so no second shuffle), and each trip's ordered readings go through a
short NumPy recursion in an Arrow-batched grouped map.  A trip lasts hours
at most, so a group is bounded by the trip's duration, never by the table.

All models here are linear and time-invariant with at most three states;
the two-state models are written with scalar arithmetic, which keeps the
per-row cost to a few floating-point operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tripwise.operators.trips import TRIP_KEY
from tripwise.session import ship_by_value

ship_by_value(__name__)

KEY_SCHEMA = "camera_id string, trip_start timestamp, time_stamp timestamp"


# ---------------------------------------------------------------- kernels

def scalar_filter(z: np.ndarray, r, q: float, x0: float = 0.0, p0: float = 20.0):
    """Zero-order filter (F = H = 1): predict P += Q, then update with z.

    ``r`` may be a number or an array (one measurement noise per step).
    Returns arrays of x and P after each update.
    """
    n = len(z)
    r = np.broadcast_to(np.asarray(r, dtype=float), (n,))
    xs, ps = np.empty(n), np.empty(n)
    x, p = x0, p0
    for i in range(n):
        p = p + q
        k = p / (p + r[i])
        x = x + k * (z[i] - x)
        p = (1.0 - k) * p
        xs[i], ps[i] = x, p
    return xs, ps


def white_noise_2(dt: float, var: float):
    """Discrete white-noise process covariance of a (position, velocity) pair."""
    return (dt ** 4 / 4 * var, dt ** 3 / 2 * var, dt ** 2 * var)


def cv_filter(measurements, dt: float, q: tuple, x0=(0.0, 0.0), p0=(100.0, 0.0, 1.0),
              h: float = 1.0, every=None):
    """Constant-velocity filter, state (position, velocity), scalar arithmetic.

    ``measurements`` is a list of (z, r) array pairs; each step predicts
    once and then applies the measurements of that step one after another
    (equal to a joint update because the noises are independent).  A NaN
    reading skips that measurement.  ``q`` = (q00, q01, q11), ``p0`` =
    (p00, p01, p11), ``h`` scales position into the measurement unit.
    Returns position, velocity and the covariance entries after each step.
    """
    n = len(measurements[0][0])
    pos_out, vel_out = np.empty(n), np.empty(n)
    p00_out, p01_out, p11_out = np.empty(n), np.empty(n), np.empty(n)
    pos, vel = x0
    p00, p01, p11 = p0
    q00, q01, q11 = q
    for i in range(n):
        pos = pos + dt * vel
        p00 = p00 + dt * (2.0 * p01) + dt * dt * p11 + q00
        p01 = p01 + dt * p11 + q01
        p11 = p11 + q11
        for z, r in measurements:
            zi = z[i]
            if zi != zi:
                continue
            s = h * h * p00 + r[i]
            k0 = h * p00 / s
            k1 = h * p01 / s
            y = zi - h * pos
            pos = pos + k0 * y
            vel = vel + k1 * y
            p00, p01, p11 = (1.0 - k0 * h) * p00, (1.0 - k0 * h) * p01, p11 - k1 * h * p01
        pos_out[i], vel_out[i] = pos, vel
        p00_out[i], p01_out[i], p11_out[i] = p00, p01, p11
    return pos_out, vel_out, p00_out, p01_out, p11_out


def ca_filter(z: np.ndarray, dt: float, r: float, q: float):
    """Constant-acceleration filter, state (position, velocity, acceleration)."""
    f = np.array([[1.0, dt, 0.5 * dt * dt], [0.0, 1.0, dt], [0.0, 0.0, 1.0]])
    qm = np.array([[dt ** 4 / 4, dt ** 3 / 2, dt ** 2 / 2],
                   [dt ** 3 / 2, dt ** 2, dt],
                   [dt ** 2 / 2, dt, 1.0]]) * q
    x = np.zeros(3)
    p = np.diag([100.0, 1.0, 1.0])
    n = len(z)
    out = np.empty((n, 4))
    eye = np.eye(3)
    for i in range(n):
        x = f @ x
        p = f @ p @ f.T + qm
        s = p[0, 0] + r
        k = p[:, 0] / s
        x = x + k * (z[i] - x[0])
        p = (eye - np.outer(k, [1.0, 0.0, 0.0])) @ p
        out[i] = (x[0], x[1], x[2], p[0, 0])
    return out


def ellipse_axes(pxx: np.ndarray, pxy: np.ndarray, pyy: np.ndarray):
    """Semi-axes (sqrt of eigenvalues, larger first) of 2x2 covariances."""
    mean = (pxx + pyy) / 2.0
    spread = np.sqrt(((pxx - pyy) / 2.0) ** 2 + pxy ** 2)
    return np.sqrt(np.maximum(mean + spread, 0.0)), np.sqrt(np.maximum(mean - spread, 0.0))


# ---------------------------------------------------------------- Spark side

def per_trip(rows: DataFrame, columns: list[str], fn, schema: str) -> DataFrame:
    """Run ``fn(pandas_frame_of_one_trip_sorted_by_time)`` for every trip."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time_stamp", kind="stable").reset_index(drop=True)
        return fn(pdf)
    return rows.select(*TRIP_KEY, "time_stamp", *columns).groupBy(*TRIP_KEY).applyInPandas(run, schema)


def _keys(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[["camera_id", "trip_start", "time_stamp"]].reset_index(drop=True)


def order0_trip(column: str, r: float, q: float, keep_z: bool = False):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[column].notna()].reset_index(drop=True)
        xs, ps = scalar_filter(used[column].to_numpy(float), r, q)
        out = _keys(used)
        out["x"], out["p"] = xs, ps
        if keep_z:
            out["z"] = used[column].to_numpy(float)
        return out
    return fn


def order1_trip(column: str, r: float, q: float, dt: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[column].notna()].reset_index(drop=True)
        z = used[column].to_numpy(float)
        pos, vel, p00, _, _ = cv_filter([(z, np.full(len(z), r))], dt, white_noise_2(dt, q))
        out = _keys(used)
        out["pos"], out["vel"], out["p00"] = pos, vel, p00
        return out
    return fn


def order2_trip(column: str, r_std: float, q: float, dt: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[column].notna()].reset_index(drop=True)
        res = ca_filter(used[column].to_numpy(float), dt, r_std * r_std, q)
        out = _keys(used)
        out["pos"], out["vel"], out["acc"], out["p00"] = res[:, 0], res[:, 1], res[:, 2], res[:, 3]
        return out
    return fn


def refilter_trip(column: str, r: float, q: float, passes: int = 3):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[column].notna()].reset_index(drop=True)
        xs, ps = scalar_filter(used[column].to_numpy(float), r, q)
        for _ in range(passes - 1):
            xs, ps = scalar_filter(xs, ps, q)
        out = _keys(used)
        out["x"], out["p"] = xs, ps
        return out
    return fn


def fusion_trip(dt: float, sigma1: float, sigma2: float, q: float, second_every: int = 1,
                full_q: bool = False):
    """Two readings per row (z1, z2) into one constant-velocity filter.

    Q = diag(dt^3/3, dt) * q (``full_q`` adds the dt^2/2 cross terms); the
    second reading is used on every ``second_every``-th used row only.
    """
    q01 = dt * dt / 2 * q if full_q else 0.0
    qv = (dt ** 3 / 3 * q, q01, dt * q)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf["z1"].notna() & pdf["z2"].notna()].reset_index(drop=True)
        z1 = used["z1"].to_numpy(float)
        z2 = used["z2"].to_numpy(float).copy()
        if second_every > 1:
            z2[np.arange(len(z2)) % second_every != 0] = np.nan
        n = len(z1)
        pos, vel, p00, _, _ = cv_filter(
            [(z1, np.full(n, sigma1 ** 2)), (z2, np.full(n, sigma2 ** 2))], dt, qv,
            x0=(0.0, 1.0), p0=(100.0, 0.0, 100.0))
        out = _keys(used)
        out["pos"], out["vel"], out["p00"] = pos, vel, p00
        return out
    return fn


def single_sensor_trip(column: str, sigma: float, q: float, dt: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf[pdf[column].notna()].reset_index(drop=True)
        z = used[column].to_numpy(float)
        pos, vel, p00, _, _ = cv_filter([(z, np.full(len(z), sigma ** 2))], dt, (q, 0.0, q),
                                        x0=(0.0, 1.0), p0=(100.0, 0.0, 100.0))
        out = _keys(used)
        out["pos"], out["vel"], out["p00"] = pos, vel, p00
        return out
    return fn


def track2d_trip(r: float, q_var: float, p0: float, h: float, dt: float = 1.0):
    """Two decoupled constant-velocity axes on (east, north) metres."""
    q = white_noise_2(dt, q_var)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf.reset_index(drop=True)
        n = len(used)
        rr = np.full(n, r)
        ex, evx, pxx, _, _ = cv_filter([(used["east"].to_numpy(float), rr)], dt, q,
                                       p0=(p0, 0.0, p0), h=h)
        ny, nvy, pyy, _, _ = cv_filter([(used["north"].to_numpy(float), rr)], dt, q,
                                       p0=(p0, 0.0, p0), h=h)
        major, minor = ellipse_axes(pxx, np.zeros(n), pyy)
        out = _keys(used)
        out["x"], out["vx"], out["y"], out["vy"] = ex, evx, ny, nvy
        out["axis_major"], out["axis_minor"] = major, minor
        return out
    return fn
