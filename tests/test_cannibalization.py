"""Cannibalization events, summary and roll-ups against a pandas brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from promolens.operators import cannibalization as can
from promolens.plans import cannibalization as plans
from promolens.plans.frames import study_frames


def _rows(seed=1):
    rng = np.random.default_rng(seed)
    recs = []
    start = dt.date(2025, 1, 4)
    for g in range(6):
        skus = [f"{g}{s:02d}" for s in range(rng.integers(2, 5))]
        for w in range(12):
            for s in skus:
                promo = int(rng.random() < 0.25)
                base = float(rng.uniform(10, 50))
                lift = float(rng.normal(0.4 if promo else -0.05, 0.2)) * base
                recs.append(dict(
                    upc=s, item=f"item {s}", brand=f"B{g % 3}", segment="SUW" if g < 3 else "FLV",
                    week_ending=start + dt.timedelta(weeks=w), sub_group=f"grp{g}",
                    units=base + lift, baseline_units=base, lift_units=lift, lift_pct=lift / base,
                    pure_price_promo=promo, possible_stockout_flag=bool(rng.random() < 0.1),
                ))
    # An odd row: a peer without a baseline score.
    recs.append(dict(recs[-1], upc="odd", lift_units=None, lift_pct=None, baseline_units=None, pure_price_promo=0))
    return pd.DataFrame(recs)


def _brute_events(pdf, min_lift=can.MIN_LIFT_PCT):
    out = []
    for (grp, week), part in pdf.groupby(["sub_group", "week_ending"]):
        peers = part[part.pure_price_promo == 0]
        if peers.empty:
            continue
        for _, f in part[(part.pure_price_promo == 1) & (part.lift_pct >= min_lift)].iterrows():
            change = peers.lift_units.fillna(0).sum()
            out.append(dict(upc=f.upc, week_ending=week, own_lift=f.lift_units, peer_net_change=change,
                            rate=-change / f.lift_units, n_peers=len(peers),
                            stockout=peers.possible_stockout_flag.mean()))
    return pd.DataFrame(out).sort_values(["upc", "week_ending"]).reset_index(drop=True)


def test_events_match_brute_force(spark):
    pdf = _rows()
    events = can.cannibalization_events(spark.createDataFrame(pdf)).toPandas()
    events = events.sort_values(["upc", "week_ending"]).reset_index(drop=True)
    want = _brute_events(pdf)
    assert len(events) == len(want) > 0
    np.testing.assert_allclose(events.peer_net_change, want.peer_net_change, rtol=1e-12)
    np.testing.assert_allclose(events.cannibalization_rate, want.rate, rtol=1e-12)
    np.testing.assert_allclose(events.peer_stockout_share, want.stockout, rtol=1e-12)
    assert list(events.n_peers) == list(want.n_peers)


def test_summary_and_rollup(spark):
    pdf = _rows(seed=4)
    events = can.cannibalization_events(spark.createDataFrame(pdf))
    want = _brute_events(pdf)
    s = can.cannibalization_summary(events).first()
    assert s["n_events"] == len(want)
    assert s["median_rate"] == pytest.approx(np.median(want.rate))
    assert s["iqr_low"] == pytest.approx(np.quantile(want.rate, 0.25))
    assert s["iqr_high"] == pytest.approx(np.quantile(want.rate, 0.75))
    assert s["pct_halo"] == pytest.approx((want.rate < 0).mean())
    assert s["aggregate_cannibalization_rate"] == pytest.approx(-want.peer_net_change.sum() / want.own_lift.sum())
    rolled = can.cannibalization_rollup(events, ["segment"]).toPandas().set_index("segment")
    seg = pdf.drop_duplicates("upc").set_index("upc").segment
    want["segment"] = want.upc.map(seg)
    for name, part in want.groupby("segment"):
        assert rolled.loc[name, "n_events"] == len(part)
        assert rolled.loc[name, "median_rate"] == pytest.approx(np.median(part.rate))


def test_group_week_panel(spark):
    pdf = _rows(seed=2)
    got = can.group_week_panel(spark.createDataFrame(pdf)).toPandas().set_index(["sub_group", "week_ending"])
    for key, part in pdf.groupby(["sub_group", "week_ending"]):
        row = got.loc[key]
        assert row.group_units == pytest.approx(part.units.sum())
        assert row.group_baseline == pytest.approx(part.baseline_units.fillna(0).sum())
        assert row.promo_intensity == pytest.approx(part.pure_price_promo.mean())


def test_empty_events_summary(spark):
    pdf = _rows().assign(pure_price_promo=0)
    events = can.cannibalization_events(spark.createDataFrame(pdf))
    s = can.cannibalization_summary(events).first()
    assert s["n_events"] == 0
    assert s["median_rate"] is None


def test_baseline_model_builds_no_study(spark, small_dir, monkeypatch):
    monkeypatch.setattr(plans, "study_frames", None)
    assert plans.baseline_model(spark, small_dir).count() == 6


def test_study_works_events_out_once(spark, small_dir):
    study = study_frames(spark, small_dir)
    assert study.events is study.events
    assert study.events.storageLevel.useMemory
