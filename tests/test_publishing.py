"""Nightly publishing: readers see a model only after it passed its test."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import state
from tidemark.plans.inputs import Inputs
from tidemark.plans.publishing import nightly_model_publish


def test_only_fresh_models_become_visible(spark, log_dir):
    nights = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (3, 4, 5, 15)]
    runs = {r.run_at.day: r for r in nightly_model_publish(spark, log_dir, nights).collect()}
    inputs, seen = Inputs(spark, log_dir), (None, None)
    limits = {r.table_name: r.max_age_minutes for r in inputs.captured_tables().collect()}
    changes = [state.customer_changes(inputs).collect(), state.address_changes(inputs).collect()]
    assert set(runs) == {night.day for night in nights}
    for night in nights:
        at, run = night.replace(tzinfo=None), runs[night.day]
        live, lags = [], []
        for rows in changes:
            rows = [r for r in rows if r.timestamp < at]
            latest = max((r.ts for r in rows if r.ts), default=None)
            lags.append(latest and int((at - latest) / dt.timedelta(milliseconds=1)) / 60_000)
            images = {}
            for r in sorted(rows, key=lambda r: (r.ts_ms is not None, r.ts_ms or 0, r.partition, r.offset)):
                image = r.before if r.op == "d" else r.after
                if image is not None and image.id is not None:
                    images[image.id] = (r.op, image)
            live.append({key: image for key, (op, image) in images.items() if op in ("c", "r", "u")})
        owners = [a.customer_id for a in live[1].values()]
        built = sum(max(1, owners.count(key)) for key in live[0])
        passed = all(lag is not None and lag <= limits[name] for lag, name in zip(lags, ("customers", "addresses")))
        seen = (at, built) if passed else seen
        assert (run.built_rows, run.passed, run.visible_run, run.visible_rows) == (built, passed, *seen)
        for got, want in zip((run.customers_lag_minutes, run.addresses_lag_minutes), lags):
            assert got is want is None or abs(got - want) < 1e-6
