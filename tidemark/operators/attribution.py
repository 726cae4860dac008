"""Click attribution: interval joins of impressions and clicks on the same ad.

A click matches an impression of the same ad when
``impression_ts <= click_ts <= impression_ts + horizon`` (both inclusive).
Where all pairs are asked for, the batch join key is the ad plus a time bucket
as wide as the horizon: each click is offered to its own bucket and the one
before, so a match is found exactly once. Rows are made distinct before the
join's own shuffle, so adaptive execution can split the busiest hours of an ad.

Whether an impression was clicked, and which impression a click is credited
to, depend on one neighbour in time only. They are found by a running minimum
or maximum per ad and minute, and no pair is built. Streams use the same
predicate with watermarks (see :mod:`tidemark.streaming.attribution`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_nearest

HORIZON = dt.timedelta(hours=1)
# One ad's events are searched minute by minute, each in a task of its own.
SLICE = dt.timedelta(minutes=1)


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def _bucket(ts: Column, width: dt.timedelta) -> Column:
    return F.floor(_micros(ts) / F.lit(int(width.total_seconds() * 1_000_000)))


def attribution_inputs(changes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that enter attribution: creates and snapshot reads (updates and
    deletes are not new events) as ``id, ads_id, ts`` plus ``extra`` image
    fields. Repeated rows are removed by the functions below."""
    return (changes.where(F.col("op").isin("c", "r"))
            .select(F.col("after.id").alias("id"), F.col("after.ads_id").alias("ads_id"), "ts",
                    *[F.col("after")[c].alias(c) for c in extra]))


def distinct_events(events: DataFrame) -> DataFrame:
    """Each distinct ``(id, ads_id, ts)`` (with any extra columns) once."""
    return events.dropDuplicates(events.columns)


def _in_horizon(imp_ts: Column, click_ts: Column, horizon: dt.timedelta) -> Column:
    return (click_ts >= imp_ts) & (click_ts <= imp_ts + F.expr(
        f"INTERVAL {int(horizon.total_seconds() * 1_000_000)} MICROSECONDS"))


def attribute_clicks(impressions: DataFrame, clicks: DataFrame,
                     horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Left interval join: one row per matching (impression, click) pair and one
    row with NULL click columns per impression without a match.

    ``impressions`` and ``clicks`` have ``id, ads_id, ts`` (plus any extra
    impression columns, which are carried along). Output: ``impression_id,
    ads_id, impression_ts, click_id, click_ts`` and the extra columns.
    """
    extra = [c for c in impressions.columns if c not in ("id", "ads_id", "ts")]
    imp = distinct_events(impressions).select(
        F.col("id").alias("impression_id"), "ads_id", F.col("ts").alias("impression_ts"), *extra,
        _bucket(F.col("ts"), horizon).alias("i_bucket"))
    own = _bucket(F.col("ts"), horizon)
    offered = (distinct_events(clicks.select("id", "ads_id", "ts"))
               .where(F.col("ads_id").isNotNull() & F.col("ts").isNotNull())
               .select(F.col("id").alias("click_id"), F.col("ads_id").alias("c_ads_id"),
                       F.col("ts").alias("click_ts"), F.explode(F.array(own, own - 1)).alias("c_bucket")))
    cond = ((imp["ads_id"] == offered["c_ads_id"]) & (imp["i_bucket"] == offered["c_bucket"])
            & _in_horizon(imp["impression_ts"], offered["click_ts"], horizon))
    return (imp.join(offered, cond, "left")
            .select("impression_id", "ads_id", "impression_ts", "click_id", "click_ts", *extra))


def _with_nearest(events: DataFrame, offers: DataFrame, later: bool) -> DataFrame:
    """Distinct ``events`` with ``nearest``: the ``offer`` of the same ad that is
    next at or after ``ts`` (``later``), or last at or before it.

    An offer is a struct that begins with its time ``ts``; the rest settles
    ties. ``nearest`` may lie beyond any horizon and must be checked against it.

    A slice of an ad sees its own offers and the best one from outside, so a
    busy ad is spread over its slices and each offer is sent to one of them.
    """
    # Events without a time match nothing; their ids spread them.
    own = F.coalesce(_bucket(F.col("ts"), SLICE), -F.pmod(F.xxhash64("id"), F.lit(4096)) - 1)
    rows = events.select("ads_id", own.alias("slice"), F.col("ts").alias("at"), F.struct(*events.columns).alias("event"))
    dated = (offers.where(F.col("ads_id").isNotNull() & F.col("offer.ts").isNotNull())
             .select("ads_id", _bucket(F.col("offer.ts"), SLICE).alias("slice"), F.col("offer.ts").alias("at"), "offer"))
    found = with_nearest(rows.unionByName(dated, allowMissingColumns=True), ["ads_id"], "at", "slice", F.col("offer"),
                         "next" if later else "previous", "nearest", asked=F.col("event").isNotNull())
    return (found.select("slice", "event.*", "nearest")
            .dropDuplicates(["ads_id", "slice", *[c for c in events.columns if c != "ads_id"]])
            .drop("slice"))


def impression_outcomes(impressions: DataFrame, clicks: DataFrame,
                        horizon: dt.timedelta = HORIZON) -> DataFrame:
    """One row per distinct impression with ``clicked``: whether the next click
    on its ad falls within the horizon."""
    extra = [c for c in impressions.columns if c not in ("id", "ads_id", "ts")]
    found = _with_nearest(impressions, clicks.select("ads_id", F.struct("ts").alias("offer")), later=True)
    clicked = F.coalesce(_in_horizon(F.col("ts"), F.col("nearest.ts"), horizon), F.lit(False))
    return found.select("ads_id", F.col("id").alias("impression_id"), F.col("ts").alias("impression_ts"),
                        *extra, clicked.alias("clicked"))


def last_touch(impressions: DataFrame, clicks: DataFrame,
               horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Credit each click to the latest impression of its ad within the horizon
    before it (ties: smallest impression id, NULL id last). One row per click;
    NULL impression columns when nothing qualifies."""
    # Latest time first, then a present id before a NULL one, then the smallest
    # id (bitwise NOT reverses the order without overflow).
    offer = F.struct("ts", F.col("id").isNotNull().alias("known"), F.bitwise_not(F.col("id")).alias("not_id"))
    found = _with_nearest(clicks.select("id", "ads_id", "ts"), impressions.select("ads_id", offer.alias("offer")),
                          later=False)
    credited = _in_horizon(F.col("nearest.ts"), F.col("ts"), horizon)
    return found.select(F.col("id").alias("click_id"), "ads_id", F.col("ts").alias("click_ts"),
                        F.when(credited, F.bitwise_not(F.col("nearest.not_id"))).alias("impression_id"),
                        F.when(credited, F.col("nearest.ts")).alias("impression_ts"))


def unmatched_clicks(impressions: DataFrame, clicks: DataFrame,
                     horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Clicks no impression explains, with reason 'no_ad', 'no_time' or 'no_impression'."""
    reason = (F.when(F.col("ads_id").isNull(), F.lit("no_ad"))
              .when(F.col("click_ts").isNull(), F.lit("no_time"))
              .otherwise(F.lit("no_impression")))
    return (last_touch(impressions, clicks, horizon).where(F.col("impression_ts").isNull())
            .select("click_id", "ads_id", "click_ts", reason.alias("reason")))


def delay_seconds(impression_ts: str = "impression_ts", click_ts: str = "click_ts") -> Column:
    """Click delay in seconds, millisecond precision kept exactly."""
    return ((F.unix_millis(F.col(click_ts)) - F.unix_millis(F.col(impression_ts))) / F.lit(1000.0))
