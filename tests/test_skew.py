"""A hot item (a third of all lines) is split by adaptive skew handling.

Broadcasts are switched off and the skew thresholds lowered so that the
small test tables behave like large ones.
"""

from __future__ import annotations

import random

from ledgerlens.plans import usage

from builders import catalog, live_header, live_item, live_line

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed(spark):
    rng = random.Random(5)
    items = [live_item(u) for u in range(1, 60)]
    headers = [live_header(o, "2025-01-01 08:00:00", customer_id=o % 7) for o in range(1, 3001)]
    lines = [live_line(o, 1 if rng.random() < 0.34 else rng.randrange(2, 60), line_no=o)
             for o in range(1, 3001)]
    return catalog(spark, inv_mast=items, oe_hdr=headers, oe_line=lines)


def test_hot_item_join_is_split(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        t = _skewed(spark)
        df = usage.live_order_lines(t)
        assert df.count() == 3000
        rows = df.collect()
        assert sum(1 for r in rows if r.inv_mast_uid == 1) > 900
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
