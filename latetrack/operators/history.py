"""Delay history of sellers, states, categories and routes: static, rolling and point-in-time.

Group statistics use map-side-combined aggregates, so a seller holding a large share
of all orders costs one partial row per task. Medians use the per-group histogram of
the (integer) delay. Rolling frames and point-in-time records run on range-sorted,
blocked frames (``latetrack.operators.ordering``) instead of one window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latetrack.operators.ordering import grouped_quantiles, keyed_prefix, rolling_previous
from latetrack.operators.orders import TARGET

ORDER_TIME = "order_purchase_timestamp"


def group_delay_stats(df: DataFrame, key: str, prefix: str, median: bool = True,
                      count_name: str | None = None, y: str = TARGET) -> DataFrame:
    """Mean, sample std, exact median and count of the delay per non-NULL key."""
    base = df.where(F.col(key).isNotNull())
    agg = base.groupBy(key).agg(
        F.avg(y).alias(f"{prefix}_avg_delay"),
        F.stddev_samp(y).alias(f"{prefix}_std_delay"),
        F.count(F.lit(1)).alias(count_name or f"{prefix}_order_count"),
    )
    if median:
        med = grouped_quantiles(base, [key], y, {f"{prefix}_median_delay": 0.5})
        agg = agg.join(med, key, "left")
    return agg


def seller_delay_history(df: DataFrame, y: str = TARGET) -> DataFrame:
    """Per seller: delay mean, std, median, order count, mean first-item freight and price, late share."""
    base = df.where(F.col("seller_id").isNotNull())
    agg = base.groupBy("seller_id").agg(
        F.avg(y).alias("seller_avg_delay"),
        F.stddev_samp(y).alias("seller_std_delay"),
        F.count(F.lit(1)).alias("seller_order_count"),
        F.avg("freight_value").alias("seller_avg_freight"),
        F.avg("price").alias("seller_avg_price"),
        F.avg(F.when(F.col(y) > 0, 1.0).otherwise(0.0)).alias("seller_delay_rate"),
    )
    med = grouped_quantiles(base, ["seller_id"], y, {"seller_median_delay": 0.5})
    return agg.join(med, "seller_id", "left").select(
        "seller_id", "seller_avg_delay", "seller_std_delay", "seller_median_delay",
        "seller_order_count", "seller_avg_freight", "seller_avg_price", "seller_delay_rate")


def route_column(customer_state: str = "customer_state", seller_state: str = "seller_state"):
    """'<customer state>_to_<seller state>', NULL when either is missing."""
    return F.concat(F.col(customer_state), F.lit("_to_"), F.col(seller_state))


def rolling_delay(df: DataFrame, key: str | None, windows: dict[str, int], with_std_max: bool = False,
                  y: str = TARGET, block_rows: int = 1 << 20) -> DataFrame:
    """Mean (and optionally std and max) of the delay over the previous n orders of the same key.

    ``windows`` maps an output suffix to a row count. Rows are ordered by purchase time,
    then ``order_id``. The current order is excluded; results are NULL for a NULL key.
    """
    keys: Sequence[str] = [key] if key else []
    aggs = {}
    for name, n in windows.items():
        aggs[name] = (n, lambda w: F.avg(y).over(w))
        if with_std_max:
            aggs[name.replace("_rolling_", "_std_rolling_")] = (
                n, lambda w: F.coalesce(F.stddev_samp(y).over(w), F.lit(0.0)))
            aggs[name.replace("_rolling_", "_max_rolling_")] = (
                n, lambda w: F.max(y).over(w).cast("double"))
    out = rolling_previous(df, keys, [ORDER_TIME, "order_id"], aggs, block_rows=block_rows)
    if key:
        out = out.withColumns({c: F.when(F.col(key).isNotNull(), F.col(c)) for c in aggs})
    return out


def point_in_time_seller_history(df: DataFrame, y: str = TARGET, probes: DataFrame | None = None) -> DataFrame:
    """Each order's seller record from orders delivered strictly before this order's purchase.

    ``df`` holds the delivered orders whose outcomes form the history; ``probes`` (by
    default the same orders) holds ``order_id, seller_id`` and the purchase time of the
    orders to describe, for example open orders at scoring time. Delivery events and
    purchase probes are merged into one time line per seller; on equal times the probe
    sorts first, so an equal delivery time is excluded. Running counts and sums over
    events give count, mean, sample std and late share; an order's own outcome is
    subtracted if it was (oddly) delivered before it was purchased.
    """
    base = df.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", ORDER_TIME, "order_delivered_customer_date", y)
    asked = base if probes is None else probes.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", ORDER_TIME)
    yv = F.col(y).cast("double")
    events = base.select("seller_id", F.col("order_delivered_customer_date").alias("_t"),
                         F.lit(1).alias("_kind"), F.col("order_id").alias("_oid"),
                         F.lit(None).cast("string").alias("order_id"),
                         F.lit(1.0).alias("_e"), yv.alias("_y"), (yv * yv).alias("_yy"),
                         F.when(F.col(y) > 0, 1.0).otherwise(0.0).alias("_late"))
    marks = asked.select("seller_id", F.col(ORDER_TIME).alias("_t"), F.lit(0).alias("_kind"),
                         F.col("order_id").alias("_oid"), "order_id",
                         F.lit(0.0).alias("_e"), F.lit(0.0).alias("_y"), F.lit(0.0).alias("_yy"),
                         F.lit(0.0).alias("_late"))
    line = events.where(F.col("_t").isNotNull()).unionByName(marks)
    sums = {"n": F.col("_e"), "s": F.col("_y"), "ss": F.col("_yy"), "l": F.col("_late")}
    pref = keyed_prefix(line, ["seller_id"], ["_t", "_kind", "_oid"], sums)
    pref = pref.where(F.col("_kind") == 0).select("order_id", "seller_id", "n", "s", "ss", "l")
    own = base.select("order_id", "order_delivered_customer_date", yv.alias("_oy"))
    probe_t = asked.select("order_id", ORDER_TIME)
    own_before = F.coalesce(F.col("order_delivered_customer_date") < F.col(ORDER_TIME), F.lit(False))
    j = pref.join(probe_t, "order_id").join(own, "order_id", "left").withColumns({
        "n": F.col("n") - F.when(own_before, 1.0).otherwise(0.0),
        "s": F.col("s") - F.when(own_before, F.col("_oy")).otherwise(0.0),
        "ss": F.col("ss") - F.when(own_before, F.col("_oy") * F.col("_oy")).otherwise(0.0),
        "l": F.col("l") - F.when(own_before & (F.col("_oy") > 0), 1.0).otherwise(0.0),
    })
    # Nothing is known to lie before an order without a purchase time.
    j = j.withColumns({c: F.when(F.col(ORDER_TIME).isNotNull(), F.col(c)).otherwise(0.0) for c in ("n", "s", "ss", "l")})
    n = F.col("n")
    var = F.when(n >= 2, F.greatest(F.lit(0.0), (F.col("ss") - F.col("s") * F.col("s") / n) / (n - 1)))
    return j.select(
        "order_id", "seller_id", n.cast("bigint").alias("prior_orders"),
        F.when(n > 0, F.col("s") / n).alias("prior_avg_delay"),
        F.sqrt(var).alias("prior_std_delay"),
        F.when(n > 0, F.col("l") / n).alias("prior_late_rate"),
    )


def group_histories(df: DataFrame, groups: Sequence[str], y: str = TARGET) -> DataFrame:
    """Each order's delay record in several groupings, as it was known when the order was placed.

    ``groups`` names columns of ``df``, such as the seller or the route. For each, the result has
    ``<group>_prior_orders``, ``_prior_avg_delay`` and ``_prior_late_rate`` over the other orders with the
    same value that were delivered strictly before this order's purchase. A missing group value or
    purchase time has an empty history: no orders, and NULL for the rest.

    All groupings share one time line of deliveries and purchases, so the orders are sorted once; on
    equal times the purchase comes first. ``order_id`` must be unique.
    """
    bought, delivered = F.col(ORDER_TIME), F.col("order_delivered_customer_date")
    delay = F.col(y).cast("double")
    late = F.when(delay > 0, 1.0).otherwise(0.0)
    # An order that was (oddly) delivered before its purchase must not count in its own history.
    own = F.when(delivered < bought, delay)
    entries = []
    for g in groups:
        value = F.col(g).cast("string").alias("_value")
        entries.append(F.struct(F.lit(g).alias("_group"), value, delivered.alias("_t"), F.lit(1).alias("_kind"), F.lit(1.0).alias("_n"),
                                delay.alias("_s"), late.alias("_l"), F.lit(None).cast("double").alias("_own")))
        entries.append(F.struct(F.lit(g).alias("_group"), value, bought.alias("_t"), F.lit(0).alias("_kind"), F.lit(0.0).alias("_n"),
                                F.lit(0.0).alias("_s"), F.lit(0.0).alias("_l"), own.alias("_own")))
    line = df.select("order_id", F.inline(F.array(*entries))).where("_value is not null and _t is not null")
    sums = {"n": F.col("_n"), "s": F.col("_s"), "l": F.col("_l")}
    known = keyed_prefix(line, ["_group", "_value"], ["_t", "_kind", "order_id"], sums).where("_kind = 0").select(
        "order_id", "_group",
        (F.col("n") - F.col("_own").isNotNull().cast("double")).alias("n"),
        (F.col("s") - F.coalesce("_own", F.lit(0.0))).alias("s"),
        (F.col("l") - F.coalesce((F.col("_own") > 0).cast("double"), F.lit(0.0))).alias("l"))
    wide = known.groupBy("order_id").agg(*[F.max(F.when(F.col("_group") == g, F.col(c))).alias(f"_{c}_{g}") for g in groups for c in "nsl"])
    columns = []
    for g in groups:
        n = F.coalesce(F.col(f"_n_{g}"), F.lit(0.0))
        columns += [n.cast("bigint").alias(f"{g}_prior_orders"),
                    F.when(n > 0, F.col(f"_s_{g}") / n).alias(f"{g}_prior_avg_delay"),
                    F.when(n > 0, F.col(f"_l_{g}") / n).alias(f"{g}_prior_late_rate")]
    return df.select("order_id").join(wide, "order_id", "left").select("order_id", *columns)


def approx_seller_delay_quantiles(df: DataFrame, accuracy: int = 10000, y: str = TARGET) -> DataFrame:
    """Exact order count and approximate median and P90 of the delay per seller.

    ``percentile_approx`` keeps a mergeable sketch per task, so the hot seller is merged
    from partial sketches instead of being sorted in one task.
    """
    base = df.where(F.col("seller_id").isNotNull())
    q = F.percentile_approx(F.col(y), [0.5, 0.9], accuracy)
    return base.groupBy("seller_id").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "seller_id", "order_count", F.col("_q")[0].cast("bigint").alias("p50_delay"),
        F.col("_q")[1].cast("bigint").alias("p90_delay"))
