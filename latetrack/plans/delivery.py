"""Following deliveries: the daily backlog, open orders' chances, better promises, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latetrack.functions.expressions import MICROS_PER_DAY, band_right_closed, days_between, micros_between, parse_timestamp
from latetrack.operators.cleaning import ORDER_DATE_COLUMNS, orders_kept
from latetrack.operators.evaluation import holdout_start
from latetrack.operators.orders import first_items, unique_clean_orders
from latetrack.operators.ordering import column_quantiles, keyed_prefix
from latetrack.operators.sla import SEVERITY_EDGES, SEVERITY_LABELS
from latetrack.plans.sql import CLEAN_UNIQUE_CTE, PARSE
from latetrack.session import checkpoint_root
from latetrack.sources.tables import Tables

BOUGHT, HANDED, GOT, DUE = (ORDER_DATE_COLUMNS[i] for i in (0, 2, 3, 4))
ENDED = ("canceled", "unavailable")
# A route or state needs this many past deliveries to be judged by its own record.
MIN_RECORD = 30
# Share of past deliveries that a promised time must have covered, in tenths.
PROMISE_TENTHS = 9
RETURN_DAYS = 180
ON_TIME = "On Time"


def dated_orders(t: Tables) -> DataFrame:
    """One row per order of any status, dates parsed, with the customer's person and state.

    ``clean`` marks delivered orders without any missing column.
    """
    orders = t.orders.where("order_id is not null").dropDuplicates(["order_id"]).withColumn("clean", F.coalesce(orders_kept(), F.lit(False)))
    return (orders.withColumns({c: parse_timestamp(c) for c in ORDER_DATE_COLUMNS})
            .join(t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"))


def tracked_orders(t: Tables) -> DataFrame:
    """Orders whose way can be followed from purchase to delivery or to today, as a stored frame.

    Left out are cancelled and unavailable orders, those without a purchase time, those called delivered
    without a delivery time, and those delivered before they were bought.
    """
    checkpoint_root(t.spark)
    status, bought, got = F.coalesce("order_status", F.lit("")), F.col(BOUGHT), F.col(GOT)
    kept = ~status.isin(*ENDED) & bought.isNotNull() & F.when(got.isNull(), status != "delivered").otherwise(got >= bought)
    return dated_orders(t).where(kept).select("order_id", "customer_state", BOUGHT, HANDED, GOT, DUE).checkpoint(eager=True)


def backlog_by_day(orders: DataFrame) -> DataFrame:
    """Open, waiting, travelling and overdue orders of every state at the end of every day.

    Each order only adds and later removes itself from a count, so orders are summed into one row per
    state and day before any running total. Days run from the first to the last purchase.
    """
    schema = ("day date, customer_state string, new_orders bigint, delivered_orders bigint, open_orders bigint, waiting_orders bigint, "
              "in_transit_orders bigint, overdue_orders bigint")
    first, last = orders.agg(F.min(BOUGHT).cast("date"), F.max(BOUGHT).cast("date")).first()
    if first is None:
        return orders.sparkSession.createDataFrame([], schema)
    bought, got = F.col(BOUGHT).cast("date"), F.col(GOT).cast("date")

    def since(moment: str) -> Column:
        """First day on which an order counts as handed over or overdue; none if it arrived by then."""
        day = F.when(F.col(moment).isNotNull(), F.greatest(bought, F.col(moment).cast("date")))
        return F.when(got.isNull() | (day < got), day)

    names = ("new", "delivered", "transit", "overdue")

    def change(day: Column, *by) -> Column:
        return F.struct(day.alias("day"), *[(b if isinstance(b, Column) else F.lit(b)).cast("long").alias(n) for n, b in zip(names, by, strict=True)])

    leaves = lambda moment: -since(moment).isNotNull().cast("long")
    changes = orders.select("customer_state", F.inline(F.array(
        change(bought, 1, 0, 0, 0), change(got, 0, 1, leaves(HANDED), leaves(DUE)),
        change(since(HANDED), 0, 0, 1, 0), change(since(DUE), 0, 0, 0, 1))))
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    calendar = orders.select("customer_state").distinct().select("customer_state", days.alias("day"), *[F.lit(0).cast("long").alias(n) for n in names])
    daily = (changes.where(F.col("day") <= F.lit(last)).unionByName(calendar)
             .groupBy("customer_state", "day").agg(*[F.sum(n).alias(n) for n in names]))
    # One row per day: a state's window grows with the calendar, not with its orders.
    so_far = Window.partitionBy("customer_state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    opened, transit = F.sum(F.col("new") - F.col("delivered")).over(so_far), F.sum("transit").over(so_far)
    return daily.select("day", "customer_state", F.col("new").alias("new_orders"), F.col("delivered").alias("delivered_orders"),
                        opened.alias("open_orders"), (opened - transit).alias("waiting_orders"), transit.alias("in_transit_orders"),
                        F.sum("overdue").over(so_far).alias("overdue_orders"))


def daily_delivery_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders of each state were open, waiting, on their way or overdue at the end of each day."""
    return backlog_by_day(tracked_orders(Tables(spark, tables_dir)))


def arrival_chances(orders: DataFrame) -> DataFrame:
    """Chance of every open order to arrive by its promised date, given how long it has been open.

    The share still under way after a given time is estimated per state by the product-limit method, in
    which open orders count for as long as they have been watched. Durations are counted per state and
    sorted over the cluster, so a state may hold any share of the orders. An order past its promise has
    chance 0; one without a promise has none.
    """
    now = orders.agg(F.max(BOUGHT).alias("now")).first()["now"]
    if now is None:
        return orders.sparkSession.createDataFrame([], "order_id string, customer_state string, days_open double, days_promised double, "
                                                       "on_time_probability double")
    today = F.lit(now.isoformat(" ")).cast("timestamp_ntz")
    arrived = F.coalesce(F.col(GOT) <= today, F.lit(False))
    watched = orders.select("order_id", "customer_state", arrived.alias("arrived"), micros_between(BOUGHT, DUE).alias("promised"),
                            micros_between(BOUGHT, F.when(arrived, F.col(GOT)).otherwise(today)).alias("after"))
    times = watched.groupBy("customer_state", "after").agg(F.count(F.lit(1)).alias("all"), F.count_if("arrived").alias("arrivals"))
    # From the longest time down, the running count is the number of orders still under way.
    at_risk = keyed_prefix(times.withColumn("_back", -F.col("after")), ["customer_state"], ["_back"], {"under_way": F.col("all").cast("double")})
    left = 1 - F.col("arrivals") / F.col("under_way")
    steps = at_risk.where("arrivals > 0").select(
        "customer_state", F.col("after").alias("at"), F.lit("").alias("order_id"), F.lit(0).alias("asks"),
        F.when(left > 0, F.log(left)).otherwise(0.0).alias("fall"), (left <= 0).cast("double").alias("end"))
    waiting = watched.where(~F.col("arrived"))
    asked = waiting.select("customer_state", "order_id", F.inline(F.array(
        F.struct(F.col("after").alias("at"), F.lit(1).alias("asks")), F.struct(F.col("promised").alias("at"), F.lit(2).alias("asks")))))
    line = steps.unionByName(asked.where("at is not null").withColumns({"fall": F.lit(0.0), "end": F.lit(0.0)}))
    curve = keyed_prefix(line, ["customer_state"], ["at", "asks", "order_id"], {"log_left": F.col("fall"), "over": F.col("end")})
    # An open order was itself under way until today, so the share left by then is never 0.
    read = curve.where("asks > 0").groupBy("order_id").agg(
        F.max(F.when(F.col("asks") == 1, F.col("log_left"))).alias("left_now"),
        F.max(F.when(F.col("asks") == 2, F.col("log_left"))).alias("left_then"), F.max("over").alias("over"))
    chance = F.when(F.col("promised") <= F.col("after"), 0.0).when(F.col("over") > 0.5, 1.0).otherwise(
        F.greatest(F.lit(0.0), -F.expm1(F.col("left_then") - F.col("left_now"))))
    return waiting.join(read, "order_id").select(
        "order_id", "customer_state", (F.col("after") / float(MICROS_PER_DAY)).alias("days_open"),
        (F.col("promised") / float(MICROS_PER_DAY)).alias("days_promised"), F.when(F.col("promised").isNotNull(), chance).alias("on_time_probability"))


def open_order_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order still under way, with its chance to arrive by the promised date."""
    return arrival_chances(tracked_orders(Tables(spark, tables_dir)))


def late_delivery_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers buy again within half a year, by how late their first delivery came.

    Only customers are judged whose first delivery lies a full half year back.
    """
    checkpoint_root(spark)
    cols = ["order_id", BOUGHT, GOT, DUE, "clean"]
    orders = (dated_orders(Tables(spark, tables_dir)).where(F.col("customer_unique_id").isNotNull() & F.col(BOUGHT).isNotNull())
              .select(F.col("customer_unique_id").alias("person"), *cols).checkpoint(eager=True))
    span = F.expr(f"interval {RETURN_DAYS} days")
    late = days_between("due", "got")
    firsts = (orders.groupBy("person").agg(F.min(F.struct(BOUGHT, "order_id", GOT, DUE, "clean")).alias("f"))
              .select("person", F.col("f.order_id").alias("first_id"), F.col(f"f.{GOT}").alias("got"), F.col(f"f.{DUE}").alias("due"), "f.clean"))
    last = orders.agg(F.max(BOUGHT).alias("last")).first()["last"]
    until = F.lit(None if last is None else last.isoformat(" ")).cast("timestamp_ntz") - span
    judged = firsts.where(F.col("clean") & F.col("due").isNotNull() & (F.col("got") <= until)).withColumn(
        "first_delivery", F.when(late <= 0, ON_TIME).otherwise(band_right_closed(late, SEVERITY_EDGES, SEVERITY_LABELS)))
    again = (orders.join(judged, "person").where((F.col("order_id") != F.col("first_id")) & (F.col(BOUGHT) > F.col("got"))
                                                 & (F.col(BOUGHT) <= F.col("got") + span))
             .groupBy("person").agg(F.min(days_between("got", BOUGHT)).alias("days")))
    people = judged.select("person", "first_delivery").join(again, "person", "left").checkpoint(eager=True)
    bands = [ON_TIME, *SEVERITY_LABELS]
    medians = column_quantiles(people.select(*[F.when(F.col("first_delivery") == b, F.col("days")).alias(b) for b in bands]), bands, {"m": 0.5})
    counts = {r[0]: r[1:] for r in people.groupBy("first_delivery").agg(F.count(F.lit(1)), F.count("days")).collect()}
    rows = [(b, n, back, 100.0 * back / n if n else None, medians[b]["m"]) for b in bands for n, back in [counts.get(b, (0, 0))]]
    return spark.createDataFrame(rows, "first_delivery string, customers bigint, returned bigint, return_rate double, median_days_to_return double")


def promised_days(record: DataFrame, keys: list[str]) -> DataFrame:
    """Deliveries on record per group and the whole days within which nine tenths of them arrived.

    ``record`` counts deliveries (``n``) by group and whole ``days``, so a group has one row per day.
    """
    so_far = Window.partitionBy(*keys).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    daily = record.groupBy(*keys, "days").agg(F.sum("n").alias("n"))
    daily = daily.withColumns({"reached": F.sum("n").over(so_far), "total": F.sum("n").over(Window.partitionBy(*keys))})
    return daily.groupBy(*keys).agg(F.max("total").alias("total"), F.min(
        F.when(F.col("reached") * 10 >= F.col("total") * PROMISE_TENTHS, F.col("days"))).alias("new_days"))


def delivery_promise_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promises made from each route's own record against those made today, on the last three months.

    A route without enough deliveries before those months is judged by the customer's state, or else by
    all deliveries. Orders are counted by route and whole days in transit first; all that follows works
    on those counts.
    """
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    clean = unique_clean_orders(t.orders)
    start = holdout_start(clean)
    start = F.lit(None).cast("timestamp_ntz") if start is None else start
    ends = (first_items(t.items).select("order_id", "seller_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("order_id", "seller_state"))
    route = ["customer_state", "seller_state"]
    counts = (clean.where((F.col(GOT) >= F.col(BOUGHT)) & F.col(DUE).isNotNull())
              .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left").join(ends, "order_id", "left")
              .withColumns({"days": F.ceil(days_between(BOUGHT, GOT)).cast("int"), "held": F.col(BOUGHT) >= start, "known": F.col(GOT) < start})
              .where("held or known").groupBy(*route, "days", "held")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(GOT) <= F.col(DUE)).alias("on_time"), F.sum(days_between(BOUGHT, DUE)).alias("promised"))
              .checkpoint(eager=True))
    record, held = counts.where("not held"), counts.where("held")
    own = promised_days(record.where("customer_state is not null and seller_state is not null"), route).where(F.col("total") >= MIN_RECORD)
    state = promised_days(record.where("customer_state is not null"), route[:1]).where(F.col("total") >= MIN_RECORD)
    every = promised_days(record.withColumn("every", F.lit(1)), ["every"]).first()
    total, days = (every["total"], every["new_days"]) if every else (0, None)
    pick = lambda name, rest: F.coalesce(f"own.{name}", f"state.{name}", F.lit(rest))
    judged = (held.alias("h").join(own.alias("own"), route, "left").join(state.alias("state"), "customer_state", "left")
              .select("customer_state", F.col("h.seller_state"), "h.days", "h.n", "on_time", "promised",
                      F.when(F.col("own.total").isNotNull(), "route").when(F.col("state.total").isNotNull(), "customer_state").otherwise("all").alias("basis"),
                      pick("total", total).cast("bigint").alias("record_orders"), pick("new_days", days).cast("int").alias("new_days")))
    orders = F.sum("n")
    return judged.groupBy(*route, "basis", "record_orders", "new_days").agg(
        orders.alias("orders"), (F.sum("promised") / orders).alias("current_days"), (100.0 * F.sum("on_time") / orders).alias("current_on_time_pct"),
        (100.0 * F.sum(F.when(F.col("days") <= F.col("new_days"), F.col("n")).when(F.col("new_days").isNotNull(), 0)) / orders).alias("new_on_time_pct"))


TRACKED_CTE = f"""
dated AS (SELECT DISTINCT order_id, customer_id, order_status, {PARSE(BOUGHT, 'bought')}, {PARSE(HANDED, 'handed')}, {PARSE(GOT, 'got')}, {PARSE(DUE, 'due')}
          FROM shop_orders WHERE order_id IS NOT NULL),
o AS (SELECT d.*, c.customer_state FROM dated d LEFT JOIN shop_customers c USING (customer_id)
      WHERE coalesce(order_status NOT IN ('canceled', 'unavailable'), true) AND bought IS NOT NULL
        AND CASE WHEN got IS NULL THEN order_status IS DISTINCT FROM 'delivered' ELSE got >= bought END)
"""

DAILY_DELIVERY_BACKLOG_SQL = f"""
WITH {TRACKED_CTE},
days AS (SELECT CAST(unnest(generate_series(min(bought)::DATE, max(bought)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM o),
g AS (SELECT day, day + INTERVAL 1 DAY AS midnight, customer_state FROM days, (SELECT DISTINCT customer_state FROM o)),
x AS (SELECT g.day, g.customer_state, o.bought >= g.day AS new, coalesce(got >= midnight, true) AS open, coalesce(got >= g.day AND got < midnight, false) AS came,
        coalesce(handed < midnight, false) AS moving, coalesce(due < midnight, false) AS late
      FROM g LEFT JOIN o ON o.customer_state IS NOT DISTINCT FROM g.customer_state AND o.bought < midnight AND coalesce(o.got >= g.day, true))
SELECT day, customer_state, count(*) FILTER (new) AS new_orders, count(*) FILTER (came AND new IS NOT NULL) AS delivered_orders,
  count(*) FILTER (open AND new IS NOT NULL) AS open_orders, count(*) FILTER (open AND NOT moving AND new IS NOT NULL) AS waiting_orders,
  count(*) FILTER (open AND moving) AS in_transit_orders, count(*) FILTER (open AND late) AS overdue_orders
FROM x GROUP BY 1, 2
"""

OPEN_ORDER_OUTLOOK_SQL = f"""
WITH {TRACKED_CTE},
w AS (SELECT *, coalesce(got <= now, false) AS arrived, date_diff('microsecond', bought, CASE WHEN got <= now THEN got ELSE now END) AS after,
        date_diff('microsecond', bought, due) AS promised FROM o, (SELECT max(bought) AS now FROM o)),
c AS (SELECT customer_state, after, count(*) AS n, count(*) FILTER (arrived) AS d FROM w GROUP BY 1, 2),
f AS (SELECT customer_state, after, 1 - d / sum(n) OVER (PARTITION BY customer_state ORDER BY after DESC) AS stay FROM c),
p AS (SELECT w.order_id, w.customer_state, w.after, w.promised, coalesce(product(stay) FILTER (f.after <= w.after), 1) AS now_left,
        coalesce(product(stay) FILTER (f.after <= w.promised), 1) AS then_left
      FROM w LEFT JOIN f ON f.customer_state IS NOT DISTINCT FROM w.customer_state WHERE NOT arrived GROUP BY ALL)
SELECT order_id, customer_state, after / 86400000000.0 AS days_open, promised / 86400000000.0 AS days_promised,
  CASE WHEN promised <= after THEN 0.0 WHEN promised IS NOT NULL THEN (now_left - then_left) / nullif(now_left, 0) END AS on_time_probability
FROM p
"""

LATE_DELIVERY_RETENTION_SQL = f"""
WITH {CLEAN_UNIQUE_CTE},
a AS (SELECT DISTINCT o.order_id, customer_unique_id AS person, {PARSE(BOUGHT, 'bought')} FROM shop_orders o JOIN shop_customers USING (customer_id)
      WHERE o.order_id IS NOT NULL AND customer_unique_id IS NOT NULL),
b AS (SELECT * FROM a WHERE bought IS NOT NULL),
f AS (SELECT person, order_id FROM b QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought, order_id) = 1),
j AS (SELECT person, order_id, {GOT} AS got, date_diff('microsecond', {DUE}, {GOT}) / 86400000000.0 AS late FROM f JOIN uniq USING (order_id)
      WHERE {DUE} IS NOT NULL AND {GOT} <= (SELECT max(bought) FROM b) - INTERVAL {RETURN_DAYS} DAY),
r AS (SELECT j.person, any_value(late) AS late, min(date_diff('microsecond', got, bought)) / 86400000000.0 AS days
      FROM j LEFT JOIN b ON b.person = j.person AND b.order_id <> j.order_id AND bought > got AND bought <= got + INTERVAL {RETURN_DAYS} DAY GROUP BY 1),
v AS (SELECT * FROM (VALUES ('On Time', -1e9, 0), ('0-1d', 0, 1), ('1-3d', 1, 3), ('3-7d', 3, 7), ('7-14d', 7, 14), ('14-30d', 14, 30), ('>30d', 30, 1e9)) v(band, low, high))
SELECT band AS first_delivery, count(person) AS customers, count(days) AS returned, 100.0 * count(days) / nullif(count(person), 0) AS return_rate,
  quantile_cont(days, 0.5) AS median_days_to_return
FROM v LEFT JOIN r ON late > low AND late <= high GROUP BY 1
"""

DELIVERY_PROMISE_BACKTEST_SQL = f"""
WITH {CLEAN_UNIQUE_CTE},
cut AS (SELECT max({BOUGHT}) - INTERVAL 3 MONTH AS start FROM uniq),
i AS (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1),
x AS (SELECT customer_state AS c, seller_state AS s, date_diff('microsecond', {BOUGHT}, {GOT}) / 86400000000.0 AS took,
        date_diff('microsecond', {BOUGHT}, {DUE}) / 86400000000.0 AS promised, {BOUGHT} >= start AS held, {GOT} < start AS known
      FROM uniq JOIN cut ON true LEFT JOIN shop_customers USING (customer_id) LEFT JOIN i USING (order_id) LEFT JOIN sellers USING (seller_id)
      WHERE {GOT} >= {BOUGHT} AND {DUE} IS NOT NULL),
h AS (SELECT c, s, count(*) AS orders, avg(promised) AS current_days, 100.0 * count(*) FILTER (took <= promised) / count(*) AS current_on_time_pct
      FROM x WHERE held GROUP BY 1, 2),
k AS (SELECT h.*, CASE WHEN (SELECT count(*) FROM x WHERE known AND x.c = h.c AND x.s = h.s) >= {MIN_RECORD} THEN 'route'
        WHEN (SELECT count(*) FROM x WHERE known AND x.c = h.c) >= {MIN_RECORD} THEN 'customer_state' ELSE 'all' END AS basis FROM h),
n AS (SELECT k.c, k.s, count(took) AS record_orders, CAST(ceil(quantile_disc(took, 0.9)) AS INTEGER) AS new_days
      FROM k LEFT JOIN x ON known AND (basis = 'all' OR x.c = k.c AND (basis = 'customer_state' OR x.s = k.s)) GROUP BY 1, 2)
SELECT k.c AS customer_state, k.s AS seller_state, basis, record_orders, new_days, orders, current_days, current_on_time_pct,
  CASE WHEN new_days IS NOT NULL THEN 100.0 * (SELECT count(*) FROM x WHERE held AND took <= new_days AND x.c IS NOT DISTINCT FROM k.c
    AND x.s IS NOT DISTINCT FROM k.s) / orders END AS new_on_time_pct
FROM k JOIN n ON n.c IS NOT DISTINCT FROM k.c AND n.s IS NOT DISTINCT FROM k.s
"""
