"""Feature-preparation jobs on the master orders and their eight candidate numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.operators import preparation as prep
from latetrack.operators.cleaning import clean_products
from latetrack.operators.orders import (
    CANDIDATE_FEATURES, candidate_frame, first_items, first_payments, master_orders,
)
from latetrack.functions.expressions import seeded_unit_hash
from latetrack.plans.sql import CANDIDATES_CTE, MASTER_CTE
from latetrack.sources.tables import Tables

SPLIT_SEED = 42


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master orders with the eight candidate features, materialised once per job."""
    t = Tables(spark, tables_dir)
    return candidate_frame(t.orders, t.items, t.products, t.payments).checkpoint(eager=True)


def encoded_categories(t: Tables) -> DataFrame:
    """One row per master order and indicator that is set, for the master table's categorical columns."""
    m = master_orders(t.orders).select("order_id", "customer_id", "order_status")
    fi = first_items(t.items).select("order_id", "product_id", "seller_id")
    prod = clean_products(t.products).select("product_id", "product_category_name")
    pay = first_payments(t.payments).select("order_id", "payment_type")
    cust = t.customers.select("customer_id", "customer_state", "customer_city")
    sell = t.sellers.select("seller_id", "seller_state", "seller_city")
    df = (m.join(cust, "customer_id", "left").join(fi, "order_id", "left").join(prod, "product_id", "left")
          .join(sell, "seller_id", "left").join(pay, "order_id", "left")).checkpoint(eager=True)
    return prep.one_hot_indicators(
        df, ["order_status", "product_category_name", "payment_type", "customer_state", "seller_state"],
        optional=["customer_city", "seller_city"])


def one_hot_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse 0/1 indicators of the master table's categorical columns, first sorted value dropped."""
    return encoded_categories(Tables(spark, tables_dir))


def target_skew_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness of the delay target and the log transform it calls for."""
    meta = prep.target_skew_transform(master_orders(Tables(spark, tables_dir).orders))
    return spark.createDataFrame(
        [(meta["skewness"], meta["applied"], meta["type"], meta["shift"], meta["new_skewness"])],
        "skewness double, applied boolean, type string, shift double, new_skewness double")


def low_variance_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate features whose sample std falls below 0.01."""
    return prep.low_variance(candidates(spark, tables_dir), CANDIDATE_FEATURES)


def feature_correlation_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates ranked by |Pearson correlation| with the delay (NULL as 0), kept at 0.003 or more."""
    return prep.correlation_screen(candidates(spark, tables_dir), CANDIDATE_FEATURES)


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and ratios of every pair of the ten candidates most correlated with the delay."""
    c = candidates(spark, tables_dir)
    top = prep.top_correlated(c, CANDIDATE_FEATURES, 10)
    return prep.long_features(c, prep.interaction_columns(top))


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squares and cubes of the five candidates most correlated with the delay."""
    c = candidates(spark, tables_dir)
    top = prep.top_correlated(c, CANDIDATE_FEATURES, 5)
    return prep.long_features(c, prep.polynomial_columns(top, degree=3))


def robust_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates centred on their median and divided by their interquartile range."""
    return prep.robust_scale(candidates(spark, tables_dir), CANDIDATE_FEATURES)


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts, spread and target correlation of each candidate feature."""
    return prep.feature_profile(candidates(spark, tables_dir), CANDIDATE_FEATURES)


def mutual_information_ranking(spark: SparkSession, tables_dir: str, top_n: int = 50) -> DataFrame:
    """Candidates ranked by binned mutual information with the delay; the top N are kept."""
    c = candidates(spark, tables_dir)
    mi = prep.mutual_information(c, CANDIDATE_FEATURES).collect()
    ranked = prep.rank_table([(r["feature"], r["mutual_information"]) for r in mi], "mutual_information", spark)
    return ranked.withColumn("kept", F.col("rank") <= top_n)


def split_column(key: str = "order_id", seed: int = SPLIT_SEED) -> F.Column:
    """'train', 'validation' or 'test' from a seeded hash of the key (60/20/20)."""
    u = seeded_unit_hash(key, seed)
    return F.when(u < 0.6, "train").when(u < 0.8, "validation").otherwise("test")


def train_valid_test_split(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    """Seeded 60/20/20 split of the master orders; empty below ``min_rows`` orders."""
    m = master_orders(Tables(spark, tables_dir).orders).select("order_id")
    if m.limit(min_rows).count() < min_rows:
        return m.limit(0).withColumn("split", F.lit(None).cast("string"))
    return m.withColumn("split", split_column())


TARGET_SKEW_TRANSFORM_SQL = f"""
WITH {MASTER_CTE},
s AS (SELECT skewness(Delayed_time) AS sk, min(Delayed_time) AS mn FROM master),
d AS (SELECT sk, abs(sk) > 1 AS applied, CASE WHEN abs(sk) > 1 THEN (CASE WHEN mn >= 0 THEN 'log1p'
        ELSE 'log1p_shift' END) END AS type,
      CASE WHEN abs(sk) > 1 AND mn < 0 THEN abs(mn) + 1.0 ELSE 0.0 END AS shift FROM s)
SELECT sk AS skewness, applied, type, shift,
  (SELECT skewness(CASE WHEN d.applied THEN ln(1 + Delayed_time + d.shift) ELSE Delayed_time END) FROM master)
    AS new_skewness
FROM d
"""

_FEATS = ["price", "freight_value", "payment_value", "payment_installments", "product_weight_g",
          "product_length_cm", "product_height_cm", "product_width_cm"]

LOW_VARIANCE_FILTER_SQL = f"""
WITH {CANDIDATES_CTE},
l AS (UNPIVOT cand ON {', '.join(_FEATS)} INTO NAME feature VALUE v)
SELECT f.feature, stddev_samp(l.v) AS std, coalesce(stddev_samp(l.v) < 0.01, false) AS dropped
FROM (SELECT unnest({_FEATS!r}) AS feature) f LEFT JOIN l USING (feature) GROUP BY 1
"""

FEATURE_CORRELATION_SCREEN_SQL = f"""
WITH {CANDIDATES_CTE},
z AS (SELECT Delayed_time, {', '.join(f'coalesce({f}, 0) AS {f}' for f in _FEATS)} FROM cand),
l AS (UNPIVOT z ON {', '.join(_FEATS)} INTO NAME feature VALUE v),
c AS (SELECT feature, CASE WHEN stddev_samp(v) * stddev_samp(Delayed_time) > 0
        THEN abs(covar_samp(v, Delayed_time) / (stddev_samp(v) * stddev_samp(Delayed_time))) END AS abs_corr
      FROM l GROUP BY 1)
SELECT feature, abs_corr, CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature) AS INTEGER) AS rank,
  coalesce(abs_corr >= 0.003, false) AS kept
FROM c
"""

ROBUST_SCALING_SQL = f"""
WITH {CANDIDATES_CTE},
q AS (SELECT {', '.join(f"quantile_cont({f}, 0.5) AS m_{f}, quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) AS i_{f}" for f in _FEATS)} FROM cand)
SELECT order_id, {', '.join(f"({f} - m_{f}) / CASE WHEN i_{f} = 0 THEN 1 ELSE i_{f} END AS {f}" for f in _FEATS)}
FROM cand, q
"""

FEATURE_PROFILE_SQL = f"""
WITH {CANDIDATES_CTE},
l AS (SELECT * FROM cand UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(_FEATS)}))),
s AS (SELECT feature, count(*) - count(v) AS null_count, 100.0 * (count(*) - count(v)) / count(*) AS null_pct,
        stddev_samp(v) AS std,
        CASE WHEN stddev_samp(CASE WHEN v IS NOT NULL THEN Delayed_time END) * stddev_samp(v) > 0 THEN
          abs(covar_samp(v, CASE WHEN v IS NOT NULL THEN Delayed_time END)
              / (stddev_samp(CASE WHEN v IS NOT NULL THEN Delayed_time END) * stddev_samp(v))) END AS abs_corr
      FROM l GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature) AS INTEGER) AS corr_rank FROM s)
SELECT feature, null_count, null_pct, std, coalesce(std < 0.01, false) AS low_std, abs_corr, corr_rank,
  coalesce(corr_rank <= 10 AND abs_corr IS NOT NULL, false) AS in_top10
FROM r
"""

ONE_HOT_ENCODING_SQL = f"""
WITH {CANDIDATES_CTE},
d AS (SELECT m.order_id, m.order_status, cp.product_category_name, pay.payment_type, c.customer_state,
        s.seller_state, c.customer_city, s.seller_city
      FROM master m LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN fi USING (order_id)
      LEFT JOIN cp ON cp.product_id = fi.product_id LEFT JOIN sellers s ON s.seller_id = fi.seller_id
      LEFT JOIN pay ON pay.order_id = m.order_id),
l AS (SELECT * FROM d UNPIVOT (v FOR source_column IN (order_status, product_category_name, payment_type,
        customer_state, seller_state, customer_city, seller_city))),
st AS (SELECT source_column, min(v) AS ref, count(DISTINCT v) AS n FROM l GROUP BY 1)
SELECT order_id, source_column, source_column || '_' || v AS indicator
FROM l JOIN st USING (source_column)
WHERE v <> ref AND (source_column NOT IN ('customer_city', 'seller_city') OR n <= 50)
"""

_PAIRWISE_RANK_CTE = f"""{CANDIDATES_CTE},
lv AS (SELECT * FROM cand UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(_FEATS)}))),
corr AS (SELECT feature, CASE WHEN stddev_samp(CASE WHEN v IS NOT NULL THEN Delayed_time END) * stddev_samp(v) > 0
           THEN abs(covar_samp(v, CASE WHEN v IS NOT NULL THEN Delayed_time END)
                / (stddev_samp(CASE WHEN v IS NOT NULL THEN Delayed_time END) * stddev_samp(v))) END AS c
         FROM lv GROUP BY 1),
ranked AS (SELECT feature, row_number() OVER (ORDER BY c DESC, feature) AS r FROM corr WHERE c IS NOT NULL)
"""

INTERACTION_FEATURES_SQL = f"""
WITH {_PAIRWISE_RANK_CTE},
top AS (SELECT * FROM ranked WHERE r <= 10),
pairs AS (SELECT a.feature AS fa, b.feature AS fb FROM top a JOIN top b ON a.r < b.r)
SELECT x.order_id, p.fa || '_x_' || p.fb AS feature, x.v * y.v AS value
FROM pairs p JOIN lv x ON x.feature = p.fa JOIN lv y ON y.feature = p.fb AND y.order_id = x.order_id
UNION ALL
SELECT x.order_id, p.fa || '_div_' || p.fb AS feature,
  CASE WHEN x.v IS NULL OR y.v IS NULL THEN NULL WHEN y.v = 0 THEN 0.0 ELSE x.v / y.v END AS value
FROM pairs p JOIN lv x ON x.feature = p.fa JOIN lv y ON y.feature = p.fb AND y.order_id = x.order_id
"""

POLYNOMIAL_FEATURES_SQL = f"""
WITH {_PAIRWISE_RANK_CTE}
SELECT lv.order_id, lv.feature || '_squared' AS feature, lv.v * lv.v AS value
FROM lv JOIN ranked USING (feature) WHERE r <= 5
UNION ALL
SELECT lv.order_id, lv.feature || '_cubed' AS feature, lv.v * lv.v * lv.v AS value
FROM lv JOIN ranked USING (feature) WHERE r <= 5
"""

TRAIN_VALID_TEST_SPLIT_SQL = f"""
WITH {MASTER_CTE},
h AS (SELECT order_id, ('0x' || substr(md5('42:' || order_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM master)
SELECT order_id, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM h WHERE (SELECT count(*) FROM master) >= 100
"""
