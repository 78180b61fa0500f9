"""Expected results of several jobs, stated as DuckDB SQL.

Each constant is a complete statement over the tables registered as views
under their own names (``invoice_lines``, ``customer_master``,
``landed_files``, ``file_manifest``).  They are independent, declarative
restatements used by the test suite to check the Spark jobs; they are never
executed by the jobs themselves.
"""

from __future__ import annotations

# Clean lines: NaN read as null, one row per distinct combination of the seven
# business columns (nulls equal), the earliest copy kept.
CLEAN_LINES_CTE = """
raw AS (
    SELECT line_id, source_file, source_row, loaded_at, customer_id, ym, brand, segment,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS net_revenue,
           CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount
    FROM invoice_lines
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id, ym, brand, segment, volume, net_revenue, discount
               ORDER BY loaded_at, source_file, source_row, line_id) AS rn,
           count(*) OVER (
               PARTITION BY customer_id, ym, brand, segment, volume, net_revenue, discount) AS copies
    FROM raw
),
clean AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
cust AS (SELECT DISTINCT customer_id, customer_name, territory, channel, city, registered_on FROM customer_master),
enriched AS (
    SELECT l.*, c.customer_id IS NOT NULL AS matched,
           c.customer_name, c.territory, c.channel, c.city, c.registered_on
    FROM clean l LEFT JOIN cust c ON l.customer_id = c.customer_id
),
valid AS (
    SELECT *, CASE WHEN ym BETWEEN 200001 AND 209912 AND ym % 100 BETWEEN 1 AND 12
                   THEN make_date(ym // 100, ym % 100, 1) END AS month
    FROM enriched
),
dated AS (
    SELECT *, CASE WHEN ym BETWEEN 200001 AND 209912 AND ym % 100 BETWEEN 1 AND 12
                   THEN make_date(ym // 100, ym % 100, 1) END AS month
    FROM clean
    WHERE customer_id IS NOT NULL AND ym BETWEEN 200001 AND 209912 AND ym % 100 BETWEEN 1 AND 12
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_LINES_CTE.strip() + "\n" + body.strip()


DEDUPE_SALES_LINES = _with(
    """
SELECT line_id, source_file, source_row, loaded_at, customer_id, ym, brand, segment,
       volume, net_revenue, discount, copies
FROM clean
"""
)

DEDUPE_CUSTOMERS = _with("SELECT * FROM cust")

DISTINCT_SHAPE = _with(
    """
SELECT 'invoice_lines' AS table_name, (SELECT count(*) FROM invoice_lines) AS rows,
       (SELECT count(*) FROM clean) AS distinct_rows, 7 AS columns
UNION ALL
SELECT 'customer_master', (SELECT count(*) FROM customer_master), (SELECT count(*) FROM cust), 6
"""
)

# Discount ratio and bands per clean line.
LINE_DISCOUNT_BANDS = _with(
    """
, r AS (
    SELECT line_id, volume, net_revenue,
           CASE WHEN abs(discount) + net_revenue = 0 THEN NULL
                ELSE abs(discount) / (abs(discount) + net_revenue) END AS ratio
    FROM clean
)
SELECT line_id, ratio,
       CASE WHEN ratio = 0 THEN NULL ELSE ratio END AS ratio_nonzero,
       CASE WHEN volume > 1 AND volume <= 1.5 THEN '(1-1.5]'
            WHEN volume > 1.5 AND volume <= 2.5 THEN '(1.5-2.5]'
            WHEN volume > 2.5 AND volume <= 9.5 THEN '(2.5-9.5]'
            ELSE '>9.5' END AS volume_band,
       CASE WHEN net_revenue = 0 THEN '0'
            WHEN net_revenue > 0 AND net_revenue <= 2600000 THEN '(0-2.6M]'
            WHEN net_revenue > 2600000 AND net_revenue <= 3500000 THEN '(2.6M-3.5M]'
            WHEN net_revenue > 3500000 AND net_revenue <= 34000000 THEN '(3.5M-34M]'
            ELSE '>34M' END AS revenue_band,
       CASE WHEN ratio = 0 THEN '0%'
            WHEN ratio > 0 AND ratio <= 0.2 THEN '(0%-20%]'
            WHEN ratio > 0.2 AND ratio <= 0.4 THEN '(20%-40%]'
            WHEN ratio > 0.4 AND ratio <= 0.6 THEN '(40%-60%]'
            WHEN ratio > 0.6 AND ratio <= 0.8 THEN '(60%-80%]'
            WHEN ratio > 0.8 AND ratio <= 1.0 THEN '(80%-100%]'
            ELSE 'No_Aplica' END AS discount_band
FROM r
"""
)

ENRICH_SALES = _with(
    """
SELECT line_id, customer_id, matched, customer_name, territory, channel, city, registered_on
FROM enriched
"""
)

CUSTOMER_KEY_CONFLICTS = _with(
    """
, c AS (
    SELECT customer_id, count(*) AS distinct_rows, count(DISTINCT territory) AS territories,
           count(DISTINCT channel) AS channels
    FROM cust GROUP BY customer_id HAVING count(*) >= 2
)
SELECT c.customer_id, c.distinct_rows, c.territories, c.channels,
       (SELECT count(*) FROM clean l WHERE l.customer_id = c.customer_id) AS lines
FROM c
"""
)

UNMATCHED_SALES_LINES = _with(
    """
, tagged AS (
    SELECT l.customer_id, l.net_revenue,
           CASE WHEN l.customer_id IS NULL THEN 'null_customer_id'
                WHEN l.customer_id NOT IN (SELECT customer_id FROM customer_master) THEN 'unknown_customer_id'
           END AS reason
    FROM clean l
),
reasons AS (SELECT 'null_customer_id' AS reason UNION ALL SELECT 'unknown_customer_id')
SELECT r.reason, count(t.reason) AS lines, count(DISTINCT t.customer_id) AS customers,
       coalesce(sum(t.net_revenue), 0) AS net_revenue_sum
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason
"""
)

CUSTOMER_MONTH_LINES = _with(
    """
SELECT customer_id, ym, count(brand) AS brand_lines
FROM enriched WHERE customer_id IS NOT NULL AND ym IS NOT NULL
GROUP BY customer_id, ym
"""
)

TERRITORY_CHANNEL_KPIS = _with(
    """
, k AS (
    SELECT *, CASE WHEN abs(discount) + net_revenue = 0 THEN NULL
                   ELSE abs(discount) / (abs(discount) + net_revenue) END AS ratio
    FROM enriched WHERE matched AND territory IS NOT NULL AND channel IS NOT NULL
)
SELECT territory, channel, count(DISTINCT customer_id) AS customers,
       min(ratio) AS ratio_min, max(ratio) AS ratio_max, avg(ratio) AS ratio_mean,
       min(net_revenue) AS revenue_min, max(net_revenue) AS revenue_max, avg(net_revenue) AS revenue_mean,
       coalesce(sum(net_revenue), 0) AS revenue_sum,
       min(volume) AS volume_min, max(volume) AS volume_max, avg(volume) AS volume_mean,
       coalesce(sum(volume), 0) AS volume_sum
FROM k GROUP BY territory, channel
"""
)

BRAND_UNIT_REVENUE = _with(
    """
SELECT brand, coalesce(sum(net_revenue), 0) AS revenue_sum, coalesce(sum(volume), 0) AS volume_sum,
       CASE WHEN coalesce(sum(volume), 0) = 0 THEN NULL
            ELSE coalesce(sum(net_revenue), 0) / sum(volume) END AS unit_revenue
FROM enriched WHERE brand IS NOT NULL GROUP BY brand
"""
)

BRAND_SHARE = _with(
    """
, g AS (
    SELECT brand, count(customer_id) AS line_count,
           100.0 * count(customer_id) / (SELECT count(*) FROM enriched) AS share_pct,
           CASE WHEN coalesce(sum(volume), 0) = 0 THEN NULL
                ELSE coalesce(sum(net_revenue), 0) / sum(volume) END AS unit_revenue
    FROM enriched WHERE brand IS NOT NULL GROUP BY brand
)
SELECT brand, share_pct, line_count, unit_revenue,
       CAST(row_number() OVER (ORDER BY share_pct, brand) AS INTEGER) AS position
FROM g
"""
)

SEGMENT_SHARE = _with(
    """
, g AS (
    SELECT segment, count(customer_id) AS line_count,
           100.0 * count(customer_id) / (SELECT count(*) FROM enriched) AS share_pct
    FROM enriched WHERE segment IS NOT NULL GROUP BY segment
)
SELECT segment, line_count, share_pct,
       CAST(row_number() OVER (ORDER BY share_pct, segment) AS INTEGER) AS position
FROM g
"""
)

REVENUE_VOLUME_POINTS = _with(
    """
, r AS (
    SELECT line_id, volume, net_revenue,
           CASE WHEN abs(discount) + net_revenue = 0 THEN NULL
                ELSE abs(discount) / (abs(discount) + net_revenue) END AS ratio
    FROM enriched
)
SELECT line_id, volume, net_revenue,
       CASE WHEN ratio = 0 THEN '0%'
            WHEN ratio > 0 AND ratio <= 0.2 THEN '(0%-20%]'
            WHEN ratio > 0.2 AND ratio <= 0.4 THEN '(20%-40%]'
            WHEN ratio > 0.4 AND ratio <= 0.6 THEN '(40%-60%]'
            WHEN ratio > 0.6 AND ratio <= 0.8 THEN '(60%-80%]'
            WHEN ratio > 0.8 AND ratio <= 1.0 THEN '(80%-100%]'
            ELSE 'No_Aplica' END AS discount_band
FROM r
"""
)

# Grid cells of the scatter above; cells -1 and 100 take all values beyond.
REVENUE_VOLUME_GRID = f"""
SELECT discount_band, CAST(greatest(least(floor(volume), 100), -1) AS INTEGER) AS volume_bin,
       CAST(greatest(least(floor(net_revenue / 100000), 100), -1) AS INTEGER) AS revenue_bin,
       count(*) AS points
FROM ({REVENUE_VOLUME_POINTS}) AS points
WHERE volume IS NOT NULL AND net_revenue IS NOT NULL
GROUP BY ALL
"""

SALES_CUBE = _with(
    """
, c AS (
    SELECT month, segment, territory, count(*) AS lines, count(DISTINCT customer_id) AS customers,
           coalesce(sum(volume), 0) AS volume_sum, coalesce(sum(net_revenue), 0) AS revenue_sum,
           coalesce(sum(abs(discount)), 0) AS discount_sum
    FROM valid
    WHERE matched AND month IS NOT NULL AND segment IS NOT NULL AND territory IS NOT NULL
    GROUP BY CUBE (month, segment, territory)
)
SELECT *, CASE WHEN volume_sum <> 0 THEN revenue_sum / volume_sum END AS unit_revenue,
       CASE WHEN discount_sum + revenue_sum <> 0 THEN discount_sum / (discount_sum + revenue_sum) END AS discount_ratio
FROM c WHERE lines > 0
"""
)

# Same-month history by line: each target line sees the running sums of the
# earlier target lines of its customer.
PRIOR_VOLUME = _with(
    """
, t AS (SELECT * FROM dated WHERE brand = 'Alta Pils')
SELECT line_id, customer_id, month,
       CASE WHEN volume IS NULL THEN 0.0 ELSE coalesce(sum(volume) OVER (
           PARTITION BY customer_id ORDER BY month, loaded_at, source_file, source_row, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS prior_volume
FROM t
"""
)

PRIOR_DISCOUNT = _with(
    """
, t AS (SELECT *, coalesce(abs(discount), 0.0) AS a,
               count(*) OVER (PARTITION BY customer_id, month) AS k
        FROM dated WHERE brand = 'Alta Pils')
SELECT line_id, customer_id, month,
       CASE WHEN discount IS NULL THEN 0.0 ELSE sum(k * a) OVER (
           PARTITION BY customer_id ORDER BY month, loaded_at, source_file, source_row, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - a END AS prior_discount
FROM t
"""
)

HISTORY_JOIN_FANOUT = _with(
    """
, g AS (SELECT customer_id, month, count(*) AS n, count(*) FILTER (WHERE brand = 'Alta Pils') AS k
        FROM dated GROUP BY customer_id, month)
SELECT customer_id, month, n, k,
       CASE WHEN k = 0 THEN n ELSE n * k END AS first_join_rows,
       CASE WHEN k = 0 THEN n ELSE TRY_CAST(n::HUGEINT * k * k * k AS BIGINT) END AS second_join_rows
FROM g
"""
)

_MODEL_ROWS = """
, dims AS (SELECT DISTINCT customer_id, territory, channel FROM cust
           WHERE territory IS NOT NULL AND channel IS NOT NULL),
months AS (
    SELECT customer_id, month, max(CASE WHEN brand = 'Alta Pils' THEN 1 ELSE 0 END) AS label,
           coalesce(sum(CASE WHEN brand = 'Alta Pils' THEN volume END), 0.0) AS mv,
           coalesce(sum(CASE WHEN brand = 'Alta Pils' THEN abs(discount) END), 0.0) AS md
    FROM dated GROUP BY customer_id, month
),
t AS (SELECT *, coalesce(abs(discount), 0.0) AS a,
             count(*) OVER (PARTITION BY customer_id, month) AS k
      FROM dated WHERE brand = 'Alta Pils'),
line_hist AS (
    SELECT customer_id, month,
           CASE WHEN volume IS NULL THEN 0.0 ELSE coalesce(sum(volume) OVER w_ex, 0.0) END AS pv,
           CASE WHEN discount IS NULL THEN 0.0 ELSE sum(k * a) OVER w_in - a END AS pd
    FROM t
    WINDOW w_ex AS (PARTITION BY customer_id ORDER BY month, loaded_at, source_file, source_row, line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_in AS (PARTITION BY customer_id ORDER BY month, loaded_at, source_file, source_row, line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
same_month AS (
    SELECT m.customer_id, m.month, m.label,
           coalesce(h.pv, 0.0) AS prior_volume, coalesce(h.pd, 0.0) AS prior_discount
    FROM months m LEFT JOIN (SELECT customer_id, month, max(pv) AS pv, max(pd) AS pd
                             FROM line_hist GROUP BY customer_id, month) h
      ON m.customer_id = h.customer_id AND m.month = h.month
),
pit AS (
    SELECT customer_id, month, label,
           coalesce(sum(mv) OVER w, 0.0) AS prior_volume, coalesce(sum(md) OVER w, 0.0) AS prior_discount
    FROM months
    WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
model_same AS (
    SELECT s.customer_id, s.month, d.territory, d.channel, s.prior_discount, s.prior_volume,
           CAST(s.label AS INTEGER) AS label
    FROM same_month s JOIN dims d ON s.customer_id = d.customer_id
),
model_pit AS (
    SELECT s.customer_id, s.month, d.territory, d.channel, s.prior_discount, s.prior_volume,
           CAST(s.label AS INTEGER) AS label
    FROM pit s JOIN dims d ON s.customer_id = d.customer_id
),
base AS (
    SELECT e.territory, e.channel, e.discount, e.brand, e.month,
           e.customer_id, e.volume, CASE WHEN e.brand = 'Alta Pils' THEN 1 ELSE 0 END AS label,
           p.prior_volume, p.prior_discount, strftime(e.month, '%Y-%m') AS month_label,
           e.loaded_at, e.source_file, e.source_row, e.line_id
    FROM valid e JOIN pit p ON e.customer_id = p.customer_id AND e.month = p.month
    WHERE e.customer_id IS NOT NULL AND e.month IS NOT NULL
),
scored AS (
    SELECT *, prior_volume / (prior_volume + 50.0) AS score FROM model_pit
)
"""


def _model(body: str) -> str:
    return _with(_MODEL_ROWS + body)


MODEL_TABLE = _model("SELECT * FROM model_same")

MODEL_TABLE_POINT_IN_TIME = _model("SELECT * FROM model_pit")

HISTORY_LEAK_CHECK = _model(
    """
SELECT 'same_month' AS history, label, count(*) AS rows,
       count(*) FILTER (WHERE prior_volume > 0) AS nonzero_volume,
       count(*) FILTER (WHERE prior_discount > 0) AS nonzero_discount
FROM model_same GROUP BY label
UNION ALL
SELECT 'point_in_time', label, count(*), count(*) FILTER (WHERE prior_volume > 0),
       count(*) FILTER (WHERE prior_discount > 0)
FROM model_pit GROUP BY label
"""
)

BASE_TABLE = _model(
    """
SELECT territory, channel, discount, brand, month, customer_id, volume, label,
       prior_volume, prior_discount, month_label
FROM base
"""
)

DIMENSION_VALUES = _model(
    """
, ordered AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, source_file, source_row, line_id,
                                          territory NULLS LAST, channel NULLS LAST) AS pos
    FROM base
),
longv AS (
    SELECT 'territory' AS dimension, territory AS value, pos FROM ordered
    UNION ALL SELECT 'channel', channel, pos FROM ordered
    UNION ALL SELECT 'brand', brand, pos FROM ordered
),
firsts AS (SELECT dimension, value, min(pos) AS p FROM longv WHERE value IS NOT NULL GROUP BY dimension, value)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY p) AS INTEGER) AS position,
       row_number() OVER (PARTITION BY dimension ORDER BY p) = 1 AS is_default
FROM firsts
"""
)

SLICE_HISTORY_POINTS = _model(
    """
SELECT customer_id, month, prior_volume, prior_discount, label
FROM base WHERE territory = 'Capital' AND channel = 'Supermercado' AND brand = 'Alta Pils'
"""
)

SLICE_IS_EMPTY = _model(
    """
SELECT count(*) AS rows, count(*) = 0 AS is_empty
FROM base WHERE territory = 'Capital' AND channel = 'Supermercado' AND brand = 'Alta Pils'
"""
)

MONTHLY_PREDICTED_RATE = _model(
    """
SELECT month, count(*) AS rows,
       avg(CASE WHEN prior_volume / (prior_volume + 50.0) >= 0.5 THEN 1.0 ELSE 0.0 END) AS predicted_rate
FROM base GROUP BY month
"""
)

_COUNTS = """
, counts AS (
    SELECT count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= 0.5, false)) AS tn,
           count(*) FILTER (WHERE label = 0 AND coalesce(score >= 0.5, false)) AS fp,
           count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= 0.5, false)) AS fn,
           count(*) FILTER (WHERE label = 1 AND coalesce(score >= 0.5, false)) AS tp
    FROM scored
)
"""

CONFUSION_MATRIX = _model(_COUNTS + "SELECT tn, fp, fn, tp FROM counts")

BINARY_METRICS = _model(
    _COUNTS
    + """
SELECT (tp + tn) * 1.0 / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision
FROM counts
"""
)

HARD_LABEL_AUC = _model(
    _COUNTS
    + """
SELECT CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
            ELSE (tp * 1.0 / (tp + fn) + tn * 1.0 / (tn + fp)) / 2 END AS auc
FROM counts
"""
)

APPLY_THRESHOLD = _model(
    """
SELECT customer_id, month, territory, channel, score,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM scored
"""
)

THRESHOLD_SWEEP = _model(
    """
, grid AS (SELECT i * CAST(0.1 AS DOUBLE) AS threshold FROM range(0, 11) r(i)),
c AS (
    SELECT g.threshold,
           count(*) FILTER (WHERE s.label = 0 AND NOT coalesce(s.score >= g.threshold, false)) AS tn,
           count(*) FILTER (WHERE s.label = 0 AND coalesce(s.score >= g.threshold, false)) AS fp,
           count(*) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score >= g.threshold, false)) AS fn,
           count(*) FILTER (WHERE s.label = 1 AND coalesce(s.score >= g.threshold, false)) AS tp
    FROM grid g, scored s GROUP BY g.threshold
)
SELECT threshold, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""
)

ROC_CURVE = _model(
    """
, pn AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM scored),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT score, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             row_number() OVER (ORDER BY score DESC) AS position
      FROM g WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT 0 AS position, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN (SELECT n FROM pn) = 0 THEN NULL ELSE 0.0 END AS fpr,
       CASE WHEN (SELECT p FROM pn) = 0 THEN NULL ELSE 0.0 END AS tpr
UNION ALL
SELECT CAST(position AS INTEGER), score,
       CASE WHEN (SELECT n FROM pn) = 0 THEN NULL ELSE cn * 1.0 / (SELECT n FROM pn) END,
       CASE WHEN (SELECT p FROM pn) = 0 THEN NULL ELSE cp * 1.0 / (SELECT p FROM pn) END
FROM c
"""
)

ROC_AUC = _model(
    """
, pos AS (SELECT score FROM scored WHERE label = 1),
neg AS (SELECT score FROM scored WHERE label = 0),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM scored GROUP BY score),
r AS (SELECT score, p, n, coalesce(sum(p) OVER (ORDER BY score DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM g)
SELECT CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE sum(n * (above + p / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM r
"""
)


def _report_rows(counts: str, extra: str = "") -> str:
    """Classification report rows from a relation ``counts`` with tn, fp, fn, tp."""
    return f"""
, m AS (
    SELECT *{extra},
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn * 1.0 / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn * 1.0 / (tn + fp) END AS r0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS r1,
           tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS s
    FROM {counts}
),
f AS (
    SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
              CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
    FROM m
),
report AS (
    SELECT *, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1v, s0 AS support FROM f
    UNION ALL SELECT *, '1', p1, r1, f1, s1 FROM f
    UNION ALL SELECT *, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s FROM f
    UNION ALL SELECT *, 'weighted avg', (p0 * s0 + p1 * s1) / s, (r0 * s0 + r1 * s1) / s,
                     (f0 * s0 + f1 * s1) / s, s FROM f
    UNION ALL SELECT *, 'accuracy', NULL, NULL, (tn + tp) * 1.0 / s, s FROM f
)
"""


CLASSIFICATION_REPORT = _model(
    _COUNTS + _report_rows("counts") + "SELECT row, precision, recall, f1v AS f1, support FROM report"
)

THRESHOLD_REPORTS = _model(
    """
, grid AS (SELECT 0.7 AS threshold UNION ALL SELECT 0.8 UNION ALL SELECT 0.9),
tc AS (
    SELECT CAST(g.threshold AS DOUBLE) AS threshold,
           count(*) FILTER (WHERE s.label = 0 AND NOT coalesce(s.score >= g.threshold, false)) AS tn,
           count(*) FILTER (WHERE s.label = 0 AND coalesce(s.score >= g.threshold, false)) AS fp,
           count(*) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score >= g.threshold, false)) AS fn,
           count(*) FILTER (WHERE s.label = 1 AND coalesce(s.score >= g.threshold, false)) AS tp
    FROM grid g, scored s GROUP BY g.threshold
)
"""
    + _report_rows("tc")
    + "SELECT threshold, row, precision, recall, f1v AS f1, support, tn, fp, fn, tp FROM report"
)

TRAIN_TEST_SPLIT = _model(
    """
SELECT customer_id, month, territory, channel,
       CAST(('0x' || substr(md5('0|' || CAST(customer_id AS VARCHAR) || '|' || strftime(month, '%Y-%m-%d')), 1, 8))
            AS UBIGINT) % 100 < 20 AS is_test
FROM model_same
"""
)

MIN_MAX_SCALE = _model(
    """
, b AS (SELECT min(prior_discount) AS dlo, max(prior_discount) AS dhi,
               min(prior_volume) AS vlo, max(prior_volume) AS vhi FROM model_same)
SELECT customer_id, month, territory, channel,
       CASE WHEN dhi = dlo THEN 0.0 ELSE (prior_discount - dlo) / (dhi - dlo) END AS scaled_prior_discount,
       CASE WHEN vhi = vlo THEN 0.0 ELSE (prior_volume - vlo) / (vhi - vlo) END AS scaled_prior_volume
FROM model_same, b
"""
)


VALIDATE_SALES_LINES = """
WITH l AS (SELECT DISTINCT line_id, ym, customer_id FROM invoice_lines),
v AS (
    SELECT line_id, customer_id,
           CASE WHEN ym BETWEEN 200001 AND 209912 AND ym % 100 BETWEEN 1 AND 12
                THEN make_date(ym // 100, ym % 100, 1) END AS month
    FROM l
)
SELECT line_id, month, month IS NOT NULL AND customer_id IS NOT NULL AS valid,
       CASE WHEN month IS NULL THEN 'month_invalid' WHEN customer_id IS NULL THEN 'customer_null' END AS reason
FROM v
"""

ONE_HOT_ENCODE = _model(
    """
, lv AS (SELECT list_sort(list_distinct(list(territory))) AS tl, list_sort(list_distinct(list(channel))) AS cl
         FROM model_same)
SELECT customer_id, month, territory, channel,
       list_transform(tl, lambda x: CASE WHEN x = territory THEN 1 ELSE 0 END) AS territory_onehot,
       list_transform(cl, lambda x: CASE WHEN x = channel THEN 1 ELSE 0 END) AS channel_onehot
FROM model_same, lv
"""
)

ASSEMBLE_FEATURES = _model(
    """
, lv AS (SELECT list_sort(list_distinct(list(territory))) AS tl, list_sort(list_distinct(list(channel))) AS cl,
                min(prior_discount) AS dlo, max(prior_discount) AS dhi,
                min(prior_volume) AS vlo, max(prior_volume) AS vhi
         FROM model_same)
SELECT customer_id, month, territory, channel,
       list_concat(
           [CASE WHEN dhi = dlo THEN 0.0 ELSE (prior_discount - dlo) / (dhi - dlo) END,
            CASE WHEN vhi = vlo THEN 0.0 ELSE (prior_volume - vlo) / (vhi - vlo) END],
           list_transform(tl, lambda x: CASE WHEN x = territory THEN 1.0 ELSE 0.0 END),
           list_transform(cl, lambda x: CASE WHEN x = channel THEN 1.0 ELSE 0.0 END)) AS features
FROM model_same, lv
"""
)

# Column lists of the raw tables with their Spark type names, in table order.
_INVOICE_COLUMNS = (
    ("line_id", "bigint"),
    ("source_file", "string"),
    ("source_row", "int"),
    ("loaded_at", "timestamp"),
    ("customer_id", "bigint"),
    ("ym", "int"),
    ("brand", "string"),
    ("segment", "string"),
    ("volume", "double"),
    ("net_revenue", "double"),
    ("discount", "double"),
)
_CUSTOMER_COLUMNS = (
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("territory", "string"),
    ("channel", "string"),
    ("city", "string"),
    ("registered_on", "date"),
)


def _column_info(table: str, columns) -> list[str]:
    parts = []
    for i, (name, kind) in enumerate(columns):
        present = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if kind == "double" else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, {i + 1} AS position, '{kind}' AS data_type, "
            f"count(*) FILTER (WHERE {present}) AS non_null, count(*) AS rows FROM {table}"
        )
    return parts


COLUMN_INFO = "\nUNION ALL\n".join(_column_info("invoice_lines", _INVOICE_COLUMNS) + _column_info("customer_master", _CUSTOMER_COLUMNS))


def _describe(table: str, column: str) -> str:
    x = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS count, avg(x) AS mean, "
        f"stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
        f"quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT {x} AS x FROM {table})"
    )


DESCRIBE_NUMERIC = "\nUNION ALL\n".join(
    [_describe("invoice_lines", c) for c in ("customer_id", "ym", "volume", "net_revenue", "discount")]
    + [_describe("customer_master", "customer_id")]
)


def _describe_text(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, count({column}) AS count, count(DISTINCT {column}) AS unique,
       (SELECT {column} FROM model_same WHERE {column} IS NOT NULL GROUP BY {column}
        ORDER BY count(*) DESC, {column} LIMIT 1) AS top,
       (SELECT count(*) FROM model_same WHERE {column} IS NOT NULL GROUP BY {column}
        ORDER BY count(*) DESC, {column} LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75,
       CAST(NULL AS DOUBLE) AS max
FROM model_same"""


def _describe_model_numeric(column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{column}', count({x}), NULL, NULL, NULL, avg({x}), stddev_samp({x}), min({x}),
       quantile_cont({x}, 0.25), quantile_cont({x}, 0.5), quantile_cont({x}, 0.75), max({x})
FROM model_same"""


DESCRIBE_ALL = _model(
    "\nUNION ALL\n".join(
        [_describe_text("territory"), _describe_text("channel")]
        + [_describe_model_numeric(c) for c in ("prior_discount", "prior_volume", "label")]
    )
)

_PROFILE_NUMERIC = ("customer_id", "ym", "volume", "net_revenue", "discount", "ratio", "ratio_nonzero")
_PROFILE_TEXT = ("brand", "segment", "volume_band", "revenue_band", "discount_band", "territory", "channel")

_PROFILED = """
, pr AS (
    SELECT *, CASE WHEN abs(discount) + net_revenue = 0 THEN NULL
                   ELSE abs(discount) / (abs(discount) + net_revenue) END AS ratio
    FROM enriched
),
p AS (
    SELECT customer_id, ym, volume, net_revenue, discount, ratio,
           CASE WHEN ratio = 0 THEN NULL ELSE ratio END AS ratio_nonzero,
           brand, segment,
           CASE WHEN volume > 1 AND volume <= 1.5 THEN '(1-1.5]'
                WHEN volume > 1.5 AND volume <= 2.5 THEN '(1.5-2.5]'
                WHEN volume > 2.5 AND volume <= 9.5 THEN '(2.5-9.5]'
                ELSE '>9.5' END AS volume_band,
           CASE WHEN net_revenue = 0 THEN '0'
                WHEN net_revenue > 0 AND net_revenue <= 2600000 THEN '(0-2.6M]'
                WHEN net_revenue > 2600000 AND net_revenue <= 3500000 THEN '(2.6M-3.5M]'
                WHEN net_revenue > 3500000 AND net_revenue <= 34000000 THEN '(3.5M-34M]'
                ELSE '>34M' END AS revenue_band,
           CASE WHEN ratio = 0 THEN '0%'
                WHEN ratio > 0 AND ratio <= 0.2 THEN '(0%-20%]'
                WHEN ratio > 0.2 AND ratio <= 0.4 THEN '(20%-40%]'
                WHEN ratio > 0.4 AND ratio <= 0.6 THEN '(40%-60%]'
                WHEN ratio > 0.6 AND ratio <= 0.8 THEN '(60%-80%]'
                WHEN ratio > 0.8 AND ratio <= 1.0 THEN '(80%-100%]'
                ELSE 'No_Aplica' END AS discount_band,
           territory, channel
    FROM pr
)
"""


def _profile_numeric(column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{column}' AS column_name, count(*) AS rows, count(*) - count({x}) AS missing,
       count(DISTINCT {x}) AS "distinct", count(*) FILTER (WHERE {x} = 0) AS zeros,
       count(*) FILTER (WHERE {x} < 0) AS negatives, sum({x}) AS sum, min({x}) AS min, max({x}) AS max,
       max({x}) - min({x}) AS range, quantile_cont({x}, 0.05) AS p05, quantile_cont({x}, 0.25) AS p25,
       quantile_cont({x}, 0.75) AS p75, quantile_cont({x}, 0.95) AS p95,
       quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25) AS iqr, var_samp({x}) AS variance,
       CASE WHEN var_samp({x}) > 0 THEN skewness({x}) END AS skewness,
       CASE WHEN var_samp({x}) > 0 THEN kurtosis({x}) END AS kurtosis
FROM p"""


def _profile_text(column: str) -> str:
    return f"""SELECT '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM p"""


_PROFILE_BODY = (
    _PROFILED
    + ", prof AS (\n"
    + "\nUNION ALL\n".join([_profile_numeric(c) for c in _PROFILE_NUMERIC] + [_profile_text(c) for c in _PROFILE_TEXT])
    + "\n),\nprofile AS (SELECT prof.column_name, prof.rows, prof.rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS duplicate_rows,\n"
    + '    missing, "distinct", zeros, negatives, sum, min, max, range, p05, p25, p75, p95, iqr, variance, skewness, kurtosis FROM prof)\n'
)

COLUMN_PROFILE = _with(_PROFILE_BODY + "SELECT * FROM profile")

QUALITY_ALERTS = _with(
    _PROFILE_BODY
    + """
, alerts AS (
    SELECT column_name, 'constant' AS alert, CAST("distinct" AS DOUBLE) AS value FROM profile WHERE "distinct" = 1
    UNION ALL SELECT column_name, 'unique', "distinct" FROM profile
        WHERE "distinct" = rows - missing AND rows - missing > 1
    UNION ALL SELECT column_name, 'high_cardinality', "distinct" FROM profile
        WHERE column_name IN ('brand', 'segment', 'volume_band', 'revenue_band', 'discount_band', 'territory', 'channel')
          AND "distinct" > 50
    UNION ALL SELECT column_name, 'missing', missing * 1.0 / rows FROM profile WHERE missing > 0
    UNION ALL SELECT column_name, 'zeros', zeros * 1.0 / rows FROM profile WHERE zeros * 1.0 / rows > 0.1
    UNION ALL SELECT column_name, 'skewed', skewness FROM profile WHERE abs(skewness) > 20
)
SELECT * FROM alerts
"""
)


def _frequent(column: str, numeric: bool) -> str:
    value = f"CAST({column} AS DOUBLE)" if numeric else column
    num, txt = ("v", "CAST(NULL AS VARCHAR)") if numeric else ("CAST(NULL AS DOUBLE)", "v")
    parts = [
        f"""SELECT '{column}' AS column_name, 'frequent' AS kind,
       CAST(row_number() OVER (ORDER BY c DESC, v) AS INTEGER) AS rank, {num} AS value_num, {txt} AS value_text, c AS count
FROM (SELECT {value} AS v, count(*) AS c FROM p WHERE {column} IS NOT NULL GROUP BY 1) QUALIFY rank <= 10"""
    ]
    if numeric:
        for kind, order in (("smallest", "v"), ("largest", "v DESC")):
            parts.append(
                f"""SELECT '{column}', '{kind}', CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, v,
       CAST(NULL AS VARCHAR), c
FROM (SELECT {value} AS v, count(*) AS c FROM p WHERE {column} IS NOT NULL GROUP BY 1) QUALIFY rank <= 5"""
            )
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in parts)


VALUE_FREQUENCIES = _with(
    _PROFILED
    + "\n"
    + "\nUNION ALL\n".join([_frequent(c, True) for c in _PROFILE_NUMERIC] + [_frequent(c, False) for c in _PROFILE_TEXT])
)


def _histogram(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
       (SELECT count(*) FROM p WHERE {column} IS NOT NULL AND
           CASE WHEN w = 0 THEN 1 ELSE least(floor((CAST({column} AS DOUBLE) - lo) / w) + 1, 10) END = b.bin) AS count
FROM (SELECT min(CAST({column} AS DOUBLE)) AS lo, (max(CAST({column} AS DOUBLE)) - min(CAST({column} AS DOUBLE))) / 10.0 AS w
      FROM p WHERE {column} IS NOT NULL) s,
     (SELECT range AS bin FROM range(1, 11)) b
WHERE lo IS NOT NULL"""


HISTOGRAMS = _with(_PROFILED + "\n" + "\nUNION ALL\n".join(_histogram(c) for c in _PROFILE_NUMERIC))

AUDIT_LANDED_FILES = """
WITH l AS (SELECT path, length AS actual_size, lower(md5(content)) AS actual_md5 FROM landed_files),
m AS (SELECT path, size, lower(md5) AS md5 FROM file_manifest),
paths AS (SELECT path FROM l UNION SELECT path FROM m)
SELECT p.path, l.actual_size, l.actual_md5,
       (SELECT count(*) FROM m WHERE m.path = p.path) AS pins,
       CASE WHEN l.path IS NULL THEN 'missing'
            WHEN (SELECT count(*) FROM m WHERE m.path = p.path) = 0 THEN 'unpinned'
            WHEN EXISTS (SELECT 1 FROM m WHERE m.path = p.path AND m.size = l.actual_size AND m.md5 = l.actual_md5)
                 THEN 'ok'
            ELSE 'mismatch' END AS status
FROM paths p LEFT JOIN l ON l.path = p.path
"""


BRAND_MONTH_TREND = _with(
    """
, v AS (SELECT * FROM valid WHERE brand IS NOT NULL AND month IS NOT NULL)
SELECT brand, month, count(*) AS lines, coalesce(sum(volume), 0.0) AS volume_sum,
       coalesce(sum(net_revenue), 0.0) AS revenue_sum, count(DISTINCT customer_id) AS customers
FROM v GROUP BY brand, month
"""
)

LATE_LOADED_LINES = _with(
    """
, d AS (
    SELECT date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) AS load_month, source_file,
           CASE WHEN ym BETWEEN 200001 AND 209912 AND ym % 100 BETWEEN 1 AND 12 THEN
               (year(CAST(timezone('UTC', loaded_at) AS DATE)) - ym // 100) * 12
               + month(CAST(timezone('UTC', loaded_at) AS DATE)) - ym % 100 END AS lag_months
    FROM clean
)
SELECT CAST(load_month AS DATE) AS load_month, count(*) AS lines,
       count(*) FILTER (WHERE lag_months >= 2) AS late_lines,
       count(*) FILTER (WHERE lag_months >= 2) * 1.0 / count(*) AS late_share,
       CAST(max(lag_months) AS INTEGER) AS max_lag_months,
       count(DISTINCT CASE WHEN lag_months >= 2 THEN source_file END) AS late_files
FROM d WHERE lag_months IS NOT NULL GROUP BY load_month
"""
)

RESENT_LINES_BY_FILE = _with(
    """
, per_line AS (
    SELECT line_id, source_file, customer_id, ym, brand, segment, volume, net_revenue, discount, count(*) AS n
    FROM raw GROUP BY ALL
)
SELECT p.source_file, count(*) AS lines, CAST(sum(p.n - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE c.source_file <> p.source_file) AS resent_lines
FROM per_line p JOIN clean c
  ON p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.ym IS NOT DISTINCT FROM c.ym
 AND p.brand IS NOT DISTINCT FROM c.brand AND p.segment IS NOT DISTINCT FROM c.segment
 AND p.volume IS NOT DISTINCT FROM c.volume AND p.net_revenue IS NOT DISTINCT FROM c.net_revenue
 AND p.discount IS NOT DISTINCT FROM c.discount
GROUP BY p.source_file
"""
)


STANDARD_SPELLINGS = """
WITH clean AS (
    SELECT DISTINCT customer_id, ym, brand, segment,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS net_revenue,
           CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount
    FROM invoice_lines
),
customers AS (SELECT DISTINCT * FROM customer_master),
texts AS (
    SELECT 'brand' AS column_name, brand AS value FROM clean
    UNION ALL SELECT 'segment', segment FROM clean
    UNION ALL SELECT 'territory', territory FROM customers
    UNION ALL SELECT 'channel', channel FROM customers
),
counted AS (
    SELECT column_name, value, lower(trim(value, ' ')) AS name, count(*) AS n
    FROM texts WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value,
       first_value(value) OVER (PARTITION BY column_name, name ORDER BY n DESC, value) AS standard,
       n AS "rows"
FROM counted
"""

# Cosine similarity of brands by customers, summed over the brands bought.
BRAND_RECOMMENDATIONS = f"""
WITH spellings AS ({STANDARD_SPELLINGS}),
bought AS (
    SELECT DISTINCT customer_id, standard AS brand
    FROM invoice_lines JOIN spellings ON column_name = 'brand' AND value = brand
    WHERE customer_id IS NOT NULL
),
sizes AS (SELECT brand, count(*) AS n FROM bought GROUP BY brand),
common AS (
    SELECT a.brand, b.brand AS other, count(*) AS n
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.brand <> b.brand GROUP BY ALL
),
scores AS (
    SELECT customer_id, other AS brand, round(sum(c.n / sqrt(s.n::DOUBLE * o.n)), 9) AS score
    FROM bought JOIN common c USING (brand) JOIN sizes s USING (brand) JOIN sizes o ON o.brand = c.other
    WHERE NOT EXISTS (FROM bought h WHERE h.customer_id = bought.customer_id AND h.brand = c.other)
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, brand))::INT AS "rank", brand, score
FROM scores WHERE score > 0 QUALIFY "rank" <= 3
"""

# Lines priced over five times, or under a fifth of, their brand's median price.
SUSPECT_PRICES = _with(
    f"""
, spellings AS ({STANDARD_SPELLINGS}),
priced AS (
    SELECT line_id, source_file, source_row, customer_id, standard AS brand, (net_revenue + abs(discount)) / volume AS unit_price
    FROM clean JOIN spellings ON column_name = 'brand' AND value = brand
    WHERE volume > 0 AND net_revenue >= 0 AND discount IS NOT NULL
),
usual AS (SELECT brand, median(unit_price) AS usual_price FROM priced GROUP BY brand)
SELECT priced.*, usual_price FROM priced JOIN usual USING (brand)
WHERE unit_price > 5 * usual_price OR unit_price < usual_price / 5
"""
)

# Slope of ln(volume) on the discount ratio within customer and brand.
DISCOUNT_RESPONSE = _with(
    f"""
, spellings AS ({STANDARD_SPELLINGS}),
used AS (
    SELECT s.standard AS segment, b.standard AS brand, customer_id, ln(volume) AS v,
           abs(discount) / nullif(abs(discount) + net_revenue, 0) AS r
    FROM clean JOIN spellings b ON b.column_name = 'brand' AND b.value = clean.brand
    JOIN spellings s ON s.column_name = 'segment' AND s.value = clean.segment
    WHERE customer_id IS NOT NULL AND volume > 0 AND r BETWEEN 0 AND 1
),
away AS (
    SELECT segment, brand, customer_id, v - avg(v) OVER g AS dv,
           CASE WHEN min(r) OVER g < max(r) OVER g THEN r - avg(r) OVER g ELSE 0 END AS dr
    FROM used WINDOW g AS (PARTITION BY segment, brand, customer_id)
),
slopes AS (
    SELECT segment, count(*) AS n, count(DISTINCT (brand, customer_id)) AS g,
           sum(dr * dv) / nullif(sum(dr * dr), 0) AS slope, sum(dr * dr) AS rr
    FROM away GROUP BY segment
)
SELECT segment, n AS lines, g AS "groups", slope AS response,
       CASE WHEN n - g >= 2 THEN sqrt(sum((dv - slope * dr) ** 2) / nullif(n - g - 1, 0) / nullif(rr, 0)) END AS standard_error
FROM away JOIN slopes USING (segment) GROUP BY segment, n, g, slope, rr
"""
)

# Population stability index of each month of the latest year against all earlier rows.
PROPENSITY_DRIFT = _model(
    """
, placed AS (SELECT *, month > (SELECT max(month) FROM model_pit) - INTERVAL 12 MONTH AS checked FROM model_pit),
numbers AS (
    SELECT checked, month, 'prior_discount' AS column_name, prior_discount AS value FROM placed
    UNION ALL SELECT checked, month, 'prior_volume', prior_volume FROM placed
),
ranks AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value) AS upto,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM numbers WHERE NOT checked
),
edges AS (
    SELECT DISTINCT column_name, edge FROM (
        SELECT column_name, i, min(value) AS edge FROM ranks, range(1, 10) tenths(i) WHERE 10 * upto >= i * n GROUP BY ALL
    )
),
binned AS (
    SELECT checked, month, column_name, (SELECT count(*) FROM edges e WHERE e.column_name = numbers.column_name AND edge < value)::VARCHAR AS bin FROM numbers
    UNION ALL SELECT checked, month, 'territory', territory FROM placed
    UNION ALL SELECT checked, month, 'channel', channel FROM placed
    UNION ALL SELECT checked, month, 'label', label::VARCHAR FROM placed
),
bins AS (
    SELECT column_name, unnest(range(0, count(*) + 1))::VARCHAR AS bin FROM edges GROUP BY column_name
    UNION SELECT column_name, bin FROM binned
),
latest_year AS (SELECT month, count(*) AS n FROM placed WHERE checked GROUP BY month),
shares AS (
    SELECT y.month, b.column_name, y.n,
           (count(*) FILTER (r.checked AND r.month = y.month) + 0.5) / (y.n + k / 2) AS p,
           (count(*) FILTER (NOT r.checked) + 0.5) / ((SELECT count(*) FROM placed WHERE NOT checked) + k / 2) AS q
    FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS k FROM bins) b JOIN latest_year y ON true
    LEFT JOIN binned r ON r.column_name = b.column_name AND r.bin IS NOT DISTINCT FROM b.bin
    GROUP BY y.month, b.column_name, b.bin, y.n, k
)
SELECT month, column_name, n AS "rows", sum((p - q) * ln(p / q)) AS drift FROM shares
WHERE EXISTS (SELECT * FROM placed WHERE NOT checked) GROUP BY ALL
"""
)


QUERIES = {
    "dedupe_sales_lines": DEDUPE_SALES_LINES,
    "dedupe_customers": DEDUPE_CUSTOMERS,
    "distinct_shape": DISTINCT_SHAPE,
    "line_discount_bands": LINE_DISCOUNT_BANDS,
    "enrich_sales": ENRICH_SALES,
    "customer_key_conflicts": CUSTOMER_KEY_CONFLICTS,
    "unmatched_sales_lines": UNMATCHED_SALES_LINES,
    "customer_month_lines": CUSTOMER_MONTH_LINES,
    "territory_channel_kpis": TERRITORY_CHANNEL_KPIS,
    "brand_unit_revenue": BRAND_UNIT_REVENUE,
    "brand_share": BRAND_SHARE,
    "segment_share": SEGMENT_SHARE,
    "revenue_volume_points": REVENUE_VOLUME_POINTS,
    "revenue_volume_grid": REVENUE_VOLUME_GRID,
    "sales_cube": SALES_CUBE,
    "prior_volume": PRIOR_VOLUME,
    "prior_discount": PRIOR_DISCOUNT,
    "history_join_fanout": HISTORY_JOIN_FANOUT,
    "model_table": MODEL_TABLE,
    "model_table_point_in_time": MODEL_TABLE_POINT_IN_TIME,
    "history_leak_check": HISTORY_LEAK_CHECK,
    "dimension_values": DIMENSION_VALUES,
    "slice_history_points": SLICE_HISTORY_POINTS,
    "slice_is_empty": SLICE_IS_EMPTY,
    "monthly_predicted_rate": MONTHLY_PREDICTED_RATE,
    "confusion_matrix": CONFUSION_MATRIX,
    "binary_metrics": BINARY_METRICS,
    "hard_label_auc": HARD_LABEL_AUC,
    "apply_threshold": APPLY_THRESHOLD,
    "threshold_sweep": THRESHOLD_SWEEP,
    "roc_curve": ROC_CURVE,
    "roc_auc": ROC_AUC,
    "classification_report": CLASSIFICATION_REPORT,
    "threshold_reports": THRESHOLD_REPORTS,
    "train_test_split": TRAIN_TEST_SPLIT,
    "min_max_scale": MIN_MAX_SCALE,
    "validate_sales_lines": VALIDATE_SALES_LINES,
    "one_hot_encode": ONE_HOT_ENCODE,
    "assemble_features": ASSEMBLE_FEATURES,
    "column_info": COLUMN_INFO,
    "describe_numeric": DESCRIBE_NUMERIC,
    "describe_all": DESCRIBE_ALL,
    "column_profile": COLUMN_PROFILE,
    "quality_alerts": QUALITY_ALERTS,
    "value_frequencies": VALUE_FREQUENCIES,
    "histograms": HISTOGRAMS,
    "audit_landed_files": AUDIT_LANDED_FILES,
    "base_table_export": BASE_TABLE,
    "read_abt_csv": BASE_TABLE,
    "brand_month_trend": BRAND_MONTH_TREND,
    "late_loaded_lines": LATE_LOADED_LINES,
    "resent_lines_by_file": RESENT_LINES_BY_FILE,
    "standard_spellings": STANDARD_SPELLINGS,
    "brand_recommendations": BRAND_RECOMMENDATIONS,
    "suspect_prices": SUSPECT_PRICES,
    "discount_response": DISCOUNT_RESPONSE,
    "propensity_drift": PROPENSITY_DRIFT,
}
