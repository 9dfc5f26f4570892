"""Reference SQL (DuckDB dialect) for the jobs of :mod:`staffcast.plans.jobs`.

Each constant states, over the raw tables registered as views under their
names (``hiring_requests``, ``provider_activity``, ``registry_responses``),
what the job of the same name returns.  The tests run both and compare.
Shared steps are common table expressions composed below.
"""

from staffcast.operators.activity import MEASURES, TEXT_COUNTS
from staffcast.operators.labels import CATCH_ALL_DEPARTMENTS
from staffcast.operators.rollup import BASE_FEATURES, FLAGS
from staffcast.plans.panel import EXCLUDED_DEPARTMENTS


def _quoted(names):
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


_CATCH_ALL = " UNION ALL ".join(f"SELECT '{n}' AS icce" for n in CATCH_ALL_DEPARTMENTS)

PERIOD_SPINE_SQL = """
SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS post_pd
FROM range(DATE '2017-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(d)
"""

DEPARTMENT_DOMAIN_SQL = f"""
SELECT DISTINCT icce FROM (
  SELECT icce FROM hiring_requests WHERE icce IS NOT NULL
  UNION ALL {_CATCH_ALL}
)
"""

MONTHLY_REQUEST_LABELS_SQL = """
SELECT DISTINCT icce, CAST(year(date_created) * 100 + month(date_created) AS INTEGER) AS post_pd, 1 AS target
FROM hiring_requests WHERE icce IS NOT NULL AND date_created IS NOT NULL
"""

DAILY_REQUEST_COUNTS_SQL = """
SELECT CAST(date_created AS DATE) AS date, strftime(CAST(date_created AS DATE), '%Y') AS year,
       strftime(CAST(date_created AS DATE), '%m') AS month, icce, count(replacement) AS replacement_counts
FROM hiring_requests WHERE icce IS NOT NULL AND date_created IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

_PANEL_CTE = f"""
domain AS ({DEPARTMENT_DOMAIN_SQL}),
spine AS ({PERIOD_SPINE_SQL}),
labels AS ({MONTHLY_REQUEST_LABELS_SQL}),
grid AS (
  SELECT d.icce, s.post_pd, coalesce(l.target, 0) AS target
  FROM domain d CROSS JOIN spine s LEFT JOIN labels l ON l.icce = d.icce AND l.post_pd = s.post_pd
),
label_panel AS (
  SELECT icce, post_pd, target,
         lag(target, 1) OVER w AS target_30, lag(target, 2) OVER w AS target_60, lag(target, 3) OVER w AS target_90
  FROM grid WINDOW w AS (PARTITION BY icce ORDER BY post_pd)
)"""

REQUEST_LABEL_PANEL_SQL = f"WITH {_PANEL_CTE} SELECT * FROM label_panel"

FORWARD_LABELS_SQL = f"""
WITH {_PANEL_CTE}, kept AS (SELECT icce, post_pd, target FROM label_panel WHERE post_pd < 201911)
SELECT icce, post_pd, target,
       lead(target, 1) OVER w AS lead_1, lead(target, 2) OVER w AS lead_2, lead(target, 3) OVER w AS lead_3
FROM kept WINDOW w AS (PARTITION BY icce ORDER BY post_pd)
"""

VALID_PROVIDER_IDS_SQL = """
SELECT DISTINCT provider_npi AS npi FROM provider_activity WHERE provider_npi >= 1000000000
"""

REGISTRY_ANSWER_UPSERT_SQL = """
SELECT npi, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, body ASC NULLS FIRST) AS rn
  FROM registry_responses
) WHERE rn = 1
"""

_FLATTEN = """
SELECT npi, fetched_at, usable,
       CAST(json_extract(jb, '$.results[0].number') AS BIGINT) AS number,
       json_extract_string(jb, '$.results[0].basic.enumeration_date') AS enumeration_date,
       json_extract_string(jb, '$.results[0].basic.last_updated') AS last_updated,
       json_extract_string(jb, '$.results[0].basic.sole_proprietor') AS sole_proprietor,
       json_extract_string(jb, '$.results[0].taxonomies[0].desc') AS specialty_desc,
       CAST(json_extract(jb, '$.results[0].taxonomies[0].primary') AS BOOLEAN) AS "primary",
       CASE WHEN body IS NULL OR NOT valid THEN 'malformed' WHEN NOT usable THEN 'no_results' END AS miss
FROM (
  SELECT *, CASE WHEN usable THEN body END AS jb FROM (
    SELECT *, coalesce(json_array_length(vb, '$.results') > 0, false) AS usable FROM (
      SELECT *, coalesce(json_valid(body), false) AS valid, CASE WHEN json_valid(body) THEN body END AS vb FROM {source}
    )
  )
)
"""

REGISTRY_RESPONSE_FLATTEN_SQL = f"""
SELECT npi, fetched_at, usable, number, enumeration_date, last_updated, sole_proprietor, specialty_desc, "primary"
FROM ({_FLATTEN.format(source='registry_responses')})
"""

_LOOKUP_CTE = f"""
ids AS ({VALID_PROVIDER_IDS_SQL}),
latest AS ({REGISTRY_ANSWER_UPSERT_SQL}),
flat AS ({_FLATTEN.format(source='latest')}),
looked AS (SELECT ids.npi AS id, flat.* EXCLUDE (npi) FROM ids LEFT JOIN flat ON flat.npi = ids.npi),
dimension AS (
  SELECT number AS npi, enumeration_date, last_updated, sole_proprietor, specialty_desc, "primary"
  FROM looked WHERE usable
)"""

REGISTRY_DIMENSION_BUILD_SQL = f"WITH {_LOOKUP_CTE} SELECT * FROM dimension"

REGISTRY_LOOKUP_MISSES_SQL = f"""
WITH {_LOOKUP_CTE}
SELECT id AS npi, coalesce(miss, 'not_fetched') AS reason FROM looked WHERE NOT coalesce(usable, false)
"""

ACTIVITY_CURRENT_ROWS_SQL = """
SELECT DISTINCT a.* FROM provider_activity a
JOIN (
  SELECT provider_number, icce_name, post_pd, max(loaded_at) AS latest
  FROM provider_activity GROUP BY ALL
) l ON a.provider_number IS NOT DISTINCT FROM l.provider_number
   AND a.icce_name IS NOT DISTINCT FROM l.icce_name
   AND a.post_pd IS NOT DISTINCT FROM l.post_pd
   AND a.loaded_at = l.latest
"""


def _parsed(c):
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) ELSE 0.0 END")


def _nan_null(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _ratio(n, d):
    return f"CASE WHEN {d} = 0 THEN NULL ELSE {n} / {d} END"


_CLEAN_SELECT = ",\n  ".join([
    "icce_name AS icce", "post_pd", "provider_npi AS npi", "provider_name", "gender", "provider_type",
    "provider_specialty", "provider_reporting_specialty",
    *[f"{_nan_null(c)} AS {c}" for c in ("provider_clinical_fte", "wrvus", "uhcwrvus")],
    *[f"{_parsed(c)} AS {c}" for c in TEXT_COUNTS],
    f"{_ratio(_parsed('completed_appts'), _parsed('possible_scheduled_appts'))} AS percentage_completed_appts_available",
    f"{_ratio(_parsed('completed_appts'), _parsed('slots_available'))} AS percentage_completed_slots_available",
    "location_name", "cost_center", "loaded_at",
])

_CLEAN_CTE = f"""
current_rows AS ({ACTIVITY_CURRENT_ROWS_SQL}),
cleaned AS (SELECT
  {_CLEAN_SELECT}
  FROM current_rows)"""

ACTIVITY_CLEANING_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM cleaned"

ACTIVITY_DEFAULT_FILL_SQL = f"""
WITH {_CLEAN_CTE}
SELECT * REPLACE (
  coalesce(npi, 0) AS npi, coalesce(provider_name, 'UNKNOWN') AS provider_name,
  coalesce(gender, 'UNKNOWN') AS gender, coalesce(provider_type, 'Not Provided') AS provider_type,
  coalesce(provider_specialty, 'Not Provided') AS provider_specialty,
  coalesce(provider_reporting_specialty, 'Not Provided') AS provider_reporting_specialty,
  coalesce(provider_clinical_fte, 0.0) AS provider_clinical_fte, coalesce(wrvus, 0.0) AS wrvus, coalesce(uhcwrvus, 0.0) AS uhcwrvus, coalesce(new_patient_appts_14_days, 0.0) AS new_patient_appts_14_days, coalesce(new_patient_appts_scheduled, 0.0) AS new_patient_appts_scheduled, coalesce(new_patient_appts_total_lag, 0.0) AS new_patient_appts_total_lag, coalesce(completed_appts, 0.0) AS completed_appts, coalesce(possible_scheduled_appts, 0.0) AS possible_scheduled_appts, coalesce(slots_available, 0.0) AS slots_available)
FROM cleaned
"""

ACTIVITY_INGEST_VALIDATION_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN icce_name IS NULL OR regexp_replace(icce_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_department'
    WHEN post_pd IS NULL OR post_pd % 100 NOT BETWEEN 1 AND 12 OR post_pd NOT BETWEEN 201701 AND 201912 THEN 'bad_month'
  END AS reason FROM provider_activity
) WHERE reason IS NOT NULL GROUP BY reason
"""

REQUEST_INGEST_VALIDATION_SQL = """
SELECT DISTINCT * FROM hiring_requests
WHERE icce IS NOT NULL AND regexp_replace(icce, '^\\s+|\\s+$', '', 'g') <> '' AND date_created IS NOT NULL
"""

APPROX_DISTINCT_PROVIDERS_SQL = """
SELECT icce_name, post_pd, count(DISTINCT provider_number) AS providers
FROM provider_activity WHERE icce_name IS NOT NULL AND post_pd IS NOT NULL GROUP BY ALL
"""

PROVIDER_TRAINING_MATRIX_SQL = f"""
WITH {_PANEL_CTE}, {_CLEAN_CTE}
SELECT p.icce, p.post_pd, c.npi, p.target AS label, c.provider_type,
       {", ".join("c." + m for m in MEASURES)}
FROM label_panel p LEFT JOIN cleaned c ON c.icce = p.icce AND c.post_pd = p.post_pd
"""

_ENRICH_CTE = f"""
{_LOOKUP_CTE}, {_CLEAN_CTE},
enriched AS (
  SELECT c.*, d.enumeration_date, d.last_updated, d.sole_proprietor, d.specialty_desc, d."primary",
         CASE WHEN d.sole_proprietor = 'YES' THEN 1 ELSE 0 END AS is_sole_prop,
         CASE WHEN d."primary" THEN 1 ELSE 0 END AS is_primary,
         CASE WHEN c.gender = 'M' THEN 1 ELSE 0 END AS is_male
  FROM cleaned c LEFT JOIN dimension d ON d.npi = c.npi
)"""

ACTIVITY_REGISTRY_ENRICHMENT_SQL = f"""
WITH {_ENRICH_CTE} SELECT * FROM enriched
"""

def _stable(e: str, digits: int = 12) -> str:
    """``e`` rounded to ``digits`` significant digits, half up, by exact steps."""
    scale = f"({digits - 1} - floor(log10(abs({e}))))"
    up, down = f"pow(10.0, greatest({scale}, 0))", f"pow(10.0, greatest(-{scale}, 0))"
    return f"(CASE WHEN {e} IS NULL OR {e} = 0 OR isnan({e}) OR isinf({e}) THEN {e} ELSE floor({e} * {up} / {down} + 0.5) / {up} * {down} END)"


_ROLLUP_AGGS = ",\n    ".join(
    ["count(*) AS post_pd_count"]
    + [x for m in MEASURES for x in (
        f"{_stable(f'avg({m})')} AS {m}_mean", f"{_stable(f'coalesce(sum({m}), 0.0)')} AS {m}_sum", f"min({m}) AS {m}_min",
        f"max({m}) AS {m}_max", f"median({m}) AS {m}_median", f"{_stable(f'stddev_samp({m})')} AS {m}_std")]
    + [x for f in FLAGS for x in (f"CAST(sum({f}) AS BIGINT) AS {f}_sum", f"{_stable(f'avg({f})')} AS {f}_mean")]
)

_MONTHLY_PANEL_CTE = f"""
{_PANEL_CTE}, {_ENRICH_CTE},
rollup AS (
  SELECT icce, post_pd,
    {_ROLLUP_AGGS}
  FROM enriched WHERE icce IS NOT NULL AND post_pd IS NOT NULL GROUP BY icce, post_pd
),
monthly_panel AS (
  SELECT p.*, r.* EXCLUDE (icce, post_pd)
  FROM label_panel p LEFT JOIN rollup r ON r.icce = p.icce AND r.post_pd = p.post_pd
  WHERE p.post_pd < 201911
)"""

PANEL_CSV_EXPORT_SQL = f"WITH {_MONTHLY_PANEL_CTE} SELECT * FROM monthly_panel"

MONTHLY_PANEL_BUILD_SQL = PANEL_CSV_EXPORT_SQL

DEPARTMENT_MONTH_ROLLUP_SQL = f"WITH {_MONTHLY_PANEL_CTE} SELECT * FROM rollup"

_EXCLUDED = _quoted(EXCLUDED_DEPARTMENTS)

_CELLS_CTE = f"""
{_PANEL_CTE},
cells AS (
  SELECT * FROM label_panel WHERE post_pd < 201911 AND (icce NOT IN ({_EXCLUDED}) OR icce IS NULL)
)"""

LABEL_PREVALENCE_SQL = f"""
WITH {_CELLS_CTE}
SELECT 'target' AS label, count(target) AS rows, avg(target) AS prevalence FROM cells
UNION ALL SELECT 'target_30', count(target_30), avg(target_30) FROM cells
UNION ALL SELECT 'target_60', count(target_60), avg(target_60) FROM cells
UNION ALL SELECT 'target_90', count(target_90), avg(target_90) FROM cells
"""

POSITIVE_MONTHS_BY_DEPARTMENT_SQL = f"""
WITH {_CELLS_CTE} SELECT icce, CAST(sum(target) AS BIGINT) AS positives FROM cells GROUP BY icce
"""

DEPARTMENT_LABEL_HISTORY_SQL = f"""
WITH {_CELLS_CTE} SELECT post_pd, target FROM cells WHERE icce = 'Primary Care'
"""


def _filled(value_cte: str) -> str:
    """Gap filling of ``(icce, post_pd, feature, value)`` rows in SQL."""
    return f"""
  SELECT icce, post_pd, feature,
    CASE WHEN value IS NOT NULL THEN value
         WHEN prev_i IS NULL THEN NULL
         WHEN next_i IS NULL THEN prev_v
         ELSE prev_v + (next_v - prev_v) * (pos - prev_i) / (next_i - prev_i) END AS value
  FROM (
    SELECT *,
      last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS prev_i,
      last_value(value IGNORE NULLS) OVER wb AS prev_v,
      first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS next_i,
      first_value(value IGNORE NULLS) OVER wf AS next_v
    FROM (SELECT *, row_number() OVER (PARTITION BY icce, feature ORDER BY post_pd) AS pos FROM {value_cte})
    WINDOW wb AS (PARTITION BY icce, feature ORDER BY post_pd ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY icce, feature ORDER BY post_pd ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
  )"""


_BASE_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in BASE_FEATURES)
_BASE_LIST = ", ".join(BASE_FEATURES)
_ALL_COLUMNS = ("icce", "post_pd", "target", "target_30", "target_60", "target_90", *BASE_FEATURES)
_ALL_CASTS = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _ALL_COLUMNS)
_ALL_LIST = ", ".join(_ALL_COLUMNS)


def _fold_mean(preceding) -> str:
    """Mean of the non-null values of a trailing frame, 0 when there are none.

    The values are added in month order, one at a time, which is how a
    running or sliding window average accumulates; a tree-shaped sum would
    round differently in the last bits.
    """
    frame = f"list(value) OVER (PARTITION BY icce, feature ORDER BY post_pd ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)"
    known = f"list_filter({frame}, lambda x: x IS NOT NULL)"
    total = f"list_reduce(list_prepend(0.0::DOUBLE, {known}), lambda a, b: a + b)"
    return f"coalesce({total} / nullif(len({known}), 0), 0)"


_BASE_LONG_CTE = f"""
{_MONTHLY_PANEL_CTE},
panel_d AS (SELECT icce, post_pd, {_BASE_CASTS} FROM monthly_panel),
base_long AS (
  SELECT icce, post_pd, feature, value FROM panel_d
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_BASE_LIST}))
),
filled AS ({_filled('base_long')}),
framed AS (
  SELECT *,
    {_fold_mean('UNBOUNDED')} AS total,
    {_fold_mean(0)} AS mav_1,
    {_fold_mean(1)} AS mav_2,
    {_fold_mean(2)} AS mav_3,
    {_fold_mean(4)} AS mav_5
  FROM filled
)"""

GAP_INTERPOLATION_SQL = f"WITH {_BASE_LONG_CTE} SELECT icce, post_pd, feature, value FROM filled"

EXPANDING_MEAN_FEATURES_SQL = f"""
WITH {_BASE_LONG_CTE} SELECT icce, post_pd, feature || '_total' AS feature, total AS value FROM framed
"""

MOVING_AVERAGE_FEATURES_SQL = f"""
WITH {_BASE_LONG_CTE}
SELECT icce, post_pd, feature || '_mav_1' AS feature, mav_1 AS value FROM framed
UNION ALL SELECT icce, post_pd, feature || '_mav_2', mav_2 FROM framed
UNION ALL SELECT icce, post_pd, feature || '_mav_3', mav_3 FROM framed
UNION ALL SELECT icce, post_pd, feature || '_mav_5', mav_5 FROM framed
"""


def _trend(d):
    return f"CASE WHEN abs({d}) <= 1e-9 * greatest(1, abs(total)) THEN 0 ELSE CAST(sign({d}) AS INTEGER) END"


BASELINE_DEVIATION_TREND_SQL = f"WITH {_BASE_LONG_CTE} " + " UNION ALL ".join(
    f"SELECT icce, post_pd, feature || '_mav_{n}' AS feature, mav_{n} - total AS vs_total, {_trend(f'mav_{n} - total')} AS trend FROM framed"
    for n in (1, 2, 3, 5)
)

FTE_DEVIATION_PANEL_SQL = f"""
WITH {_BASE_LONG_CTE}
SELECT f.icce, f.post_pd, p.target, p.target_30, f.value AS fte_sum, f.total AS fte_total, f.mav_3 AS fte_mav_3,
       f.mav_3 - f.total AS fte_mav_3_vs_total, {_trend('f.mav_3 - f.total')} AS fte_mav_3_trend
FROM framed f JOIN monthly_panel p ON p.icce = f.icce AND p.post_pd = f.post_pd
WHERE f.feature = 'provider_clinical_fte_sum'
"""

DEPARTMENT_DISTINCT_COUNTS_SQL = f"""
WITH {_BASE_LONG_CTE}
SELECT icce, count(DISTINCT value) AS distinct_values FROM filled
WHERE feature = 'post_pd_count' AND (icce NOT IN ({_EXCLUDED}) OR icce IS NULL) GROUP BY icce
"""

PANEL_NULL_AUDIT_SQL = f"""
WITH {_BASE_LONG_CTE},
panel_s AS (SELECT {_ALL_CASTS} FROM monthly_panel),
before_long AS (
  SELECT col, v FROM panel_s UNPIVOT INCLUDE NULLS (v FOR col IN ({_ALL_LIST}))
)
SELECT col AS "column", 'before' AS stage, count(*) AS rows, count(*) - count(v) AS nulls FROM before_long GROUP BY col
UNION ALL
SELECT col, 'after', count(*), count(*) - count(v) FROM before_long
WHERE col IN ('icce', 'post_pd', 'target', 'target_30', 'target_60', 'target_90') GROUP BY col
UNION ALL
SELECT feature, 'after', count(*), count(*) - count(value) FROM filled GROUP BY feature
"""

_SUFFIXES = [("", "value"), ("_total", "total")] + [(f"_mav_{n}", f"mav_{n}") for n in (1, 2, 3, 5)] + [
    x for n in (1, 2, 3, 5) for x in ((f"_mav_{n}_vs_total", f"mav_{n} - total"),
                                      (f"_mav_{n}_trend", f"CAST({_trend(f'mav_{n} - total')} AS DOUBLE)"))
]

_FEATURES_CTE = f"""
{_BASE_LONG_CTE},
features AS (
  SELECT x.icce, x.post_pd, x.feature, x.value, p.target, p.target_30, p.target_60, p.target_90
  FROM (
    {" UNION ALL ".join(f"SELECT icce, post_pd, feature || '{s}' AS feature, {e} AS value FROM framed" for s, e in _SUFFIXES)}
  ) x JOIN monthly_panel p ON p.icce = x.icce AND p.post_pd = x.post_pd
  WHERE x.icce NOT IN ({_EXCLUDED})
)"""

FEATURE_EXPANSION_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"

FEATURE_PROFILE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT feature, count(DISTINCT value) AS cardinality, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, max(value) AS max,
       CASE WHEN count(value) < 4 THEN NULL WHEN stddev_pop(value) = 0 THEN 0 ELSE kurtosis(value) END AS kurtosis,
       CASE WHEN count(value) < 3 THEN NULL WHEN stddev_pop(value) = 0 THEN 0 ELSE skewness(value) END AS skew
FROM features WHERE value IS NOT NULL GROUP BY feature
"""

FEATURE_EXTREME_ROWS_SQL = f"""
WITH {_FEATURES_CTE}, v AS (SELECT * FROM features WHERE value IS NOT NULL)
SELECT feature, max(value) AS max_value,
       arg_min(icce, (-value, icce, post_pd)) AS max_icce, arg_min(post_pd, (-value, icce, post_pd)) AS max_post_pd,
       min(value) AS min_value,
       arg_min(icce, (value, icce, post_pd)) AS min_icce, arg_min(post_pd, (value, icce, post_pd)) AS min_post_pd
FROM v GROUP BY feature
"""

_PAIRS_CTE = f"""
{_FEATURES_CTE},
pairs AS (
  SELECT feature, 'target' AS target, value AS x, target AS y FROM features WHERE value IS NOT NULL AND target IS NOT NULL
  UNION ALL SELECT feature, 'target_30', value, target_30 FROM features WHERE value IS NOT NULL AND target_30 IS NOT NULL
  UNION ALL SELECT feature, 'target_60', value, target_60 FROM features WHERE value IS NOT NULL AND target_60 IS NOT NULL
  UNION ALL SELECT feature, 'target_90', value, target_90 FROM features WHERE value IS NOT NULL AND target_90 IS NOT NULL
),
counts AS (SELECT feature, target, x, sum(y) AS pos, count(*) - sum(y) AS neg FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature, target ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before,
         sum(pos) OVER (PARTITION BY feature, target) AS p, sum(neg) OVER (PARTITION BY feature, target) AS n
  FROM counts
),
auc AS (
  SELECT feature, target,
         CASE WHEN max(p) * max(n) > 0 THEN sum(pos * (neg_before + neg / 2.0)) / (max(p) * max(n)) END AS auc
  FROM ranked GROUP BY ALL
)"""

FEATURE_AUC_RANKING_SQL = f"WITH {_PAIRS_CTE} SELECT feature, target, auc, greatest(auc, 1 - auc) AS abs_auc FROM auc"

_REVIEW_CTE = f"""
{_FEATURES_CTE},
review AS (
  SELECT value AS x, CAST(target_30 AS INTEGER) AS label FROM features
  WHERE feature = 'provider_clinical_fte_sum_mav_3_vs_total' AND value IS NOT NULL AND target_30 IS NOT NULL
)"""

CLASS_CONDITIONAL_SUMMARY_SQL = f"""
WITH {_REVIEW_CTE}
SELECT label, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM review GROUP BY label
"""

PER_CLASS_HISTOGRAM_SQL = f"""
WITH {_REVIEW_CTE},
ranges AS (
  SELECT label, CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM review GROUP BY label
),
bins AS (SELECT r.*, b AS bin, (r.hi - r.lo) / 10 AS width FROM ranges r, range(1, 11) t(b)),
binned AS (
  SELECT r.label, least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS c
  FROM review r JOIN ranges USING (label) GROUP BY ALL
)
SELECT b.label, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.width AS lower, b.lo + b.bin * b.width AS upper,
       coalesce(c, 0) AS count
FROM bins b LEFT JOIN binned USING (label, bin)
"""

SHARED_BIN_HISTOGRAM_SQL = f"""
WITH {_REVIEW_CTE},
r0 AS (
  SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM review WHERE label = 0
),
bins AS (SELECT l AS label, b AS bin, lo, (hi - lo) / 10 AS width FROM r0, range(0, 2) s(l), range(1, 11) t(b)),
binned AS (
  SELECT label, least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS c
  FROM review, r0 WHERE x BETWEEN lo AND hi GROUP BY ALL
)
SELECT CAST(b.label AS INTEGER) AS label, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.width AS lower,
       b.lo + b.bin * b.width AS upper, coalesce(c, 0) AS count
FROM bins b LEFT JOIN binned USING (label, bin)
"""

ROC_CURVE_POINTS_SQL = f"""
WITH {_REVIEW_CTE},
c AS (SELECT x, sum(label) AS pos, count(*) - sum(label) AS neg FROM review GROUP BY x),
r AS (
  SELECT x, sum(neg) OVER (ORDER BY x DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_at,
         sum(pos) OVER (ORDER BY x DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_at,
         sum(neg) OVER () AS n, sum(pos) OVER () AS p FROM c
)
SELECT x AS threshold, neg_at / n AS fpr, pos_at / p AS tpr FROM r
UNION ALL SELECT NULL, 0.0, 0.0
"""

MONTHS_FROM_UPTREND_TO_REQUEST_SQL = f"""
WITH {_FEATURES_CTE},
t AS (
  SELECT icce, post_pd, value AS trend, target,
         CASE WHEN value = 1 AND coalesce(lag(value) OVER w, 0) <> 1 THEN 1 ELSE 0 END AS onset
  FROM features WHERE feature = 'wrvus_sum_mav_3_trend' WINDOW w AS (PARTITION BY icce ORDER BY post_pd)
),
s AS (SELECT *, sum(onset) OVER (PARTITION BY icce ORDER BY post_pd ROWS UNBOUNDED PRECEDING) AS seg FROM t),
g AS (
  SELECT icce, seg, min(CASE WHEN onset = 1 THEN post_pd END) AS onset, min(CASE WHEN target = 1 THEN post_pd END) AS hit
  FROM s WHERE seg > 0 GROUP BY ALL
)
SELECT icce, onset,
       CAST((hit // 100 * 12 + hit % 100) - (onset // 100 * 12 + onset % 100) AS INTEGER) AS lag
FROM g
"""

ORACLE_SQL = {
    "provider_training_matrix": PROVIDER_TRAINING_MATRIX_SQL,
}
