"""DuckDB SQL that states three reports over the raw tables."""

_CURRENT = """
current_rows AS (
  SELECT DISTINCT a.* FROM provider_activity a JOIN (
    SELECT provider_number, icce_name, post_pd, max(loaded_at) AS latest FROM provider_activity GROUP BY ALL) k
  ON a.provider_number = k.provider_number AND a.icce_name IS NOT DISTINCT FROM k.icce_name
    AND a.post_pd IS NOT DISTINCT FROM k.post_pd AND a.loaded_at = k.latest)
"""

DEPARTMENT_NAME_RECONCILIATION = f"""
WITH {_CURRENT},
spellings AS (
  SELECT name, sum(r)::BIGINT AS requests, sum(a)::BIGINT AS activity_rows,
         lower(regexp_replace(name, '^[\\s\\p{{Z}}\\x85]+|[\\s\\p{{Z}}\\x85]+$', '', 'g')) AS k
  FROM (SELECT icce AS name, count(DISTINCT request_id) AS r, 0 AS a FROM hiring_requests GROUP BY icce
        UNION ALL SELECT icce_name, 0, count(*) FROM current_rows GROUP BY icce_name)
  WHERE name IS NOT NULL GROUP BY name)
SELECT name, first_value(name) OVER (PARTITION BY k ORDER BY activity_rows DESC, requests DESC, name) AS canonical,
       requests, activity_rows,
       max(requests) OVER (PARTITION BY k) > 0 AND max(activity_rows) OVER (PARTITION BY k) > 0 AS matched
FROM spellings WHERE k <> ''
"""

ACTIVITY_RESTATEMENT_REPORT = """
WITH placed AS (SELECT DISTINCT * FROM provider_activity WHERE icce_name IS NOT NULL AND post_pd IS NOT NULL),
timed AS (
  SELECT *, min(loaded_at) OVER w AS earliest, max(loaded_at) OVER w AS latest,
         CASE WHEN isnan(provider_clinical_fte) THEN 0 ELSE coalesce(provider_clinical_fte, 0) END AS fte,
         CASE WHEN isnan(wrvus) THEN 0 ELSE coalesce(wrvus, 0) END AS units
  FROM placed WINDOW w AS (PARTITION BY provider_number, icce_name, post_pd))
SELECT icce_name, post_pd, count(DISTINCT provider_number) AS keys,
       count(DISTINCT provider_number) FILTER (earliest < latest) AS restated,
       coalesce(sum(fte) FILTER (loaded_at = earliest), 0) AS first_fte, coalesce(sum(fte) FILTER (loaded_at = latest), 0) AS current_fte,
       coalesce(sum(units) FILTER (loaded_at = earliest), 0) AS first_wrvus, coalesce(sum(units) FILTER (loaded_at = latest), 0) AS current_wrvus,
       max(loaded_at) AS last_loaded_at
FROM timed GROUP BY icce_name, post_pd
"""

PROVIDER_TURNOVER_PANEL = """
WITH months AS (SELECT (year(d) * 100 + month(d))::INT AS post_pd FROM generate_series(DATE '2017-01-01', DATE '2019-10-01', INTERVAL 1 MONTH) t(d)),
departments AS (SELECT icce FROM hiring_requests WHERE icce IS NOT NULL UNION SELECT unnest(['No ICCE Attribution', 'UNKNOWN', 'Interdisciplinary Hospital Staff', 'Regional Health Network'])),
asked AS (
  SELECT icce, (year(date_created) * 100 + month(date_created))::INT AS post_pd, count(DISTINCT request_id) AS requests,
         count(DISTINCT request_id) FILTER (replacement IS NOT NULL) AS replacements
  FROM hiring_requests GROUP BY ALL),
spans AS (
  SELECT icce_name AS icce, provider_number, min(post_pd) AS start, max(post_pd) AS stop
  FROM provider_activity WHERE post_pd IN (SELECT post_pd FROM months) GROUP BY ALL),
cells AS (
  SELECT icce, post_pd, lag(post_pd) OVER (ORDER BY icce, post_pd) AS before, coalesce(requests, 0) AS requests, coalesce(replacements, 0) AS replacements
  FROM departments CROSS JOIN months LEFT JOIN asked USING (icce, post_pd)),
counted AS (
  SELECT c.icce, c.post_pd, count(*) FILTER (c.post_pd BETWEEN start AND stop) AS providers,
         count(*) FILTER (start = c.post_pd) AS joined, count(*) FILTER (stop = c.before) AS departed
  FROM cells c LEFT JOIN spans s ON s.icce = c.icce GROUP BY ALL)
SELECT icce, post_pd, providers, CASE WHEN post_pd > 201701 THEN joined END AS joined, CASE WHEN post_pd > 201701 THEN departed END AS departed,
       requests, replacements,
       lead((requests > 0)::INT, 1) OVER w AS lead_1, lead((requests > 0)::INT, 2) OVER w AS lead_2, lead((requests > 0)::INT, 3) OVER w AS lead_3
FROM cells JOIN counted USING (icce, post_pd) WINDOW w AS (PARTITION BY icce ORDER BY post_pd)
"""

REPORTS_SQL = {
}
