"""What the jobs on stored tables return, as DuckDB SQL over the raw tables."""

# Everything that had arrived by each load is resolved anew for that load.
PANEL_INCREMENTAL_REFRESH = """
WITH rows AS (
  SELECT DISTINCT *, year(loaded_at) * 100 + month(loaded_at) AS load_month
  FROM provider_activity WHERE icce_name IS NOT NULL AND post_pd IS NOT NULL
), touched AS (
  SELECT DISTINCT load_month, post_pd, icce_name FROM rows
), news AS (
  SELECT load_month, post_pd, count(*) FILTER (first = load_month) AS added, count(*) FILTER (first < load_month) AS changed
  FROM (SELECT *, min(load_month) OVER (PARTITION BY post_pd, icce_name) AS first FROM touched)
  GROUP BY ALL
), known AS (
  SELECT n.load_month AS as_of, r.*
  FROM news n JOIN rows r ON r.post_pd = n.post_pd AND r.load_month <= n.load_month
  QUALIFY r.loaded_at = max(r.loaded_at) OVER (PARTITION BY n.load_month, r.provider_number, r.icce_name, r.post_pd)
), sums AS (
  SELECT as_of AS load_month, post_pd,
    sum(CASE WHEN provider_clinical_fte IS NULL OR isnan(provider_clinical_fte) THEN 0 ELSE provider_clinical_fte END) AS fte,
    sum(CASE WHEN wrvus IS NULL OR isnan(wrvus) THEN 0 ELSE wrvus END) AS wrvus
  FROM known GROUP BY ALL
)
SELECT load_month, post_pd, added, changed, fte, wrvus FROM news JOIN sums USING (load_month, post_pd)
"""

STORED_SQL = {}
