-- The merged profile store: every pending registry row (paths, not flagged done, no saved
-- profile) is profiled in this run and is 'new'; every other dataset_id with saved profiles
-- keeps its newest one (latest saved_at, ties by larger profile_id), orphans included.
WITH docs AS (
    SELECT DISTINCT ON (profile_id) profile_id, dataset_id, saved_at
    FROM saved_profiles
),
pending AS (
    SELECT DISTINCT d.dataset_id
    FROM datasets AS d
    WHERE d.paths IS NOT NULL
      AND NOT coalesce(d.is_calculate_statistics, false)
      AND NOT EXISTS (SELECT 1 FROM saved_profiles AS s WHERE s.dataset_id = d.dataset_id)
),
newest AS (
    SELECT dataset_id, profile_id,
           row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, profile_id DESC) AS rn
    FROM docs
)
SELECT dataset_id, 'new' AS origin, CAST(NULL AS VARCHAR) AS kept_profile_id
FROM pending
UNION ALL
SELECT dataset_id, 'saved' AS origin, profile_id AS kept_profile_id
FROM newest
WHERE rn = 1 AND dataset_id NOT IN (SELECT dataset_id FROM pending)
