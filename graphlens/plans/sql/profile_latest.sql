-- Per registry row: the newest stored profile whose text is one JSON object
-- (latest saved_at, ties by larger profile_id); nulls when there is none.
WITH docs AS (
    SELECT DISTINCT ON (profile_id) profile_id, dataset_id, saved_at, profile_json
    FROM saved_profiles
),
valid AS (
    SELECT * FROM docs
    WHERE coalesce(json_type(CASE WHEN json_valid(profile_json) THEN profile_json END) = 'OBJECT', false)
),
ranked AS (
    SELECT dataset_id, profile_id, saved_at,
           row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, profile_id DESC) AS rn
    FROM valid
)
SELECT d.dataset_id, r.profile_id, timezone('UTC', r.saved_at) AS saved_at
FROM datasets AS d
LEFT JOIN ranked AS r ON r.dataset_id = d.dataset_id AND r.rn = 1
