-- One row per registry row with paths: name (or the first path's last segment without its
-- last extension), home without nulls and later repeats, and the files and lines it covers.
WITH covered AS (
    SELECT d.dataset_id, count(DISTINCT l.file) AS n_files, count(*) AS n_lines
    FROM datasets AS d
    JOIN nt_lines AS l
      ON len(list_filter(d.paths, lambda x: x = l.file OR (suffix(x, '/') AND starts_with(l.file, x)))) > 0
    GROUP BY d.dataset_id
)
SELECT d.dataset_id,
       coalesce(d.dataset_name,
                regexp_replace(regexp_extract(d.paths[1], '([^/]*)$', 1), '\.[^.]*$', '')) AS dataset,
       coalesce(list_filter(d.home, lambda x, i: x IS NOT NULL AND list_position(d.home, x) = i),
                CAST([] AS VARCHAR[])) AS home,
       CAST(coalesce(c.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(c.n_lines, 0) AS BIGINT) AS n_lines
FROM datasets AS d
LEFT JOIN covered AS c USING (dataset_id)
WHERE d.paths IS NOT NULL
