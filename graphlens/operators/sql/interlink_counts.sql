-- object_relational triples of a dataset whose object is home for another registered
-- name and not home for the dataset itself; home = contains a namespace of that name.
WITH rel AS (
    SELECT dataset, object
    FROM loaded_triples
    WHERE NOT starts_with(subject, '_:')
      AND object_kind NOT IN ('bnode', 'literal')
      AND predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
),
homes AS (
    SELECT DISTINCT name, ns
    FROM (SELECT dataset_name AS name, unnest(home) AS ns FROM datasets WHERE dataset_name IS NOT NULL) AS h
    WHERE ns IS NOT NULL
),
names AS (SELECT DISTINCT name FROM homes)
SELECT r.dataset, e.name AS target, CAST(count(*) AS BIGINT) AS links
FROM rel AS r
JOIN names AS e ON e.name <> r.dataset
WHERE EXISTS (SELECT 1 FROM homes AS h WHERE h.name = e.name AND contains(r.object, h.ns))
  AND NOT EXISTS (SELECT 1 FROM homes AS h WHERE h.name = r.dataset AND contains(r.object, h.ns))
GROUP BY r.dataset, e.name
