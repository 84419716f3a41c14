WITH t AS (
  SELECT dataset, subject, predicate, object, object_kind, datatype, lang,
         CASE WHEN starts_with(subject, '_:') OR object_kind = 'bnode' THEN 'bnode_triple'
              WHEN object_kind = 'literal' THEN 'dt_relational'
              WHEN predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' THEN 'typing'
              ELSE 'object_relational' END AS kind,
         object || CASE WHEN lang IS NULL THEN '' ELSE '@' || lang END AS okey,
         starts_with(subject, '_:') AS s_blank
  FROM loaded_triples
),
ns AS (
  SELECT DISTINCT dataset_name AS dataset, h
  FROM (SELECT dataset_name, unnest(home) AS h FROM datasets WHERE dataset_name IS NOT NULL)
  WHERE h IS NOT NULL
),
ds AS (SELECT DISTINCT dataset FROM t)
, roles AS (
  SELECT dataset, subject AS term, 1 AS out_n, 0 AS in_n FROM t WHERE kind IN ('dt_relational', 'object_relational')
  UNION ALL SELECT dataset, object, 0, 1 FROM t WHERE kind = 'object_relational'
),
r AS (SELECT dataset, term, sum(out_n) AS o, sum(in_n) AS i FROM roles GROUP BY dataset, term)
SELECT ds.dataset, min(o / (o + i)) AS min, avg(o / (o + i)) AS avg, max(o / (o + i)) AS max
FROM ds LEFT JOIN (SELECT * FROM r WHERE o + i > 0) r ON r.dataset = ds.dataset GROUP BY ds.dataset
