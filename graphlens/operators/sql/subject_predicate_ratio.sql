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
  SELECT dataset, subject AS term, CASE WHEN starts_with(subject, 'http://dbpedia.org/resource/') THEN 0 ELSE 1 END AS s_n, 0 AS p_n FROM t
  UNION ALL SELECT dataset, predicate, 0, 1 FROM t
),
r AS (SELECT dataset, term, sum(s_n) AS s, sum(p_n) AS p FROM roles GROUP BY dataset, term)
SELECT ds.dataset, min(s / (s + p)) AS min, avg(s / (s + p)) AS avg, max(s / (s + p)) AS max
FROM ds LEFT JOIN (SELECT * FROM r WHERE s + p > 0) r ON r.dataset = ds.dataset GROUP BY ds.dataset
