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
SELECT dataset, count(*) FILTER (WHERE kind = 'bnode_triple') AS nBlankNodesAssertions FROM t GROUP BY dataset
