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
, terms AS (
  SELECT dataset, subject AS term FROM t WHERE kind IN ('typing', 'object_relational', 'dt_relational')
  UNION ALL SELECT dataset, predicate FROM t WHERE kind IN ('typing', 'object_relational', 'dt_relational')
  UNION ALL SELECT dataset, object FROM t WHERE kind IN ('typing', 'object_relational')
),
c AS (
  SELECT dataset, n, count(*) AS c, regexp_replace(n, '/[^/]*$', '') AS parent
  FROM (SELECT dataset, regexp_replace(term, '[#/][^/#]*$', '') AS n FROM terms)
  WHERE n NOT IN ('http:/', 'https:/') GROUP BY dataset, n
)
SELECT a.dataset, a.n AS vocabulary,
  CAST(a.c + coalesce((SELECT sum(b.c) FROM c b WHERE b.dataset = a.dataset AND b.parent = a.n AND b.n <> a.n), 0) AS BIGINT) AS count
FROM c a
WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.dataset = a.dataset AND p.n = a.parent)
