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
, p AS (SELECT dataset, predicate AS term, count(*) AS p FROM t GROUP BY dataset, predicate),
o AS (SELECT dataset, object AS term, count(*) AS o FROM t GROUP BY dataset, object),
r AS (
  SELECT p.dataset, p.term, p.p,
    CASE WHEN starts_with(p.term, 'http://dbpedia.org/resource/') THEN 0 ELSE coalesce(o.o, 0) END AS o
  FROM p LEFT JOIN o ON o.dataset = p.dataset AND o.term = p.term
)
SELECT dataset, min(p / (p + o)) AS min, avg(p / (p + o)) AS avg, max(p / (p + o)) AS max FROM r GROUP BY dataset
