-- Every class with every predicate of its instances; instances without the predicate count as zero values.
WITH t AS (
  SELECT dataset, subject, predicate, object || coalesce('@' || lang, '') AS okey FROM loaded_triples
),
member AS (
  SELECT DISTINCT dataset, subject, okey AS class FROM t
  WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
),
other AS (
  SELECT DISTINCT dataset, subject, predicate, okey FROM t
  WHERE predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
),
used AS (SELECT DISTINCT dataset, class, predicate FROM member JOIN other USING (dataset, subject)),
every AS (
  SELECT u.dataset, u.class, u.predicate, m.subject, count(o.okey) AS n
  FROM used u JOIN member m ON m.dataset = u.dataset AND m.class = u.class
  LEFT JOIN other o ON o.dataset = m.dataset AND o.subject = m.subject AND o.predicate = u.predicate
  GROUP BY ALL
)
SELECT dataset, class, predicate, count(*) AS instances, count(*) FILTER (n > 0) AS with_predicate,
       min(n) AS min_values, max(n) AS max_values
FROM every GROUP BY dataset, class, predicate
