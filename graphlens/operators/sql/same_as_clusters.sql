-- Connected components of the undirected owl:sameAs graph of each dataset, by transitive closure.
WITH RECURSIVE edges AS (
    SELECT DISTINCT dataset, subject AS a, object AS b
    FROM loaded_triples
    WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND subject <> object
    UNION
    SELECT DISTINCT dataset, object AS a, subject AS b
    FROM loaded_triples
    WHERE predicate = 'http://www.w3.org/2002/07/owl#sameAs' AND subject <> object
),
reach(dataset, term, other) AS (
    SELECT DISTINCT dataset, a, a FROM edges
    UNION
    SELECT r.dataset, r.term, e.b
    FROM reach AS r
    JOIN edges AS e ON e.dataset = r.dataset AND e.a = r.other
)
SELECT dataset, term, min(other) AS cluster, CAST(count(DISTINCT other) AS BIGINT) AS size
FROM reach
GROUP BY dataset, term
