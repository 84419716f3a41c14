-- Per dataset: every row of the bag, and the distinct rows over all six columns (nulls equal).
SELECT dataset,
       CAST(sum(n) AS BIGINT) AS triples,
       CAST(count(*) AS BIGINT) AS distinct_triples
FROM (
    SELECT dataset, subject, predicate, object, object_kind, datatype, lang, count(*) AS n
    FROM loaded_triples
    GROUP BY dataset, subject, predicate, object, object_kind, datatype, lang
) AS distinct_rows
GROUP BY dataset
