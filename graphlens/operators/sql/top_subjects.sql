-- Each dataset's ten subjects with the most triples; ties by subject in code-point order.
SELECT dataset, subject, n_triples, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT dataset, subject, n_triples,
           row_number() OVER (PARTITION BY dataset ORDER BY n_triples DESC, subject ASC) AS rnk
    FROM (
        SELECT dataset, subject, CAST(count(*) AS BIGINT) AS n_triples
        FROM loaded_triples
        GROUP BY dataset, subject
    ) AS per_subject
) AS ranked
WHERE rnk <= 10
