-- Data rows of each statistic CSV per dataset: one for each one-row statistic (scalars, pairs,
-- summaries), one per key for the six histograms, 0 when a histogram has no key.
WITH t AS (
    SELECT dataset, subject, predicate, object, datatype, lang,
           CASE WHEN starts_with(subject, '_:') OR object_kind = 'bnode' THEN 'bnode_triple'
                WHEN object_kind = 'literal' THEN 'dt_relational'
                WHEN predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' THEN 'typing'
                ELSE 'object_relational' END AS kind
    FROM loaded_triples
),
ds AS (SELECT DISTINCT dataset FROM t),
terms AS (
    SELECT dataset, subject AS term FROM t WHERE kind IN ('typing', 'object_relational', 'dt_relational')
    UNION ALL SELECT dataset, predicate FROM t WHERE kind IN ('typing', 'object_relational', 'dt_relational')
    UNION ALL SELECT dataset, object FROM t WHERE kind IN ('typing', 'object_relational')
),
namespaces AS (
    SELECT dataset, n, regexp_replace(n, '/[^/]*$', '') AS parent
    FROM (SELECT dataset, regexp_replace(term, '[#/][^/#]*$', '') AS n FROM terms) AS cut
    WHERE n NOT IN ('http:/', 'https:/')
    GROUP BY dataset, n
),
histogram_keys AS (
    SELECT dataset, 'datatypes' AS field, count(DISTINCT datatype) AS n
    FROM t WHERE kind = 'dt_relational' AND datatype IS NOT NULL GROUP BY dataset
    UNION ALL
    SELECT dataset, 'languages', count(DISTINCT lang)
    FROM t WHERE kind = 'dt_relational' AND regexp_full_match(lang, '[a-z]{2}') GROUP BY dataset
    UNION ALL
    SELECT dataset, 'vocabularies', count(*)
    FROM namespaces AS a
    WHERE NOT EXISTS (SELECT 1 FROM namespaces AS p WHERE p.dataset = a.dataset AND p.n = a.parent)
    GROUP BY dataset
    UNION ALL
    SELECT dataset, 'predicateTriples', count(DISTINCT predicate) FROM t GROUP BY dataset
    UNION ALL
    SELECT dataset, 'predicateSubjects', count(DISTINCT predicate) FROM t GROUP BY dataset
    UNION ALL
    SELECT dataset, 'predicateObjects', count(DISTINCT predicate)
    FROM t WHERE predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' GROUP BY dataset
),
fields AS (
    SELECT unnest([
        'countConceptsPLD', 'countPropertiesPLD', 'numEntities', 'bNodesObject', 'bNodesSubject',
        'datatypes', 'languages', 'outgoingLinks', 'incomingLinks', 'rdfsLabel', 'literalsWithType',
        'literalsWithoutType', 'vocabularies', 'sameAsLink', 'owlSameas', 'avgLengthLiterals',
        'typedSubject', 'untypedSubject', 'triplesEntity', 'subjectPredicates', 'subjectObject',
        'subjectCount', 'objectCount', 'predicateTriples', 'predicateSubjects', 'predicateObjects',
        'subjectObjectRatio', 'subjectPredicateRatio', 'predicateObjectRatio', 'rarePredicate',
        'countTypedSubject', 'countTypingAssertions', 'countDatatypeRelationalAssertions',
        'countObjectRelationalAssertions', 'countBlankNodesAssertions']) AS field
)
SELECT ds.dataset, f.field,
       CAST(CASE WHEN f.field IN ('datatypes', 'languages', 'vocabularies', 'predicateTriples',
                                  'predicateSubjects', 'predicateObjects')
                 THEN coalesce(k.n, 0) ELSE 1 END AS BIGINT) AS n_rows
FROM ds
CROSS JOIN fields AS f
LEFT JOIN histogram_keys AS k ON k.dataset = ds.dataset AND k.field = f.field
