"""graphlens: a Spark-native profiler for RDF knowledge graphs.

It reads N-Triples lines, classifies every statement into one of four
assertion kinds and computes 35 statistics per dataset (entities, types,
literals, languages, vocabularies, links between datasets, node degrees and
predicate usage). Results come back as DataFrames, semicolon CSV tables or one
nested JSON profile per dataset.
"""

from graphlens.vocab import EXCLUDED_PREFIX, LABEL, SAME_AS, TYPE, XSD_STRING

__all__ = ["TYPE", "LABEL", "SAME_AS", "XSD_STRING", "EXCLUDED_PREFIX"]
