"""Vocabulary constants the statistics are defined over."""

# IRIs with a fixed meaning in the statistics.
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
# The types of IRIs and of plain literals that state none.
THING = "http://www.w3.org/2002/07/owl#Thing"
LITERAL = "http://www.w3.org/2000/01/rdf-schema#Literal"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Terms under this prefix take no subject role in the subject/predicate ratio
# and no object role in the predicate/object ratio.
EXCLUDED_PREFIX = "http://dbpedia.org/resource/"

# Language tags counted by the language histogram: exactly two letters a-z.
LANGUAGE_TAG_PATTERN = "^[a-z]{2}$"

# Namespace stubs that a bare host leaves behind; they are not vocabularies.
NAMESPACE_STUBS = ("http:/", "https:/")

BLANK_PREFIX = "_:"

KIND_BNODE = "bnode_triple"
KIND_DATATYPE = "dt_relational"
KIND_TYPING = "typing"
KIND_OBJECT = "object_relational"
KINDS = (KIND_TYPING, KIND_DATATYPE, KIND_OBJECT, KIND_BNODE)
