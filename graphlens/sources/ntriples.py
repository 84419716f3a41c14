"""N-Triples ingest: scan files, parse lines into triples, quarantine bad lines.

A line is parsed with one anchored regular expression evaluated once per line:
``regexp_replace`` rewrites a matching line into its terms separated by NUL
characters, and ``split`` cuts them apart. The object term comes last, so a
literal may itself hold NUL characters. The quantifiers are possessive, so a
literal of hundreds of thousands of characters does not overflow the stack.

Everything here is a column expression; Catalyst keeps it inside whole-stage
code generation and pushes filters on ``file`` down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.functions.escapes import decode_literal, has_bad_escape
from graphlens.functions.terms import assertion_kind

_SEP = "\x00"
_IRI = r'<[^<>"\s\x00]*+>'
_BNODE = r"_:[^ \t\x00]*[^ \t.\x00]"
_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_TAG = r"[A-Za-z]++(?:-[A-Za-z0-9]++)*+"

# A statement: subject, predicate, object, '.', optional comment. Groups:
# 1 subject, 2 predicate, 3 IRI object, 4 blank object, 5 literal object,
# 6 datatype IRI, 7 language tag. IRIs and literals keep their delimiters so
# that an empty IRI or literal is told apart from an absent one.
STATEMENT_PATTERN = (
    r"(?s)^[ \t]*+(" + _IRI + "|" + _BNODE + r")[ \t]++(" + _IRI + r")[ \t]++"
    r"(?:(" + _IRI + r")|(" + _BNODE + r")(?=[ \t])|(" + _LITERAL + r")"
    r"(?:\^\^(" + _IRI + r")|@(" + _TAG + r"))?)"
    r"[ \t]*+\.[ \t]*+(?:#.*)?\z"
)
_REWRITE = _SEP + "$1" + _SEP + "$2" + _SEP + "$6" + _SEP + "$7" + _SEP + "$3$4$5"

# A blank line, or one whose first non-space character is '#'.
SKIP_PATTERN = r"(?s)^[ \t]*+(?:#.*)?\z"

# Suffixes of the compressed files that Spark's text source reads.
COMPRESSED = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)$"

STATUS_SKIPPED = "skipped"
STATUS_STATEMENT = "statement"
STATUS_REJECTED = "rejected"

TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """All N-Triples files under a folder, plain or compressed, as ``file, line_no, value`` lines.

    ``file`` is the path below the folder without a compression suffix, as registries list it. Only a line
    feed ends a line. Spark's text source does not tell a line's place in its file, so ``line_no`` is null.
    One task reads a whole compressed file, so its lines are dealt out over many before they are parsed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # The path comes as a URI, in which a plus stands for itself.
    whole = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    below = F.substring(whole, F.instr(whole, root) + len(root), F.length(whole))
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    compressed = F.col("_metadata.file_name").rlike(COMPRESSED)
    plain, packed = (
        text.where(chosen).select(
            F.regexp_replace(below, COMPRESSED, "").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value"),
        )
        for chosen in (~compressed, compressed)
    )
    return plain.unionByName(packed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))


def strip_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def _unwrap(term: Column) -> Column:
    return term.substr(F.lit(2), F.length(term) - 2)


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every line; keep the input columns and add the parse result.

    Added columns: ``line`` (the value without one trailing CR), ``status``
    (skipped, statement or rejected), the six triple columns (null unless a
    statement), ``literal_raw`` (the literal as written between its quotes)
    and ``kind`` (the assertion kind of a statement).
    """
    line = strip_cr(F.col(value_col))
    staged = lines.withColumn("line", line).withColumn(
        "_m", F.regexp_replace(F.col("line"), F.lit(STATEMENT_PATTERN), F.lit(_REWRITE))
    )
    matched = F.col("_m").startswith(_SEP) & ~F.col("line").startswith(_SEP)
    staged = staged.withColumn(
        "_p", F.when(matched, F.split(F.col("_m").substr(F.lit(2), F.length("_m")), _SEP, 5))
    )
    s_raw, p_raw, dt_raw, tag, o_raw = (F.col("_p")[i] for i in range(5))
    object_kind = (
        F.when(o_raw.startswith("<"), F.lit("iri"))
        .when(o_raw.startswith("_:"), F.lit("bnode"))
        .when(o_raw.startswith('"'), F.lit("literal"))
    )
    literal_raw = F.when(object_kind == "literal", _unwrap(o_raw))
    staged = staged.select(
        *[F.col(c) for c in lines.columns],
        F.col("line"),
        F.when(o_raw.startswith("<") | o_raw.startswith('"'), _unwrap(o_raw)).otherwise(o_raw).alias("_obj"),
        F.when(s_raw.startswith("<"), _unwrap(s_raw)).otherwise(s_raw).alias("subject"),
        _unwrap(p_raw).alias("predicate"),
        object_kind.alias("object_kind"),
        F.when(dt_raw != "", _unwrap(dt_raw)).alias("datatype"),
        F.when(tag != "", tag).alias("lang"),
        literal_raw.alias("literal_raw"),
        F.col("_p").isNotNull().alias("_match"),
    )
    bad = F.coalesce(has_bad_escape(F.col("literal_raw")), F.lit(False))
    # A statement never looks like a blank or comment line, so the skip test
    # only runs on lines that did not match.
    status = (
        F.when(F.col("_match") & ~bad, F.lit(STATUS_STATEMENT))
        .when(F.col("line").rlike(SKIP_PATTERN), F.lit(STATUS_SKIPPED))
        .otherwise(F.lit(STATUS_REJECTED))
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == STATUS_STATEMENT
    obj = F.when(F.col("object_kind") == "literal", decode_literal(F.col("literal_raw"))).otherwise(F.col("_obj"))
    out = staged.select(
        *[F.col(c) for c in lines.columns],
        "line",
        "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("subject", "predicate")],
        F.when(ok, obj).alias("object"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("object_kind", "datatype", "lang", "literal_raw")],
    )
    out = out.withColumn("kind", F.when(ok, assertion_kind("subject", "object_kind", "predicate")))
    # Filters on the result (``status``, ``kind``) would otherwise be pushed
    # below these projections with the parse expressions copied into them,
    # so each line would be matched several times. Generated columns are a
    # boundary that filter pushdown does not cross.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def statements(parsed: DataFrame) -> DataFrame:
    """The parsed lines that are statements."""
    return parsed.where(F.col("status") == STATUS_STATEMENT)


def rejects(parsed: DataFrame) -> DataFrame:
    """The lines that are neither skipped nor statements."""
    return parsed.where(F.col("status") == STATUS_REJECTED)


def parse_triples(lines: DataFrame) -> DataFrame:
    """``file, line_no, subject, predicate, object, object_kind, datatype, lang`` per statement."""
    return statements(parse_lines(lines)).select("file", "line_no", *TRIPLE_COLUMNS)


def classify(lines: DataFrame) -> DataFrame:
    """``file, line_no, kind`` per statement."""
    return statements(parse_lines(lines)).select("file", "line_no", "kind")


def literal_split(lines: DataFrame) -> DataFrame:
    """Text, datatype and language of every literal object, on any subject."""
    st = statements(parse_lines(lines)).where(F.col("object_kind") == "literal")
    return st.select("file", "line_no", F.col("object").alias("text"), "datatype", "lang")


def escaped_literals(lines: DataFrame) -> DataFrame:
    """Literals written with a backslash: the raw text between the quotes and its decoding."""
    st = statements(parse_lines(lines)).where(F.col("literal_raw").contains("\\"))
    return st.select("file", "line_no", F.col("literal_raw").alias("raw"), F.col("object").alias("text"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, value`` of every malformed line, one trailing CR removed."""
    return rejects(parse_lines(lines)).select("file", "line_no", F.col("line").alias("value"))


def select_kind(lines: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    return statements(parse_lines(lines)).where(F.col("kind") == kind).select("file", "line_no", *columns)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: all lines, skipped, statements, rejected, and statements that repeat an earlier one."""
    parsed = parse_lines(lines)
    counts = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == STATUS_SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == STATUS_STATEMENT).alias("statements"),
        F.count_if(F.col("status") == STATUS_REJECTED).alias("rejected"),
    )
    distinct = (
        statements(parsed)
        .groupBy("file", *TRIPLE_COLUMNS)
        .agg(F.lit(1).alias("_one"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("distinct_statements"))
    )
    return counts.join(distinct, "file", "left").select(
        "file",
        "lines",
        "skipped",
        "statements",
        "rejected",
        (F.col("statements") - F.coalesce(F.col("distinct_statements"), F.lit(0))).alias("repeated"),
    )
