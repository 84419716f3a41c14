"""Rules that reject documents which don't look like text of any language in the table.

Each language has a reference: the mean share of character classes and of its common words over all its
documents. The common words are those that most of its documents use. A document's own shares are compared
with every reference by Jensen-Shannon distance; one that is far from all of them is markup, shouting, a word
list or noise. The fewer words a text has, the less steady are its shares of common words, and the more may
they differ. Two plain rules come first: too few words, and too much repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphlens.llm.columns import let
from graphlens.session import work_folder

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"[A-ZÀ-Þ]"

# Common words of each language, and the documents it needs for a steady reference.
COMMON_WORDS, REFERENCE_DOCS = 5, 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Jensen-Shannon distance (0 to 1) of characters beyond which a text is rejected, and the words from which texts
# are compared.
MAX_CHARACTER_DISTANCE, COMPARED_WORDS = 0.25, 50
# The same for common words: a steady part and one that shrinks with the root of the number of words, as chance
# does. A text without any common word lies just beyond the most.
WORD_DISTANCE, WORD_CHANCE, MAX_WORD_DISTANCE = 0.08, 2.0, 0.235


def shares(counts: Column, total: Column) -> Column:
    """The counts and what is left of the total, each as a share of it."""
    left = lambda c: total - F.aggregate(c, F.lit(0), lambda a, b: a + b)
    return let(counts, lambda c: F.transform(F.concat(c, F.array(left(c))), lambda n: n / F.greatest(total, F.lit(1))))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice in the text.

    Windows are compared by their hashes. Once these are sorted, equal ones are neighbours; the places of
    those that have a twin, sorted again, tell how many words they cover together.
    """
    window = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    place = lambda h, i: F.struct(h.alias("hash"), i.alias("at"))
    same = lambda s, w, i: F.coalesce(F.get(w, i)["hash"] == s["hash"], F.lit(False))
    twins = lambda w: F.filter(w, lambda s, i: same(s, w, i + 1) | ((i > 0) & same(s, w, i - 1)))
    starts = lambda w: F.sort_array(F.transform(twins(w), lambda s: s["at"]))
    step = lambda a: F.transform(a, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - at, F.lit(3))))
    covered = lambda a: F.aggregate(step(a), F.lit(0), lambda x, y: x + y)
    count = lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        let(F.sort_array(F.transform(hashes, place)), lambda w: let(starts(w), covered)),
    ).otherwise(0)
    return let(F.slice(window, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), count)


def words_of(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def languages(docs: DataFrame) -> dict[str, list[str]]:
    """The common words of each language that has enough documents, those in most documents first.

    Documents too short for any comparison don't count.
    """
    words = docs.where(F.col("lang").isNotNull()).select("lang", words_of(F.col("text")).alias("words"))
    words = words.where(F.size("words") >= COMPARED_WORDS)
    # The empty word stands in every document once, so its count is that of the documents.
    used = words.select("lang", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), "words"))).alias("word"))
    counts = used.groupBy("lang", "word").count().where((F.col("word") == "") | F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("word") != "", F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS + 1)
    found: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "rank").collect():
        if row["word"]:
            if row["lang"] in found:
                found[row["lang"]].append(row["word"])
        elif row["count"] >= REFERENCE_DOCS:
            found[row["lang"]] = []
    return found


def common_words(words: Column, common: list[str]) -> Column:
    """How often each of the ``common`` words occurs.

    Only words short enough are looked at. They are joined with two spaces between them, so that neighbours
    don't share one, and searched as text: what is gone after a word's removal tells its count.
    """
    sizes = [len(w.encode()) for w in common]
    longest = max(sizes, default=0)
    gone = lambda t, w: F.octet_length(t) - F.octet_length(F.replace(t, F.lit(f" {w} "), F.lit("")))
    short = F.filter(words, lambda w: F.octet_length(w) <= longest)
    joined = F.concat(F.lit(" "), F.array_join(short, "  "), F.lit(" "))
    return let(joined, lambda t: F.array(*[(gone(t, w) / (n + 2)).cast("int") for w, n in zip(common, sizes, strict=True)]).cast("array<int>"))


def measure(docs: DataFrame, carried: list[str], common: list[str]) -> DataFrame:
    """Counts and shares of every text, beside ``row`` with the carried columns; each text is read once.

    The result is written to the shared work folder, because the references need all documents before the
    first one can be judged.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    in_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        common_words(w, common).alias("common"),
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        "lang",
        let(words_of(text), in_words).alias("of"),
        let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).alias("n_dup_lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit(CAPITAL)).alias("capitals"),
        F.length(text).alias("chars"),
        F.octet_length(text).alias("bytes"),
    )
    # Letters beyond ASCII are seen through their extra bytes.
    plain = F.col("of.word_chars") - F.col("n_symbols") - F.col("capitals")
    accents = F.greatest(F.lit(0), F.least(F.col("bytes") - F.col("chars"), plain))
    classes = F.array("capitals", "n_symbols", F.col("chars") - F.col("of.word_chars"), accents)
    measured = rows.select(
        "row",
        "lang",
        "of.n_words",
        "of.word_chars",
        "n_symbols",
        "n_dup_lines",
        "of.n_repeat_words",
        shares(classes, F.col("chars")).alias("characters_share"),
        F.col("of.common").alias("common"),
    )
    path = work_folder(docs.sparkSession, "quality")
    measured.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def words_share(places: list[int]) -> Column:
    """The shares of the common words at these places, and of all other words."""
    return shares(F.array(*[F.get("common", F.lit(i)) for i in places]).cast("array<int>"), F.col("n_words"))


def language_references(measured: DataFrame, places: dict[str, list[int]]) -> list[dict[str, list[float]]]:
    """Mean shares over all documents of each language, whose common words stand at ``places``."""
    mean = lambda own, n: F.array(*[F.avg(F.get(own, F.lit(i))) for i in range(n)])
    # Languages may differ in their number of common words; the places beyond it stay null.
    own = F.coalesce(*[F.when(F.col("lang") == lang, words_share(at)) for lang, at in places.items()], F.lit(None))
    rows = measured.where(F.col("lang").isin(*places) & (F.col("n_words") >= COMPARED_WORDS))
    means = rows.select("lang", "characters_share", own.alias("words_share")).groupBy("lang").agg(
        mean(F.col("characters_share"), 5).alias("characters_share"),
        mean(F.col("words_share"), COMMON_WORDS + 1).alias("words_share"),
    )
    cut = lambda r: {**r.asDict(), "words_share": r["words_share"][: len(places[r["lang"]]) + 1]}
    return [cut(r) for r in means.orderBy("lang").collect()]


def divergence(own: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance between two lists of shares, with logarithms to base 2."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(own, F.array(*map(F.lit, reference)), lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_documents(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` and distances.

    ``row`` holds the carried columns of ``docs``, so they can't clash with the others. ``docs`` needs ``text``
    and ``lang``; a null text counts as empty and is rejected as too short. A text is compared with the
    references of all languages, and its nearest one counts, so a wrong language does no harm. Where the
    language is null or has too few documents for a reference, the distances are null and only the plain rules
    apply. Repeated rows are judged alike.
    """
    found = languages(docs)
    common = sorted({w for words in found.values() for w in words})
    places = {lang: [common.index(w) for w in words] for lang, words in found.items()}
    rows = measure(docs, carried, common)
    references = language_references(rows, places) if places else []
    known = F.col("lang").isin(*places)
    nearest = lambda each: F.when(known, F.array_min(F.array(*map(each, references)).cast("array<double>")))
    rows = rows.withColumn("character_distance", nearest(lambda r: divergence(F.col("characters_share"), r["characters_share"])))
    rows = rows.withColumn("word_distance", nearest(lambda r: divergence(words_share(places[r["lang"]]), r["words_share"])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = lambda name, most: F.coalesce((F.col("n_words") >= COMPARED_WORDS) & (F.col(name) > most), F.lit(False))
    chance = WORD_CHANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    most = F.least(F.lit(MAX_WORD_DISTANCE), WORD_DISTANCE + chance)
    foreign = strange("character_distance", F.lit(MAX_CHARACTER_DISTANCE)) | strange("word_distance", most)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~foreign)


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document, without its text."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_documents(docs, ["doc_id"]).select(
        "row.doc_id",
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged."""
    return judge_documents(docs, docs.columns).where("kept").select("row.*")
