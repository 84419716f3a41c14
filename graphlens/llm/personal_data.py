"""Personal data in whole texts, with a span classifier that learns from disagreeing rules.

Spans of a strict form (valid e-mail and network addresses, card numbers with a right check digit, full
phone numbers) always count. Looser candidates, such as numbers laid out like a card's, are uncertain. Three
labelers vote on every candidate: its form, a gazetteer of known prefixes and endings, and the text before it.
No truth is known, so expectation-maximisation estimates how reliable each labeler is for each kind from how they
agree over the whole corpus. The resulting beliefs train the classifier that decides on the uncertain candidates:
those count that it finds as likely as nearly all sure spans of their kind.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from graphlens.llm.columns import let
from graphlens.llm.spans import find_spans, listing, merge, running
from graphlens.session import work_folder

KINDS = ("email", "ip", "card", "phone")

NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
CALL = r"[\x20().0-9-]"
LOCAL = r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
AT, DOT = r"\x20?[(\[]at[)\]]\x20?", r"(?:\.|\x20?[(\[]dot[)\]]\x20?)"
# Of each search: the kind that it finds, a sign without which it is skipped, steps over other text, the match.
SEARCHES = (
    ("email", "@", rf"[^A-Za-z0-9._%+-]++|{NAME}++(?!@{HOST}++\.{HOST})", rf"{NAME}++@{HOST}++(?:\.{HOST}++)++"),
    ("ip", r"[0-9]\.[0-9]", r"[^0-9]++|[0-9]++(?!\.[0-9]++\.[0-9]++\.[0-9])", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9][\x20-]?[0-9]", r"[^0-9]++|[0-9](?![\x20-]?[0-9])", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9]", rf"[^+]++|\+(?![0-9]{CALL}+[0-9])", rf"\+[0-9]{CALL}+[0-9]"),
)
# Searches whose matches are never sure: numbers without a country, addresses written to mislead harvesters.
LOOSE = (
    ("email", r"[(\[]at[)\]]", rf"[^A-Za-z0-9._%+-]++|{NAME}++(?!{AT}{HOST}++{DOT}{HOST})", rf"{NAME}++{AT}{HOST}++(?:{DOT}{HOST}++)++"),
    ("phone", r"[0-9]{3}[.-][0-9]{4}", rf"[^(0-9]++|(?!{LOCAL})(?:\(|[0-9]++)", LOCAL),
)

# Usual layouts, known prefixes or endings, and words that announce each kind.
LAYOUT = {
    "email": r"^[A-Za-z][A-Za-z0-9._-]*@?",
    "ip": r"^[1-9]",
    "card": r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$",
    "phone": r"[0-9]{3}[\x20.-][0-9]{4}$",
}
GAZETTEER = {
    "email": r"(?:com|org|net|edu|gov|info|de|es|fr|uk)$",
    "ip": r"^(?:10|172|192|[1-9][0-9])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+1|\+33|\+34|\+44|\+49|\()",
}
# Words that announce something else, such as a version that looks like a network address.
OTHER = r"(?i)(?:version|release|build|order|invoice|isbn|serial|part|section|ref)[\x20.:#a-z]{0,12}$"
APART = r"(?:^|[\s:;,(\"'<\[])$"
ANNOUNCED = {
    "email": r"(?i)mail|contact|write to|correo",
    "ip": r"(?i)\bip\b|host|server|address",
    "card": r"(?i)card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"(?i)phone|\btel|call|mobile|fax|telefon",
}

# An uncertain candidate must score as high as this share of the sure spans of its kind do, and be likelier than not.
TRUSTED = 0.95
# The score asked of kinds without any sure span: a belief of 0.9.
ALONE = math.log(9)


def is_sure(kind: str, text: Column) -> Column:
    """Whether a match of the strict form is valid beyond its pattern."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda n: n.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def candidates(text: Column) -> Column:
    """All sure and uncertain spans of a text with the labelers' votes and the classifier's features."""

    def found(kind: str, sign: str, skip: str, match: str, strict: bool) -> Column:
        def describe(s: Column) -> Column:
            sure = is_sure(kind, s["text"]) if strict else F.lit(False)
            n_digits = F.length(F.regexp_replace(s["text"], "[^0-9]", ""))
            known, announced = s["text"].rlike(GAZETTEER[kind]), s["before"].rlike(ANNOUNCED[kind])
            in_place = announced | (s["before"].rlike(APART) & ~s["before"].rlike(OTHER))
            votes = [s["text"].rlike(LAYOUT[kind]), known, in_place, sure]
            features = [
                F.lit(kind),
                F.concat(F.lit(f"{kind} digits "), F.least(n_digits, F.lit(20))),
                F.concat(F.lit(f"{kind} in place "), in_place),
                F.concat(F.lit(f"{kind} known "), known),
                F.concat(F.lit(f"{kind} grouped "), s["text"].rlike(r"[\x20()-]")),
            ]
            return F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("order"),
                F.lit(kind).alias("kind"),
                s["end"].alias("end"),
                sure.alias("sure"),
                F.array(*votes).alias("votes"),
                F.array(*features).alias("features"),
                n_digits.alias("digits"),
            )

        spans = F.transform(find_spans(text, sign, skip, match), describe)
        if not strict:
            return spans
        return F.filter(spans, lambda s: s["sure"] | (F.lit(kind == "card") & s["digits"].between(13, 19)))

    return merge([found(*s, True) for s in SEARCHES] + [found(*s, False) for s in LOOSE])


def beliefs(patterns: list[Row], rounds: int = 50) -> list[float]:
    """How likely each pattern of votes marks personal data, by expectation-maximisation.

    Starting from the share of votes in favour, each round estimates how often every labeler votes for true
    and for false candidates, and from that the patterns anew. Counts stand for the candidates behind them.
    """
    belief = [sum(p["votes"]) / len(p["votes"]) for p in patterns]
    total = sum(p["count"] for p in patterns)
    for _ in range(rounds):
        true = sum(b * p["count"] for b, p in zip(belief, patterns, strict=True))
        sizes = (total - true, true)
        says = []
        for k in range(len(patterns[0]["votes"]) if patterns else 0):
            yes = [1.0, 1.0]
            for b, p in zip(belief, patterns, strict=True):
                yes[0] += p["votes"][k] * (1 - b) * p["count"]
                yes[1] += p["votes"][k] * b * p["count"]
            says.append([y / (n + 2) for y, n in zip(yes, sizes, strict=True)])
        for i, p in enumerate(patterns):
            odds = math.log((true + 1) / (total - true + 1))
            for (no, yes), vote in zip(says, p["votes"], strict=True):
                odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[i] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return belief


def train(patterns: list[Row], rounds: int = 400) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of a logistic span classifier, fitted to the beliefs, and the score that each kind asks for."""
    weights: dict[str, float] = defaultdict(float)
    limits = {}
    for kind in KINDS:
        own = [p for p in patterns if p["features"][0] == kind]
        total = sum(p["count"] for p in own)
        wanted = beliefs(own)
        for _ in range(rounds):
            slope: dict[str, float] = defaultdict(float)
            for p, belief in zip(own, wanted, strict=True):
                guess = 1 / (1 + math.exp(-sum(weights[f] for f in p["features"])))
                for f in p["features"]:
                    slope[f] += (belief - guess) * p["count"]
            for f, s in slope.items():
                weights[f] += 0.7 * s / total
        # The last vote says that a span is sure.
        scores = sorted(((sum(weights[f] for f in p["features"]), p["count"]) for p in own if p["votes"][-1]), reverse=True)
        left = TRUSTED * sum(n for _, n in scores)
        limits[kind] = ALONE
        for score, n in scores:
            if left > 0:
                limits[kind] = max(0.0, score)
            left -= n
    return dict(weights), limits


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, sure, spans`` for every row of ``docs(doc_id, text)``: the strict spans, and all that count.

    Spans are ``(start, order, kind, end, ...)`` in code points, end exclusive, by start and then kind. An
    uncertain candidate counts if the classifier believes in it and no sure span overlaps it. Null and empty
    texts have no spans; repeated rows are treated alike; an empty table gives an empty result. Candidates are
    written to the shared work folder, so that texts are searched once for training and for the decision.
    """
    path = work_folder(docs.sparkSession, "personal-data")
    docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("spans")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    spans = rows.select(F.explode("spans").alias("s")).select("s.votes", "s.features")
    # Votes and features take few values, so their combinations are few however many candidates there are.
    patterns = spans.groupBy("votes", "features").count().orderBy("votes", "features").collect()
    weights, limits = train(patterns)
    table = lambda values: F.create_map(*map(F.lit, chain.from_iterable(values.items() or [("", 0.0)])))
    score = lambda s: F.aggregate(s["features"], F.lit(0.0), lambda a, f: a + F.coalesce(F.try_element_at(table(weights), f), F.lit(0.0)))
    believed = lambda s: score(s) >= F.element_at(table(limits), s["kind"]) - 1e-9
    counting = F.filter("spans", lambda s: s["sure"] | believed(s))
    return rows.select("doc_id", F.filter("spans", lambda s: s["sure"]).alias("sure"), let(counting, without_overlaps).alias("spans"))


def without_overlaps(spans: Column) -> Column:
    """Sorted spans without the uncertain ones that a sure one overlaps."""
    furthest = running(F.transform(spans, lambda s: F.when(s["sure"], s["end"]).otherwise(0)), F.greatest)
    starts = F.transform(F.reverse(spans), lambda s: F.when(s["sure"], s["start"]).otherwise(2**31 - 1))
    nearest = F.reverse(running(starts, F.least))
    # An uncertain span adds nothing to its own place in either list.
    marked = F.zip_with(F.arrays_zip(spans.alias("span"), furthest.alias("end")), nearest, lambda s, start: F.struct(
        s["span"].alias("span"), (s["span"]["sure"] | ((s["end"] <= s["span"]["start"]) & (start >= s["span"]["end"]))).alias("free")
    ))
    return F.transform(F.filter(marked, lambda m: m["free"]), lambda m: m["span"])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the sure spans by kind, a digest of where they lie, and all spans listed."""
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listing(F.col("sure")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )
