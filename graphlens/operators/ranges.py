"""The range of each property's numbers and dates, and how many are malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

XSD = "http://www.w3.org/2001/XMLSchema#"
WHOLE = ("integer", "long", "int")
REAL = ("double", "float")
TIMES = ("date", "dateTime")
# Largest magnitude of the bounded whole numbers; the most negative value lies one further.
LARGEST = {"long": "9223372036854775807", "int": "2147483647"}

YEAR = r"(-?(?:[1-9][0-9]{3,}|0[0-9]{3}))-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
CLOCK = r"T(?:([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]+))?|24:00:00(?:\.0+)?)"
ZONE = r"(Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
FORMS = {
    **dict.fromkeys(WHOLE, r"[+-]?[0-9]+"),
    "decimal": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    **dict.fromkeys(REAL, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[Ee][+-]?[0-9]+)?|[+-]?INF|NaN"),
    "date": YEAR + ZONE,
    "dateTime": YEAR + CLOCK + ZONE,
}
# Years with more digits are valid but take no part in the range.
YEAR_DIGITS = 11

KEY = "struct<sign:int,size:double,digits:string>"


def _decimal_key(text: Column) -> Column:
    """A sortable key of a decimal number of any length: sign, digits before the point, then all digits."""
    before = F.regexp_replace(F.regexp_replace(text, r"\..*$", ""), "^[+-]?0*", "")
    after = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]*)$", 1), "0+$", "")
    digits = F.concat(before, after)
    sign = F.when(digits == "", 0).when(text.startswith("-"), -1).otherwise(1)
    # Of two negative numbers the one with larger digits is smaller; the mark puts a shorter one above.
    turned = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.struct(sign.alias("sign"), (sign * F.length(before)).cast("double").alias("size"), F.when(sign < 0, turned).otherwise(digits).alias("digits"))


def _real_key(text: Column, datatype: Column) -> Column:
    """The rounded value of a floating-point number; null for NaN. Both zeros are equal."""
    plain = F.replace(text, F.lit("INF"), F.lit("Infinity"))
    plain = F.when(text != "NaN", F.regexp_replace(plain, r"^\+", ""))
    value = F.when(datatype == "float", plain.try_cast("float").cast("double")).otherwise(plain.try_cast("double"))
    return F.when(value.isNotNull(), F.struct(F.lit(0).alias("sign"), (value + F.lit(0.0)).alias("size"), F.lit("").alias("digits")))


def _date_parts(text: Column) -> tuple[Column, Column, Column]:
    part = lambda group: F.regexp_extract(text, "^" + YEAR, group)
    return part(1), part(2).try_cast("int"), part(3).try_cast("int")


def _day_exists(text: Column) -> Column:
    """Whether the month has that day; leap years show in the last four digits, before year 0 too."""
    year, month, day = _date_parts(text)
    last = F.substring(year, -4, 4).try_cast("int")
    leap = (last % 4 == 0) & ((last % 100 != 0) | (last % 400 == 0))
    return day <= F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)


def _time_key(text: Column) -> Column:
    """Days since year 0 in UTC, then the seconds of the day with their fraction's digits."""
    year, month, day = _date_parts(text)
    clock = lambda group: F.coalesce(F.regexp_extract(text, CLOCK, group).try_cast("bigint"), F.lit(0))
    # Years that begin in March have the leap day at their end.
    y = F.when(F.length(year) <= YEAR_DIGITS, year.try_cast("bigint")) - F.when(month <= 2, 1).otherwise(0)
    leaps = F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400)
    days = y * 365 + leaps + F.floor((((month + 9) % 12) * 153 + 2) / 5) + day
    hours = F.when(text.contains("T24:"), 24).otherwise(clock(1))
    zone = F.regexp_extract(text, r"([+-][0-9]{2}:[0-9]{2})$", 1)
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    shift = F.coalesce(F.when(zone.startswith("-"), -minutes).otherwise(minutes), F.lit(0))
    seconds = days * 86400 + hours * 3600 + clock(2) * 60 + clock(3) - shift * 60
    fraction = F.regexp_replace(F.regexp_extract(text, CLOCK, 4), "0+$", "")
    rest = F.concat(F.lpad(F.pmod(seconds, F.lit(86400)).cast("string"), 5, "0"), fraction)
    return F.when(seconds.isNotNull(), F.struct(F.lit(0).alias("sign"), F.floor(seconds / 86400).cast("double").alias("size"), rest.alias("digits")))


def literal_ranges(triples: DataFrame) -> DataFrame:
    """``dataset_id, predicate, datatype, literals, invalid, lowest, highest`` of numbers and dates.

    Literals are checked against the lexical rules of XML Schema 1.1 and ordered by value, whatever their length.
    Of equal values the first text in code-point order stands for all. NaN is valid but never an end of the range;
    dates without a time zone are taken as UTC. Both ends are null where no value remains. Repeats count.
    """
    short = F.substring("datatype", len(XSD) + 1, 20)
    rows = triples.where(F.col("datatype").isin([XSD + name for name in FORMS]))
    # Equal literals are counted first, so each is checked once and a hot one is small.
    rows = rows.groupBy("dataset_id", "predicate", "datatype", "object").agg(F.count("*").alias("n"))
    rows = rows.withColumn("type", short)
    text = F.col("object")
    fits = F.lit(False)
    for name, form in FORMS.items():
        fits = F.when(F.col("type") == name, text.rlike(rf"\A(?:{form})\z")).otherwise(fits)
    numeric = _decimal_key(text)
    for name, largest in LARGEST.items():
        least = str(int(largest) + 1)
        inside = (numeric <= _decimal_key(F.lit(largest))) & (numeric >= _decimal_key(F.lit("-" + least)))
        fits = fits & ((F.col("type") != name) | inside)
    fits = fits & (~F.col("type").isin(*TIMES) | F.coalesce(_day_exists(text), F.lit(False)))
    key = F.when(F.col("type").isin(*REAL), _real_key(text, F.col("type")).cast(KEY))
    key = key.when(F.col("type").isin(*TIMES), _time_key(text).cast(KEY)).otherwise(numeric.cast(KEY))
    rows = rows.withColumn("valid", fits).withColumn("key", F.when(F.col("valid"), key))
    # The smallest text of each value comes first, so both ends are plain minima and maxima.
    values = rows.groupBy("dataset_id", "predicate", "datatype", "key").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("valid"), 0).otherwise(F.col("n"))).alias("bad"), F.min("object").alias("object")
    )
    return values.groupBy("dataset_id", "predicate", "datatype").agg(
        F.sum("n").alias("literals"),
        F.sum("bad").alias("invalid"),
        F.min_by("object", "key").alias("lowest"),
        F.max_by("object", "key").alias("highest"),
    )
