"""Personal data in texts: fixed formats, and identifiers that stand in the same contexts.

Formats (e-mail and IP addresses, card and phone numbers) are found by pattern
and checked. They are the seeds: words next to which mostly known identifiers
stand become patterns, and identifier-like tokens next to such words become
known in turn, for a few rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.llm.rows import ROW, located, saved

#: The kinds of spans in the order in which they are listed; the last is found by context.
KINDS = ["email", "ip", "card", "phone", "identifier"]
IDENTIFIER = KINDS.index("identifier")

_SPANS = "array<struct<start: int, kind: int, end: int>>"
_SEEDS = "array<struct<start: int, kind: int, end: int, token: string, before: string, after: string>>"
_MENTIONS = "array<struct<start: int, end: int, token: string, before: string, after: string>>"

# Possessive quantifiers and the conditions on what stands before keep long runs from being scanned again and again.
_LOCAL = "[A-Za-z0-9._%+-]"
_FORMATS = [
    ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    (None, r"[0-9](?:[\x20-]?[0-9])++"),
    ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A token that may be an identifier: long enough, and with some digits.
_TOKEN = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
LEAST_LENGTH = 8
LEAST_DIGITS = 4
#: A pattern counts if this share of its tokens is known, and at least so many distinct ones.
CONFIDENCE = 0.7
SUPPORT = 5
ROUNDS = 3


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    from_right = F.split(F.reverse(digits), "")

    def value(digit: Column, n: Column) -> Column:
        twice = digit.cast("int") * (n % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(F.filter(from_right, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _valid(kind: int, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.char_length(digits)
    return [
        F.lit(True),
        match.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        F.when(size.between(12, 19), _luhn(digits)).otherwise(False),
        size.between(9, 15),
    ][kind]


def _matches(text: Column, pattern: str) -> Column:
    """Every match with the text that lies between it and the matches before and after it."""
    gaps = F.split(text, pattern, -1)
    around = F.zip_with(gaps, F.slice(gaps, 2, 1 << 30), lambda gap, after: F.struct(gap.alias("gap"), after.alias("after")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(around, found, lambda a, match: F.struct(a["gap"].alias("gap"), a["after"].alias("after"), match.alias("match")))


def _placed(matches: Column, entry: Callable[[Column, Column, Column], Column], kind: str) -> Column:
    """An array of type `kind` with entry(match, start, end) of each match, without nulls; positions in characters."""
    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.char_length(match["gap"])
        end = begin + F.coalesce(F.char_length(match["match"]), F.lit(0))
        new = F.when(match["match"].isNotNull(), entry(match, begin, end))
        found = F.when(new.isNull(), state["found"]).otherwise(F.array_append(state["found"], new))
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), add, lambda s: s["found"])


def _context(match: Column) -> list[Column]:
    """The words before and after the word or words that a match is in."""
    before = F.regexp_extract(F.right(match["gap"], F.lit(80)), r"(\S+)\s+\S*$", 1)
    after = F.regexp_extract(F.left(match["after"], F.lit(80)), r"^\S*\s+(\S+)", 1)
    return [F.lower(before).alias("before"), F.lower(after).alias("after")]


def _seeds(text: Column, kind: int) -> Column:
    """Every span of one format, with its whole text as the token and the words around it."""
    sign, pattern = _FORMATS[kind]

    def span(match: Column, start: Column, end: Column) -> Column:
        return F.when(_valid(kind, match["match"]), F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lower(match["match"]).alias("token"), *_context(match)))

    possible = text.contains(sign) if sign else text.rlike("[0-9]")
    return F.when(possible, _placed(_matches(text, pattern), span, _SEEDS)).otherwise(F.array().cast(_SEEDS))


def _mentions(text: Column) -> Column:
    """Every token with a digit or an @, without outer punctuation, and the words before and after it."""
    def mention(match: Column, start: Column, end: Column) -> Column:
        begin = start + F.char_length(F.regexp_extract(match["match"], "^[^A-Za-z0-9]*", 0))
        token = F.regexp_replace(match["match"], "^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "")
        return F.struct(begin.alias("start"), (begin + F.char_length(token)).alias("end"), F.lower(token).alias("token"),
                        *_context(match))

    found = _placed(_matches(text, _TOKEN), mention, _MENTIONS)
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(_MENTIONS))


def _confident(mentions: DataFrame) -> DataFrame:
    """The tokens that are not known but stand in contexts of known ones."""
    words = F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")),
                    F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    graph = mentions.select("token", "known", F.inline(words)).where("word <> ''")
    graph = saved(graph.groupBy("token", "side", "word").agg(F.max("known").alias("known")), "context-graph")
    seeds = graph.groupBy("token").agg(F.max(F.col("known").cast("double")).alias("trust"))
    trust = seeds
    for _ in range(ROUNDS):
        patterns = graph.join(trust, "token").groupBy("side", "word").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("share"), F.count_if(F.col("trust") >= CONFIDENCE).alias("support"))
        patterns = patterns.where((F.col("share") >= CONFIDENCE) & (F.col("support") >= SUPPORT))
        reached = graph.join(patterns, ["side", "word"]).groupBy("token").agg(F.max("share").alias("share"))
        trust = seeds.join(reached, "token", "left").select("token", F.greatest("trust", "share").alias("trust"))
        trust = saved(trust, "context-trust")
    return trust.join(seeds.where("trust = 0").select("token"), "token", "left_semi").where(F.col("trust") >= CONFIDENCE)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ROW, formats and spans, one row for each row of docs.

    formats are the spans found by format, spans these and the identifiers found
    by context, both array<struct<start, kind, end>> in order of start and kind;
    positions count characters, end exclusive, and kind is a position in KINDS.
    Spans of different kinds may overlap, but identifiers overlap no format.
    Null texts have none. Other columns of docs are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    seeds = F.array_sort(F.flatten(F.array(*[_seeds(text, kind) for kind in range(IDENTIFIER)])))
    rows = saved(located(docs, F.col("doc_id"), seeds.alias("seeds"), _mentions(text).alias("mentions")), "personal-data")
    formats = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    rows = rows.withColumn("formats", formats)

    columns = [*ROW, "start", "end", "token", "before", "after"]
    others = rows.select(*ROW, "formats", F.inline("mentions"))
    known = F.exists("formats", lambda f: (f["start"] < F.col("end")) & (f["end"] > F.col("start")))
    digits = F.char_length(F.regexp_replace("token", "[^0-9]", ""))
    likely = (F.char_length("token") >= LEAST_LENGTH) & (digits >= LEAST_DIGITS)
    others = others.where(likely & ~known).select(*columns, F.lit(False).alias("known"))
    seeds = rows.select(*ROW, F.inline("seeds")).select(*columns, F.lit(True).alias("known"))
    mentions = saved(seeds.union(others), "identifiers")
    found = mentions.where("not known").join(_confident(mentions), "token", "left_semi")
    span = F.struct("start", F.lit(IDENTIFIER).alias("kind"), "end")
    found = found.groupBy(*ROW).agg(F.collect_list(span).alias("identifiers"))
    spans = F.array_sort(F.concat("formats", F.coalesce("identifiers", F.array().cast(_SPANS))))
    return rows.drop("mentions", "seeds").join(found, ROW, "left").select("doc_id", *ROW, "formats", spans.alias("spans"))


def count(spans: str, kind: str) -> Column:
    """How many spans of one kind a column has."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: str) -> Column:
    """A column of spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
