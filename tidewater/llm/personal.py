"""Personal data in texts, found with Spark's own functions only.

Patterns propose spans, checksums confirm them, and words shortly before a span
raise its score. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT = 40      # characters before a span that are searched for context words


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the leftmost spans in linear time: repeats are possessive
    and no search starts inside a run that has just failed. ``score`` is the
    confidence without context; ``words`` before a span add 0.4 to it.
    """

    name: str
    hint: str            # cheap test that a text can hold a span at all
    pattern: str
    score: float
    words: str


KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server"),
    Kind("card", "[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", 0.6, "card|visa|master|amex|pay"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "[0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.8, "iban|account|bank"),
    Kind("ssn", "-", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "ssn|social security"),
)
LEAST_SCORE = 0.5


def _remainder_97(iban: Column) -> Column:
    """The remainder of an account number by 97, letters read as 10 to 35; 1 is valid."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _remainder_97(found) == 1
    return F.lit(True)


def _score(kind: Kind, gap: Column) -> Column:
    near = F.lower(F.right(gap, F.lit(CONTEXT)))
    return F.lit(kind.score) + F.when(near.rlike(kind.words), 0.4).otherwise(0.0)


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add what each pattern matches and the text between its matches."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast("array<string>")
    for kind in KINDS:
        possible = F.contains(value, F.lit(kind.hint)) if len(kind.hint) == 1 else value.rlike(kind.hint)
        docs = docs.withColumn(f"_found_{kind.name}", F.when(
            possible, F.regexp_extract_all(value, F.lit(kind.pattern), F.lit(0))).otherwise(none))
    return docs.withColumns({f"_gaps_{k.name}": F.when(
        F.size(f"_found_{k.name}") > 0, F.split(value, k.pattern, -1)).otherwise(none) for k in KINDS})


def _spans(kind: Kind) -> Column:
    found, gaps = F.col(f"_found_{kind.name}"), F.col(f"_gaps_{kind.name}")
    length = lambda texts, i: F.length(F.get(texts, i)).cast("long")
    starts = F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("starts")),
        lambda s, i: F.struct((s["at"] + length(gaps, i) + length(found, i)).alias("at"),
                              F.concat(s["starts"], F.array(s["at"] + length(gaps, i))).alias("starts")),
        lambda s: s["starts"])
    spans = F.transform(F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"), starts.alias("start")),
                        lambda x: F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"),
                                           (x["start"] + F.length(x["found"])).alias("end"),
                                           _score(kind, x["gap"]).alias("score"), x["found"].alias("text")))
    sure = F.filter(spans, lambda s: _confirmed(kind.name, s["text"]) & (s["score"] >= LEAST_SCORE))
    return F.when(F.size(found) > 0, F.transform(sure, lambda s: s.dropFields("text")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: spans (kind, start, end, score), by kind in the order of ``KINDS``, then start.

    Spans of one kind never overlap. A NULL or empty text has none. Other columns stay.
    """
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return _candidates(docs, text).select(*[docs[c] for c in docs.columns], F.concat(
        *[F.coalesce(_spans(k), none) for k in KINDS]).alias("personal_data"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after another, those with the longest spans first.
    NULL stays NULL; texts without personal data and other columns stay as they are.
    """
    columns = docs.columns
    for name in ("email", "iban", "phone", "card", "ip", "ssn"):
        kind = next(k for k in KINDS if k.name == name)
        found, gaps = F.col("_found"), F.split(F.col(text), kind.pattern, -1)
        possible = F.contains(F.col(text), F.lit(kind.hint)) if len(kind.hint) == 1 else F.col(text).rlike(kind.hint)
        sure = lambda x: _confirmed(name, x["found"]) & (_score(kind, x["gap"]) >= LEAST_SCORE)
        masked = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda x: F.concat(
            x["gap"], F.when(x["found"].isNull(), "").when(sure(x), f"[{name.upper()}]").otherwise(x["found"])))
        docs = (docs.withColumn("_found", F.when(possible, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
                .withColumn(text, F.when(F.size("_found") > 0, F.array_join(masked, "")).otherwise(F.col(text)))
                .select(*columns))
    return docs


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data in every document."""
    spans = F.col("personal_data")
    base = [k.name for k in KINDS[:4]]
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter(spans, lambda x: x["kind"].isin(base))), 256).alias("base_sha256"), listed(spans).alias("spans"))
