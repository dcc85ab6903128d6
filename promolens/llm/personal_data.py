"""Personal data in texts, found with DataFrame functions alone.

Patterns propose spans, checksums and ranges confirm them, and words nearby adjust the
score. Spans of a strict form (base) always count; the others need a score of 1, which
weaker forms only reach when the words around them speak for it.

The patterns take what they can and give nothing back (`++`), and start a run of
characters only where it begins, so that long runs of letters or digits cost one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40
#: Kinds with context words have matches of 13 characters or more, so that three and the gaps between them fill NEARBY.
NEIGHBOURS = 3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    doubled = F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 checksum (ISO 7064)."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def small_parts(address: Column) -> Column:
    """Whether all parts of a dotted address are at most 255."""
    plain = F.transform(F.split(address, "[.]"), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return F.forall(plain, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    """`base` marks matches that always count, `score` values the others before `context` adds 0.5."""

    name: str
    pattern: str
    base: Callable[[Column], Column]
    score: Callable[[Column], Column]
    context: str = "(?!)"


def never(match: Column) -> Column:
    return F.lit(0.0)


def n_digits(match: Column) -> Column:
    return F.length(digits(match))


#: In the order in which spans are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), never),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", small_parts, never),
    Kind(
        "card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        lambda m: (n_digits(m) >= 16) & luhn(digits(m)), lambda m: F.when((n_digits(m) < 16) & luhn(digits(m)), 0.5).otherwise(0.0),
        r"(?i)\b(cards?|credits?|debits?|visas?|amex|mastercards?|karten?|cartes?|tarjetas?)\b",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: n_digits(m).between(8, 15), never),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        lambda m: F.lit(False), lambda m: F.when(mod97(m), 1.0).otherwise(0.0), r"(?i)\b(ibans?|accounts?|kontos?|konten|comptes?|cuentas?)\b",
    ),
)


def matches(text: Column, kind: Kind) -> Column:
    """All matches in order, each with the text before it (from the last match on) and after it."""
    gaps = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("before"), found.alias("match"), F.slice(gaps, 2, F.size(found)).alias("after"))


def scored(found: Column, kind: Kind) -> Column:
    """The matches in `found`, a column of `matches`, each with its score.

    Context words count within NEARBY characters of a match, also beyond its neighbours.
    """

    def near(item: Column, i: Column) -> Column:
        earlier = [part for k in range(NEIGHBOURS, 0, -1) for part in (F.right(F.get(found, i - k)["before"], F.lit(NEARBY)), F.get(found, i - k)["match"])]
        later = [part for k in range(1, NEIGHBOURS + 1) for part in (F.get(found, i + k)["match"], F.left(F.get(found, i + k)["after"], F.lit(NEARBY)))]
        before = F.concat_ws("", *earlier, F.right(item["before"], F.lit(NEARBY)))
        after = F.concat_ws("", F.left(item["after"], F.lit(NEARBY)), *later)
        return F.concat_ws(" ", F.right(before, F.lit(NEARBY)), F.left(after, F.lit(NEARBY)))

    def add(item: Column, i: Column) -> Column:
        own = kind.score(item["match"])
        score = F.when(kind.base(item["match"]), 1.0).when(own > 0, own + F.when(near(item, i).rlike(kind.context), 0.5).otherwise(0.0)).otherwise(0.0)
        return F.struct(item["before"].alias("before"), item["match"].alias("match"), score.alias("score"))

    return F.transform(found, add)


def spans_of(found: Column, kind: Kind) -> Column:
    """Accepted matches as (kind, start, end, base, score)."""
    empty = F.array().cast("array<struct<kind:string,start:long,end:long,base:boolean,score:double>>")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["match"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), kind.base(item["match"]).alias("base"), item["score"].alias("score"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    spans = F.aggregate(scored(found, kind), start, add, lambda state: state["spans"])
    return F.when(F.size(found) == 0, empty).otherwise(F.filter(spans, lambda s: s["score"] >= 1))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `spans`, an array of (kind, start, end, base, score) by kind and then start.

    Matches of one kind do not overlap; those of different kinds may. A null text has no
    spans. `docs` has no columns named spans or _found_<kind>.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_found_{k.name}": matches(whole, k) for k in KINDS})
    spans = F.concat(*(spans_of(F.col(f"_found_{k.name}"), k) for k in KINDS))
    return found.select(*docs.columns, spans.alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every accepted span in `text` by its kind in brackets, such as [EMAIL].

    Kinds are masked one after the other, longer forms first. A null text stays null.
    """
    for kind in sorted(KINDS, key=lambda k: ["email", "iban", "phone", "card", "ip"].index(k.name)):
        found = docs.withColumns({"_found": matches(F.col(text), kind), "_last": F.element_at(F.split(text, kind.pattern, -1), -1)})
        parts = F.transform(scored(F.col("_found"), kind), lambda m: F.concat(m["before"], F.when(m["score"] >= 1, f"[{kind.name.upper()}]").otherwise(m["match"])))
        masked = F.when(F.size("_found") > 0, F.concat(F.array_join(parts, ""), F.col("_last"))).otherwise(F.col(text))
        docs = found.withColumn(text, masked).select(*docs.columns)
    return docs
