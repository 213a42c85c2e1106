"""Find personal data in texts, with built-in functions only.

Regular expressions propose spans, checksums confirm them (Luhn for card numbers,
mod-97 for account numbers), and words nearby raise their score. Patterns that are
exact by themselves are reported whatever stands around them; weaker ones only
where a word nearby speaks for them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.spans import count_kind, find_spans, listed
from feedrecon.llm.tables import read_table

THRESHOLD = 0.5
NEARBY = 0.4  # what a word nearby adds to a score

# Characters of an international account number, by the countries that prescribe them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


class Kind(NamedTuple):
    """One kind of personal data: what proposes it, confirms it and speaks for it."""

    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    words: str


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def octets_fit(value: Column) -> Column:
    """Whether every dotted part is at most 255."""
    return F.forall(F.split(value, "[.]"), lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3) & F.forall(
        F.split(value, "[.]"), lambda x: F.coalesce(F.right(x, F.lit(4)).cast("int"), F.lit(0)) <= 255)


def luhn(value: Column) -> Column:
    """Whether 13 to 19 digits end with their Luhn check digit."""
    return F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value))


def mod_97(value: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97.

    The first four characters move to the end, and letters count as 10 to 35.
    """
    bare = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    code = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0),
                       lambda r, c: (r * F.when(c.rlike("[0-9]"), 10).otherwise(100) + code(c)) % 97)
    return F.length(bare).between(15, 34) & (rest == 1)


def account_pattern() -> str:
    """Account numbers of their country's length, in groups of four that a space may part.

    What follows a number, such as a bank code, a currency or a year, is not taken into it.
    """
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    numbers = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}"
                       for length, countries in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


# In listed order. A run of a pattern's first characters is entered at its start
# only, or where the last match ended: from inside it the same text would follow.
# That and the possessive repeats keep long runs linear and change no match.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  None, 0.6, "e?mail|contact|write"),
    "ip": Kind(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", octets_fit, 0.6, "address|hosts?|servers?"),
    "card": Kind(r"[0-9](?:[ -]?[0-9])++", luhn, 0.6, "cards?|visa|credit|payments?"),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(9, 15), 0.6, "(?:tele)?phone|tel|call"),
    "iban": Kind(account_pattern(), mod_97, 0.6, "iban|accounts?|bank"),
    "local_phone": Kind(r"(?<![0-9+.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
                        None, 0.2, "(?:tele|cell)?phone|tel|call|fax|mobile"),
    "social_security": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                            lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.2, "social|ssn|security"),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_spans(text: Column) -> Column:
    """array<struct<kind,start,end,value,score>> by kind in the order of KINDS, then by start."""
    def of(name: str, kind: Kind) -> Column:
        near = lambda s: F.lower(F.concat_ws(" ", s["before"], s["after"])).rlike(rf"\b(?:{kind.words})\b")
        scored = F.transform(
            find_spans(text, kind.pattern, kind.valid),
            lambda s: F.struct(F.lit(name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                               s["value"].alias("value"),
                               (kind.score + F.when(near(s), NEARBY).otherwise(0.0)).alias("score")))
        return scored if kind.score >= THRESHOLD else F.filter(scored, lambda s: s["score"] >= THRESHOLD)

    return F.concat(*(of(name, kind) for name, kind in KINDS.items()))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with a column of the spans of personal data in each text.

    Rows stay as they are, repeated ones too; a null or empty text has no spans, and
    a column that is already named ``into`` is replaced.
    """
    return docs.withColumn(into, personal_spans(F.col(text)))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of each exact kind, a digest of their places, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id", *(count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
