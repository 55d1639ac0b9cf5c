"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression. Each pattern is written so that the regular-expression
engine neither recurses nor rescans a run of characters, which keeps very long texts linear.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import id_and_text, match_spans

SPAN_TYPE = "array<struct<start:int,end:int>>"
CONTEXT = 40  # characters before a span that are searched for context words
BLOCK = 256  # characters; finding a place in a whole text would read all text before it


@dataclass(frozen=True)
class Kind:
    name: str
    screen: str  # a text that holds a match also matches this cheaper pattern
    pattern: str
    valid: Callable[[Column], Column]
    base_score: float
    context: str  # words nearby that make the reading likelier


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")


def _valid_card(match: Column) -> Column:
    number = _digits(match)
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _valid_iban(match: Column) -> Column:
    """The account number, its first four characters moved to the end, is 1 modulo 97."""
    text = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


# Characters of an account number by country; what follows it may look like more of it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_LENGTHS.items())

LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    # A run of address characters is entered at its start or where the last match ended.
    Kind("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write to|correo|courriel"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _valid_ip, 0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9][\x20-]?+[0-9][\x20-]?+[0-9][\x20-]?+[0-9]", r"[0-9](?:[\x20-]?+[0-9])++",
         _valid_card, 0.7, "card|credit|visa|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         _valid_phone, 0.6, r"phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", "[A-Z]{2}[0-9]{2}",
         rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
         _valid_iban, 0.8, "iban|bank|account|konto|compte|cuenta"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Valid matches of one kind as (start, end), in order; the end is exclusive."""
    valid = F.filter(match_spans(text, kind.pattern), lambda m: kind.valid(m["match"]))
    return F.when(text.rlike(kind.screen), F.transform(valid, lambda m: F.struct(m["start"], m["end"])))


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data per document: doc_id and ``findings``, an array of (kind, start, end, score).

    Positions count characters from 0. Findings are ordered by kind (email, ip, card, phone,
    iban), then start. Card numbers pass the Luhn check, account numbers the modulo-97 check,
    addresses have parts up to 255. The score starts at the kind's base and rises when a
    context word stands within 40 characters before the span; it never removes a finding.
    Null and empty texts have no findings. One row is returned per input row.
    """
    rows = id_and_text(docs, id_col, text_col)
    found = rows.select("doc_id", "text", *[_spans(F.col("text"), k).alias(k.name) for k in KINDS])
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    found = found.withColumn("blocks", F.when(F.coalesce(*[k.name for k in KINDS]).isNotNull(), blocks))

    def scored(kind: Kind) -> Column:
        def one(span: Column) -> Column:
            begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
            block = F.floor(begin / BLOCK).cast("int")
            around = F.concat_ws("", F.get("blocks", block), F.get("blocks", block + 1))
            near = F.lower(F.substring(around, begin % BLOCK + 1, span["start"] - begin))
            score = F.when(near.rlike(kind.context), kind.base_score + 0.1).otherwise(kind.base_score)
            return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"),
                            span["end"].alias("end"), score.cast("double").alias("score"))
        return F.transform(F.coalesce(F.col(kind.name), F.array().cast(SPAN_TYPE)), one)

    return found.select("doc_id", F.concat(*[scored(k) for k in KINDS]).alias("findings"))


def span_text(findings: Column) -> Column:
    """Findings written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def pii_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and a digest of the spans found in every document.

    ``base_sha256`` covers email, ip, card and phone spans; ``spans`` lists account numbers too.
    """
    found = find_pii(docs)
    base = F.filter("findings", lambda f: f["kind"] != "iban")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k.name).alias(f"n_{k.name}") for k in KINDS[:4]],
                        F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("findings")).alias("spans"), "findings")
