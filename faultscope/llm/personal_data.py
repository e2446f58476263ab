"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table

# Characters around a span that are searched for context words.
CONTEXT = 60
# Spans that no checksum or range confirms count from this score on.
LEAST_SCORE = 0.5
# Characters of an account number (IBAN) by country, those included that use such numbers without being registered.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the leftmost non-overlapping matches. Possessive repeats keep matching linear and
    free of recursion; look-behinds stop a new match inside a run that has failed. ``hint`` is a short
    pattern without which a text has no match. ``certain`` kinds stay whatever their context.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    certain: bool = True


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         r"(?i)\b(?:e-?mail|contact|write to)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"(?i)\b(?:ip|host|server|address)\b"),
    # Runs of digits with single spaces or hyphens between them; only whole runs of 16 to 19 digits.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", r"[0-9][ -]?[0-9][ -]?[0-9]", 0.8,
         r"(?i)\b(?:card|visa|mastercard|credit|payment)\b"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.6, r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    # As long as the country's numbers are, so words and figures may follow.
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.8,
         r"(?i)\b(?:iban|bank|account)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", 0.3,
         r"(?i)\b(?:ssn|social security|tax id)\b", certain=False),
]


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum: every second digit from the right counts double."""
    places = F.split(F.reverse(digits), "")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + F.when(
        place % 2 == 1, F.get(places, place - 1).cast("int")).otherwise(
        F.get(places, place - 1).cast("int") * 2 - F.when(F.get(places, place - 1) > "4", 9).otherwise(0)))
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: country and check digits last, A = 10 ... Z = 35."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def confirmed(kind: str, value: Column) -> Column:
    """The checksum or range test of a kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return luhn(digits)
    if kind == "ip":
        # Long parts cannot be numbers up to 255 unless they start with zeros.
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod_97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def find_spans(docs: DataFrame, text_col: str, kind: Kind, name: str) -> DataFrame:
    """Add column ``name``: array of (kind, start, end, value, score) in text order, offsets in characters.

    Matches come without places, so these are summed up from the pieces of text between them.
    """
    matches, gaps = free_names([*docs.columns, name], "_matches", "_gaps")
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<string>")
    docs = docs.withColumn(matches, F.when(text.rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none))
    docs = docs.withColumn(gaps, F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1)).otherwise(none))
    pieces = F.arrays_zip(F.col(matches).alias("value"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(pieces, begin, place)["spans"], lambda span: confirmed(kind.name, span["value"]))

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT, F.lit(0))
        around = F.concat(F.substring(text, before + 1, span["start"] - before), F.lit(" "), F.substring(text, span["end"] + 1, F.lit(CONTEXT)))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), F.lit((1 - kind.score) / 2)).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"), score.alias("score"))

    found = F.transform(spans, scored)
    if not kind.certain:
        found = F.filter(found, lambda span: span["score"] >= LEAST_SCORE)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    return docs.withColumn(name, F.when(F.size(matches) > 0, found).otherwise(empty)).drop(matches, gaps)


def find_personal_data(docs: DataFrame, text_col: str = "text", name: str = "findings") -> DataFrame:
    """``docs`` with ``name``: all findings by kind as in ``KINDS``, then place.

    A finding has kind, start, end (exclusive, in characters), value and a score up to 1, which is higher
    with a word of its context nearby. NULL and empty texts have no findings. Every row is judged by
    itself, so repeated rows get equal findings. A column called ``name`` is replaced.
    """
    docs = docs.drop(name) if name != text_col else docs
    columns = free_names([*docs.columns, name], *[f"_{kind.name}" for kind in KINDS])
    found = docs
    for column, kind in zip(columns, KINDS, strict=True):
        found = find_spans(found, text_col, kind, column)
    return found.withColumn(name, F.concat(*columns)).drop(*columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    of = lambda kinds: F.filter("findings", lambda s: s["kind"].isin(kinds))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(base)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"), "findings")
