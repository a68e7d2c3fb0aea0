"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds at-signs, URL schemes and account cues; small parsers
widen each to the whole e-mail address, web address or account number and check
it. Network addresses, card and phone numbers have digits as anchors and are
matched by linear patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
# Words that announce an account number, in lower case.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WEB_REST = re.compile(r"(?:[^\s/@<>\"']+@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:/[^\s<>\"']*)?")
ACCOUNT_REST = re.compile(r"(?: ?(?:number|no|nr|id)\.?)? ?[:#=]? ?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,33}(?![A-Za-z0-9]))",
                          re.IGNORECASE)
# Characters of an account number in international form, by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("@", 1))
    for scheme in ("http://", "https://", "ftp://"):
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in ACCOUNT_CUES:
        for written in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(written, ("account", len(written)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """True if a digit string passes the Luhn check."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def iban(value: str) -> bool:
    """True if an account number in international form passes its mod-97 check."""
    turned = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def iban_end(text: str, start: int, limit: int) -> int:
    """Where the account number in international form at ``start`` ends, at most at ``limit``; 0 if there is none.

    The country gives its length; for other countries the longest that passes counts.
    """
    places = [place for place in range(start, limit) if text[place] != " "]
    value = "".join(text[place] for place in places).upper()
    size = IBAN_SIZES.get(value[:2])
    for length in [size] if size else range(len(value), 14, -1):
        if length <= len(value) and value[:length].isascii() and iban(value[:length]):
            end = places[length - 1] + 1
            if not (text[end:end + 1].isascii() and text[end:end + 1].isalnum()):
                return end
    return 0


def find_personal(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(kind index, start, end) of each finding, by kind, then start; positions are code points."""
    found = []
    email_end = url_end = account_end = 0
    for last, (anchor, length) in automaton.iter(text):
        if anchor == "@":
            start = last
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            domain = start < last and DOMAIN.match(text, last + 1)
            if domain:
                email_end = domain.end()
                found.append((0, start, email_end))
        elif anchor == "scheme":
            start, rest = last + 1 - length, WEB_REST.match(text, last + 1)
            if rest and start >= url_end:
                url_end = rest.end()
                found.append((4, start, url_end))
        else:
            rest = last >= account_end and ACCOUNT_REST.match(text, last + 1)
            if rest:
                start, end = rest.span(1)
                # "no" may begin a Norwegian number as well as mean "number".
                norwegian = text[start - 2:start].upper() == "NO" and iban_end(text, start - 2, end)
                if norwegian:
                    start, end = start - 2, norwegian
                elif not text[start].isdigit():
                    end = iban_end(text, start, end)
                if end:
                    account_end = end
                    found.append((5, start, end))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, match.start(), match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, match.start(), match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((3, match.start(), match.end()))
    return sorted(found)


def masked(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with each finding but web addresses replaced by its kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end in sorted((f for f in found if KINDS[f[0]] != "url"), key=lambda f: (f[1], -f[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = end
        elif end > at:
            at = end
    return "".join(parts) + text[at:] if parts else text


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        rows = [find_personal(text or "", automaton) for text in batch.column(1).to_pylist()]
        columns = [pa.array([[f[k] for f in row] for row in rows], pa.list_(pa.int32())) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "kind", "start", "end"])


def _mask(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        texts = [None if text is None else masked(text, find_personal(text, automaton))
                 for text in batch.column(at).to_pylist()]
        columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def scan_personal(docs: DataFrame) -> DataFrame:
    """doc_id and parallel arrays kind (index into KINDS), start and end, by kind, then start.

    Null and empty texts give empty arrays; repeated rows stay repeated.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scan, "doc_id long, kind array<int>, start array<int>, end array<int>"))


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns and null texts stay as they are."""
    at = docs.columns.index("text")
    return docs.mapInArrow(lambda batches: _mask(batches, at), docs.schema)


def personal_spans(spark, tables_dir: str) -> DataFrame:
    """Counts per kind, a digest of the pattern-defined kinds and all spans, for every document."""
    found = scan_personal(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.arrays_zip("kind", "start", "end"),
                        lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    base = F.size(F.filter("kind", lambda k: k < 4))

    def count(kind: str):
        return F.size(F.filter("kind", lambda k: k == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(F.concat_ws(",", F.slice(spans, 1, base)), 256).alias("base_sha256"),
                        F.concat_ws(",", spans).alias("spans"), count("url"), count("account"))
