"""Personal data: patterns propose spans, checks confirm them, nearby words adjust the score.

Each pattern is written so that it reads a text once, however long its runs
of digits or letters are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "inner_card")
LEAST_SCORE = 0.5
#: Characters on each side of a span that are searched for words of its kind.
NEARBY = 40

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of a bank account number by country; other countries may have any length from 15 to 34.
IBAN_LENGTHS = {c: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for c in countries.split()}
IBAN_ENDS = {n: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (n - 4)) for n in range(15, 35)}
#: Lengths and beginnings of payment card numbers.
ISSUED = re.compile(r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11}|35[0-9]{14}"
                    r"|(?:5[1-5]|2[2-7])[0-9]{14}|(?:5[06-8]|6[0-9])[0-9]{10,17}")

#: Words that make a span of a kind more likely.
HINTS = {
    "email": re.compile(r"e-?mail|mail|contact|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|debit|tarjeta|carte|karte", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|handy", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
}
HINTS["inner_card"] = HINTS["card"]
#: Words that speak against a span of a kind.
DOUBTS = {"iban": re.compile(r"serial|part no|isbn|sku", re.I)}


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, at)
        at = text.find("@", max(done, at + 1))


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in IBAN.finditer(text):
        known = IBAN_LENGTHS.get(m[1])
        for n in [known] if known else range(34, 14, -1):
            end = IBAN_ENDS[n].match(text, m.end()) if m.start() >= done else None
            if end and passes_mod97(text[m.start():end.end()].replace(" ", "")):
                done = end.end()
                yield m.start(), done
                break


def _inner_cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers among the groups of a run of digits that is none as a whole, such as one with its expiry date behind it."""
    groups = [m.span() for m in re.compile("[0-9]+").finditer(text, start, end)]
    i = 0
    while i < len(groups):
        number, last = "", None
        for j in range(i, len(groups)):
            a, b = groups[j]
            if len(number) + b - a > 19:
                break
            number += text[a:b]
            if ISSUED.fullmatch(number) and passes_luhn(number):
                last = j
        if last is None:
            i += 1
        else:
            yield groups[i][0], groups[last][1]
            i = last + 1


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` of every span, in code points, end exclusive.

    A pattern's match that fails its check is dropped and the search goes on
    behind it; card numbers within a dropped run of digits are of a kind of
    their own, ``inner_card``.  Spans of different kinds may overlap.
    """
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        number = _digits(m[0])
        if 12 <= len(number) <= 19 and passes_luhn(number):
            found.append((*m.span(), "card"))
        elif len(number) > 12:
            found += [(a, b, "inner_card") for a, b in _inner_cards(text, *m.span())]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [(a, b, "iban") for a, b in _ibans(text)]
    scored = []
    for start, end, kind in found:
        around = text[max(0, start - NEARBY):start] + "\n" + text[end:end + NEARBY]
        score = 0.7 + 0.2 * bool(HINTS[kind].search(around)) - 0.3 * bool(kind in DOUBTS and DOUBTS[kind].search(around))
        if score >= LEAST_SCORE:
            scored.append((start, end, kind, round(score, 2)))
    return sorted(scored, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str) -> str:
    """The text with each span replaced by its kind; spans that overlap become one, named after the first."""
    out, done = [], 0
    for start, end, kind, _ in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind.removeprefix('inner_').upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def span_report(docs: DataFrame, base=("email", "ip", "card", "phone")) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of their spans, and all spans.

    Null and empty texts have no spans: counts of 0, an empty list and its digest.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in base),
                        ("base_sha256", pa.string()), ("spans", pa.string()), ("scores", pa.list_(pa.float64()))])

    def report(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spans = find_spans(text.as_py() or "")
                own = [s for s in spans if s[2] in base]
                rows.append((doc_id, *(sum(s[2] == k for s in own) for k in base),
                             hashlib.sha256(_listed(own).encode()).hexdigest(), _listed(spans), [s[3] for s in spans]))
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ddl = ("doc_id bigint, " + "".join(f"n_{k} bigint, " for k in base)
           + "base_sha256 string, spans string, scores array<double>")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(report, ddl)


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked and ``n_chars`` counted anew; other columns stay."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
