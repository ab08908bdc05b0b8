"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

E-mail addresses, IP addresses, card numbers (Luhn) and international phone numbers are reported
wherever their pattern and check hold. Account numbers (IBAN) need their mod-97 check. Phone numbers
without a country code look like any other digits, so they count only near a word that speaks of
phoning. Every pattern walks a text once: none starts again inside a run of characters that it has
already turned down, so a very long run of digits or letters costs no more than prose.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ .-][0-9]{3,5}[ .-][0-9]{3,5}(?![0-9])")

#: The shortest account numbers have this many characters.
MIN_IBAN = 15

#: Words within CONTEXT characters of a span that make its kind likelier.
CONTEXT = 40
HINTS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|server|address|host", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobile", re.I),
    "iban": re.compile(r"iban|account|bank", re.I),
    "local_phone": re.compile(r"phone|\btel|call|fax|mobile", re.I),
}
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
HINT_SCORE = 0.2
#: Kinds beyond the first four are reported from this score on.
MIN_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Check digits of international bank account numbers, letters counting from A = 10."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def _emails(text: str):
    """Addresses from each @ outwards: the longest local part before it, a dotted host after it."""
    at, free = text.find("@"), 0
    while at >= 0:
        run = text[free:at]
        start = at - (len(run) - len(run.rstrip(_LOCAL_PART)))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _ibans(text: str):
    """Account numbers; where the words after one look like its last groups, it ends before them."""
    for m in _IBAN.finditer(text):
        number = m[0]
        while number and not mod97(number.replace(" ", "")):
            number = number.rpartition(" ")[0]
        if len(number) >= MIN_IBAN:
            yield m.start(), m.start() + len(number)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then kind; positions count code points, end exclusive."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    taken = sorted((start, end) for _, start, end in found)
    more = [("iban", *span) for span in _ibans(text)]
    more += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    scored = [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in found]
    for kind, start, end in sorted(more, key=lambda x: x[1]):
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if not (taken and taken[0][0] < end) and (score := _score(text, kind, start, end)) >= MIN_SCORE:
            scored.append((kind, start, end, score))
    return sorted(scored, key=lambda x: (x[1], KINDS.index(x[0])))


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    return round(BASE_SCORE[kind] + HINT_SCORE * bool(HINTS[kind].search(near)), 2)


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    keys = ("kind", "start", "end", "score")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([[dict(zip(keys, x)) for x in find_spans(t.as_py() or "")] for t in texts], kind)


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of each whole text; null and empty texts have an empty list."""
    return docs.select("doc_id", _spans("text").alias("spans"))
