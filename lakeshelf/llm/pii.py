"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

The kinds of span:

* ``email``, ``ip``, ``card``, ``phone``: a pattern and, where there is one, a rule
  for its digits (parts up to 255, the Luhn checksum, 9 to 15 digits). These stand
  by themselves;
* ``iban``: an account number whose mod-97 checksum holds;
* ``local_phone``: 7 to 12 digits in groups, without a country code. Only digits
  with a word such as "phone" or "call" just before them score high enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings

BATCH_BYTES = 8 << 20
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")

# Each run of characters that could start a match is taken whole, match or not,
# so that long runs cost no more than their length. Group 1 tells a match.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9]((?:[\x20-]?[0-9])++)")
PHONE = re.compile(r"\+[0-9]([\x20().0-9-]+[0-9])")
# Only the first four characters are taken, so that another account number may start in group 1.
IBAN = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?=((?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b))")
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NOT_DIGITS = re.compile(r"[^0-9]+")

# Words before a number that make it a phone number, in the corpus's languages.
PHONE_WORDS = re.compile(r"(?i)\b(?:phone|call|tel|telephone|mobile|fax|telefon|anruf|téléphone|teléfono|móvil)\b")
CONTEXT_CHARS = 40
LOCAL_PHONE_SCORE, CONTEXT_SCORE, ACCEPTED_SCORE = 0.3, 0.5, 0.7


def luhn(digits: str) -> bool:
    """Whether the Luhn checksum of a card number holds."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the mod-97 checksum of an account number holds (letters count from A = 10)."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def account_end(found: str) -> int:
    """Where the account number at the start of ``found`` ends, 0 if there is none.

    Capitals and digits of the next words may follow it. The length usual in its country
    is tried first, then every end of a group from the last one back.
    """
    ends = [len(found), *(i for i in range(len(found) - 1, 11, -1) if found[i] == " ")]
    accounts = [(end, found[:end].replace(" ", "")) for end in ends]
    accounts.sort(key=lambda x: len(x[1]) != IBAN_LENGTHS.get(found[:2]))
    return next((end for end, account in accounts if 12 <= len(account) <= 34 and mod_97(account)), 0)


def local_phone_score(text: str, start: int) -> float:
    """How sure it is that digits at ``start`` are a phone number without a country code."""
    near = PHONE_WORDS.search(text, max(0, start - CONTEXT_CHARS), start)
    return LOCAL_PHONE_SCORE + (CONTEXT_SCORE if near else 0)


def apart(spans: list[tuple[int, int, str]], others: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that overlap none of the others."""
    others = sorted(others)
    starts, reach = [start for start, _, _ in others], [0, *accumulate((end for _, end, _ in others), max)]
    return [span for span in spans if reach[bisect_left(starts, span[1])] <= span[0]]


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then by the order of ``KINDS``."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text) if "." in text else ():
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    local = []
    for m in CARD.finditer(text):
        if len(m[0]) < 7:
            continue
        digits = NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
        elif 7 <= len(digits) <= 12 and local_phone_score(text, m.start()) >= ACCEPTED_SCORE:
            local.append((m.start(), m.end(), "local_phone"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    found += apart(local, found)
    read = 0
    for m in IBAN.finditer(text):
        if m.start() >= read and (length := account_end(m[0] + m[1])):
            read = m.start() + length
            found.append((m.start(), read, "iban"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each stretch of found data replaced by its first kind in brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("kind", StringType())]))
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)``: all personal data of every whole text, an empty list
    for clean, empty and NULL texts. One row per input row; other columns are not read."""
    schema = StructType([docs.schema[id_column], StructField("spans", SPANS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(text)]
                     for text in strings(batch[text_column])]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(spans, SPANS_ARROW)], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` masked; clean texts and NULLs stay as
    they are, and so do all rows and other columns."""

    @F.pandas_udf(StringType())
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text and mask(text, find_spans(text)))

    return docs.withColumn(text_column, masked(F.col(text_column)))
