"""Personal data in whole texts, found from anchors.

One Aho-Corasick pass over a text stops at anchors: at-signs, plus signs, digits,
dots before a digit, schemes and identifier cues.  At each anchor a small parser
finds the borders of the address or number around it and checks it.  A parser
never looks back past the anchor or match before, so the work grows with the length
of the text, whatever it holds.

| kind | what is found |
| --- | --- |
| email | ASCII mail address |
| ip | four dotted numbers of at most 255 |
| card | 16 to 19 digits, single spaces or hyphens between them, that pass Luhn's check |
| phone | number with a plus sign and 8 to 15 digits |
| address | mail address with other letters, address with a user before the host, ``tel:`` number |
| account | number after a cue such as "IBAN", "account no." or "passport" |
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "address", "account")
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY_HOST = re.compile(r"(?:[^\W_](?:[\w-]{0,61}[^\W_])?\.)+[^\W\d_]{2,63}")
USER_AND_HOST = re.compile(r"[^\s/?#@<>\"']{1,256}@[\w.\[\]:-]+")
DIALLED_LINK = re.compile(r"tel:([0-9][().0-9-]{4,30}[0-9])")
CUE_END = re.compile(r"(?: ?(?:number|num|no|nr|id|code)\b\.?)?[ \t]?[:#=]?[ \t]?")
PART = re.compile(r"[ -]?([A-Za-z0-9]{1,35})")
CUES = ("iban", "account", "acct", "passport", "ssn", "social security", "tax id", "customer", "konto", "compte", "cuenta")
LONGEST_LOCAL = 64   # characters before the at-sign of a mail address
ACCOUNT_DIGITS = 5   # digits that an account number has at least
ACCOUNT_CHARS = 34   # characters that an account number has at most


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban(value: str) -> bool:
    """Whether the two check digits of an international account number hold."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _cased(c: str) -> bool:
    return c.lower() != c.upper()


def _any_mail(text: str, at: int, floor: int) -> tuple[int, int] | None:
    """A mail address with a letter that ASCII lacks, in scripts that have upper and lower case."""
    start = at
    while start > max(floor, at - LONGEST_LOCAL) and (text[start - 1] in LOCAL or _cased(text[start - 1])):
        start -= 1
    host = start < at and ANY_HOST.match(text, at + 1)
    return (start, host.end()) if host and not text[start:host.end()].isascii() else None


def _account(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The number that follows a cue.  A value in the form of an IBAN has to pass its check."""
    if (start and text[start - 1].isalnum()) or text[end:end + 1].isalnum():
        return None
    last, parts = CUE_END.match(text, end).end(), []
    while part := PART.match(text, last):
        bank = len(parts) == 1 and len(parts[0][1]) == len(part[1]) == 4 and part[1].isupper()  # letters in an IBAN
        if not (_digits(part[1]) or bank) or sum(len(p[1]) for p in parts) + len(part[1]) > ACCOUNT_CHARS:
            break  # a word, or more than one number
        parts.append(part)
        last = part.end()
    kept = "".join(p[1] for p in parts)
    if len(_digits(kept)) < ACCOUNT_DIGITS or text[last:last + 1].isalnum():
        return None
    if re.match("[A-Z]{2}[0-9]{2}", kept) and len(kept) >= 15 and not iban(kept):
        return None
    return parts[0].start(1), last


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words = {"@": "at", "+": "plus", "://": "scheme", "tel:": "tel"}
    words |= {d: "digit" for d in string.digits} | {"." + d: "dot" for d in string.digits}
    words |= {form: "cue" for cue in CUES for form in (cue, cue.upper(), cue.capitalize())}
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points, by kind in the order of ``KINDS``, then by start.

    Spans of one kind never overlap.  For the plain kinds they are those of a search
    from left to right for the longest form; a form that fails its check is passed over whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for a kind goes on
    past_at = past_dot = 0

    def add(kind: str, span: tuple[int, int] | None) -> None:
        if span and span[0] >= done[kind]:
            found[kind].append(span)
            done[kind] = span[1]

    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["card"]:
                chain = CHAIN.match(text, at)
                done["card"] = chain.end() if chain else at + 1
                if chain and 16 <= len(digits := _digits(chain[0])) <= 19 and luhn(digits):
                    found["card"].append(chain.span())
        elif anchor == "dot":
            floor = max(done["ip"], past_dot)
            start, past_dot = floor + len(text[floor:at].rstrip(string.digits)), at + 1
            dotted = floor <= start < at and DOTTED.match(text, start)
            if dotted:
                done["ip"] = dotted.end()
                if all((p := part.lstrip("0")) == "" or len(p) <= 3 and int(p) <= 255 for part in dotted[0].split(".")):
                    found["ip"].append(dotted.span())
        elif anchor == "at":
            floor = max(done["email"], past_at)
            start = floor + len(text[floor:at].rstrip(LOCAL))
            host = start < at and HOST.match(text, at + 1)
            add("email", (start, host.end()) if host else None)
            add("address", _any_mail(text, at, past_at))
            past_at = at + 1
        elif anchor == "plus":
            dialled = DIALLED.match(text, at)
            if dialled:
                done["phone"] = dialled.end()
                if 8 <= len(_digits(dialled[0])) <= 15:
                    found["phone"].append(dialled.span())
        elif anchor == "scheme":
            held = USER_AND_HOST.match(text, last + 1)
            name = len(text[max(0, at - 20):at]) - len(text[max(0, at - 20):at].rstrip(LOCAL))
            add("address", (at - name, held.end()) if held and name else None)
        elif anchor == "tel":
            dialled = DIALLED_LINK.match(text, at)
            add("address", dialled.span() if dialled and 6 <= len(_digits(dialled[1])) <= 15 else None)
        else:
            add("account", _account(text, at, last + 1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(text: Column) -> Column:
    """``kind, start, end`` of all personal data in a text, as an array; empty for null and empty texts."""
    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = _anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", anchors)]
                            for t in texts], kind)

    return spans(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN]
    return found.select("doc_id", *counts, F.sha2(text(of(*PLAIN)), 256).alias("base_sha256"),
                        text(F.col("found")).alias("spans"))
