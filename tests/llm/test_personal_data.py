"""Personal data against plain searches with regular expressions.  All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from zonestream.llm import personal_data as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checked(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")), "phone": 8 <= len(digits) <= 15,
            "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]


def plain_search(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if checked(kind, m[0])]


def test_plain_kinds_equal_regular_expressions():
    r, anchors = random.Random(4), P._anchors()
    for letters in ("a.@-1 ", "0123456789 -", "19.25 ", "+12() .-9", "aé@.b-é1", "4 0-", "1.2"):
        for n in [*range(1, 60), *[400] * 200]:
            text = "".join(r.choices(letters, k=n))
            assert [s for s in P.find_spans(text, anchors) if s[0] in P.PLAIN] == plain_search(text), text


def test_kinds_beyond_the_plain_ones():
    held = {"jörg.groß@bücher.example wrote": ["jörg.groß@bücher.example"], "see ftp://anna:pw@files.example/x": ["ftp://anna:pw@files.example"],
            "tel:030-1234567": ["tel:030-1234567"], "IBAN: DE89 3704 0044 0532 0130 00 is ours": ["DE89 3704 0044 0532 0130 00"],
            "IBAN GB82 WEST 1234 5698 7654 32.": ["GB82 WEST 1234 5698 7654 32"], "IBAN DE88 3704 0044 0532 0130 00": [],
            "Passport no. C01X00T47, issued": ["C01X00T47"], "my account of 12 March": [], "discount 1234567": [], "https://example.com/a@b": []}
    anchors = P._anchors()
    for text, spans in held.items():
        assert [text[a:b] for kind, a, b in P.find_spans(text, anchors) if kind not in P.PLAIN] == spans, text


def test_long_texts_take_time_in_proportion():
    anchors = P._anchors()
    for piece in ("1", "1.", "@", "a@", "+1 ", "1 ", "account ", "tel:", "a.b", "http://a@", "ä", "1-"):
        assert isinstance(P.find_spans(piece * 300_000, anchors), list)


def test_column_on_odd_rows(spark):
    texts = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "🙂 a@b.c", "x"), (3, "🙂 a@b.c", "x")], "id int, text string, found string")
    got = texts.select("*", P.personal_data(F.col("text")).alias("p")).collect()
    assert [[tuple(s) for s in r["p"]] for r in got] == [[], [], [("email", 2, 7)], [("email", 2, 7)]]
    assert texts.filter("false").select(P.personal_data(F.col("text"))).count() == 0


def test_document_report(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.c and +1 (555) 123-4567, account 1234567"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in P.document_personal_data(spark, str(tmp_path)).collect()}
    assert [got[1][c] for c in ("n_email", "n_ip", "n_card", "n_phone", "spans")] == [1, 0, 0, 1, "email:0:5,phone:10:27,account:37:44"]
    assert got[1]["base_sha256"] == hashlib.sha256(b"email:0:5,phone:10:27").hexdigest()
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
