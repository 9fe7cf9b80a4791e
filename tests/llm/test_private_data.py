"""Spans against a brute-force search; all addresses and numbers are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from marketlens.llm import private_data as P

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a@b.c", "_d@e.f", "😀", "é", "1.2.3.4", "256.1.1.1", "001.2.3.4", ".5.6", "4111 1111 1111 1111", "4111-1111-1111-1112",
         "+1 (555) 123-4567", "+12", "@", "..", " ", "-", "x.y@z-1.co.uk", "+", "9" * 30, "a%b+c@d.e.", "\n"]


def valid(kind, match):
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, k in enumerate(FORMS) for m in re.finditer(FORMS[k], text) if valid(k, m[0])]
    return ",".join(s for _, _, s in sorted(found))


def test_base_spans_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", *("".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", P.listed(P.base_spans(P.whole_text())).alias("spans")).collect():
        assert row.spans == expected(texts[row.doc_id] or ""), texts[row.doc_id]


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 300_000, "1" * 300_000, "a@" + "b." * 100_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert docs.select(F.size(P.base_spans(P.whole_text())).alias("n")).agg(F.sum("n")).first()[0] == 1


def test_context_finds_an_identifier_without_the_usual_form(spark):
    known = [(i, f"Please call the office at +1 555 123-{4000 + i} today", "x") for i in range(20)]
    docs = spark.createDataFrame(known + [(99, "Please call the office at 555-123-9999 today", None), (None, None, None)],
                                 "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in P.find_private_data(docs).withColumn("clean", P.redacted(F.col("text"), F.col("spans"))).collect()}
    assert len(found) == 22
    assert found[0].clean == "Please call the office at <phone> today"
    assert found[None].spans == [] and found[None].clean is None
    assert all(len(r.base_spans) == 1 for i, r in found.items() if i is not None and i < 99)
    assert found[99].base_spans == [] and found[99].clean == "Please call the office at <phone> today"


def test_learned_identifiers_lead_to_new_patterns(spark):
    # Made-up numbers: the second place never holds one of the usual form.
    texts = [f"Please call the office at +1 555 123-{4000 + i} today" for i in range(60)]
    texts += [f"Please call the office at 555 123-{5000 + i} today" for i in range(8)]
    texts += [f"My desk has extension 555 123-{5000 + i} since May" for i in range(8)]
    texts += ["My desk has extension (555) 123-7777 since May"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = P.find_private_data(docs).withColumn("clean", P.redacted(F.col("text"), F.col("spans")))
    assert {r.clean for r in found.collect()} == {
        "Please call the office at <phone> today", "My desk has extension <phone> since May"}


def test_many_addresses_in_one_text_take_seconds(spark):
    text = "".join(f"write to user{i:06}@mail.example, " for i in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    (row,) = P.find_private_data(docs).select(F.size("spans").alias("n"), P.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert row.n == 40_000 and row.clean == "write to <email>, " * 40_000
    assert time.monotonic() - started < 40


def test_context_finds_short_and_local_addresses(spark):
    # Made-up addresses; the last two have no usual form.
    who = [*(f"user{i}@mail.example" for i in range(60)), "jane@intranet", "agent4711"]
    texts = [f"Please write to {w} today" for w in who] + ["Room 1234567 was free at noon", "Please write to everybody today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = P.find_private_data(docs).withColumn("clean", P.redacted(F.col("text"), F.col("spans")))
    assert {r.clean for r in found.collect()} == {"Please write to <email> today", *texts[-2:]}
