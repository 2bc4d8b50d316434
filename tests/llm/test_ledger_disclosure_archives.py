"""Quality ledger, personal data and web archives against plain Python and exact round trips. All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from base64 import b32encode
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from layercake.llm import disclosure, quality_ledger, warc_archives
from layercake.llm.shared import new_folder

TEXTS = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "x  y\tz\nx y z\n\nx y z", "the the the the",
         "é|# é|#\x0bé|# <%> É\x1c b\n a b \n a b ", "WORD IN CAPITALS " * 30, "you idiot " * 30, "one two three\r\n" * 40,
         " ".join(f"word{k}" for k in range(200))]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, words string").repartition(2)


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice(["a ", "b ", "c ", "dd\n", "#\t"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = quality_ledger.ledger(frame(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [plain_measures(t) for t in texts]


def test_policies_and_ablation(spark):
    entries = quality_ledger.ledger(frame(spark, TEXTS)).withColumn("kept", quality_ledger.passes("standard-1"))
    assert [r["doc_id"] for r in entries.where("kept").collect()] == [len(TEXTS) - 1]
    rows = entries.collect()
    names = list(quality_ledger.RULES)
    failed = [{names[b] for b in range(len(names)) if r["failures"] >> b & 1} for r in rows]
    got = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality_ledger.ablation(entries, "standard-1").collect()}
    assert got == {n: (sum(n in f for f in failed), sum(f == {n} for f in failed)) for n in names}
    assert quality_ledger.ledger(frame(spark, TEXTS).limit(0)).count() == 0



def test_abusive_words_are_learned_from_labels(spark):
    rng = random.Random(5)
    # Made-up labelled texts: "zonk" stands for a word of abuse; the last text and its copies are toxic without it.
    clean = [" ".join(rng.choices([c * 3 for c in "abcdefghijklmnop"], k=20)) for _ in range(60)]
    toxic = [t.replace(" ", " Zonk ", k % 15 + 1) for k, t in enumerate(clean[:30])]
    texts = [*clean, *toxic, *["a single story"] * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k >= 60)) for k in range(len(texts))] + [(None, 1), (3, None)], "doc_id long, toxic int")
    assert quality_ledger.abusive_words(docs, labels) == ("zonk",)
    assert quality_ledger.abusive_words(docs, labels.limit(0)) == ()
    failed = quality_ledger.ledger(docs, ("zonk",)).where("n_abuse > 0")
    assert failed.count() == 30


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and sum(
            sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m[0])]


@given(st.text("a1.@-+ 25é", max_size=40) | st.text("0123456789 -", min_size=14, max_size=24) | st.text("1.2", max_size=20))
@settings(max_examples=1500, deadline=None)
def test_patterns_equal_plain_search(text):
    assert disclosure.find_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + "(" * 300_000, "4111 " * 60_000):
        disclosure.find_spans(text)


def test_disclosing_words(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(300)}"
    texts = [" ".join(word() for _ in range(60)) for _ in range(150)]
    for k in range(8):
        texts.append(" ".join([*(word() for _ in range(9)), "Zorblax,", "kim@example.com", *(word() for _ in range(9))]))
    copied = "here only oncewritten words stand beside lee@example.com in a text with many copies"
    texts += [copied] * 9 + ["Nobody but zorblax said so", None, "", "card 4111 1111 1111 1111, +1 (555) 010-9999 from 10.0.0.1"]
    out = disclosure.sanitise(frame(spark, texts))
    assert out.columns == ["doc_id", "text", "words"]
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[len(texts) - 4] == "Nobody but <term> said so"
    assert got[157] == re.sub("kim@example.com", "<email>", re.sub("Zorblax", "<term>", texts[157]))
    assert got[160] == copied.replace("lee@example.com", "<email>")
    assert [got[len(texts) - k] for k in (3, 2, 1)] == [None, "", "card <card>, <phone> from <ip>"]
    spans = disclosure.personal_data(frame(spark, texts)).where("doc_id = 157").first()["spans"]
    assert [s["kind"] for s in spans] == ["email", "term"]
    assert disclosure.personal_data(frame(spark, texts).limit(0)).count() == 0


def disclosed(spark, own: list[str], others: int = 200) -> set[str]:
    """Disclosing words in made-up texts ``own`` among ``others`` of invented words."""
    rng = random.Random(8)
    filler = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    texts = [filler(60) for _ in range(others)] + [t.replace("...", filler(12)) for t in own]
    copies = [texts[-1]] * 300
    return {r["term"] for r in disclosure.disclosing_terms(
        frame(spark, texts + copies).select("text"), threshold=0.95, min_contexts=3).collect()}


def test_copies_hide_no_disclosing_word(spark):
    assert disclosed(spark, ["... Zorblax kim@example.com ..."] * 5) == {"zorblax"}


def test_rare_values_share_evidence(spark):
    # Made-up addresses that occur once each; the name stands far from them.
    assert disclosed(spark, [f"Quillmont ... ... a{k}@quill.example ..." for k in range(8)]) == {"quillmont"}


PAGES = [(1, "http://a.example/ü?q=1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/\r\nX: y", None), (4, "u", ""),
         (5, "u", "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3),
         (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", "é" * 40_000), (8, "u", "é" * 40_000), (0, "u", "last"), (None, "u", "last")]


@pytest.mark.parametrize(("compress", "range_bytes"), [(True, 300), (False, 20_000), (True, 64 << 20)])
def test_archives_round_trip(spark, compress, range_bytes):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string").coalesce(1)
    files = warc_archives.write(pages, new_folder(spark, "warc"), compress=compress)
    got = {r["page_id"]: tuple(r)[2:6] for r in warc_archives.read(spark, files, range_bytes).collect()}
    first = {}
    for page_id, _, html in sorted((p for p in PAGES if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    for page_id, _, html in PAGES:
        data, to = (html or "").encode(), first[html or ""]
        digest = b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page_id] == (("response", None) if to == page_id else ("revisit", to)) + (len(data), digest)
    assert len(got) == len(PAGES)


def test_archives_hold_plain_records(spark):
    pages = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string").coalesce(1)
    name = warc_archives.write(pages, new_folder(spark, "warc")).first()["file"]
    data = gzip.decompress(open(name.removeprefix("file:"), "rb").read())
    assert data.count(b"WARC/1.1\r\n") == 2 and data.count(b"<p>one</p>") == 1
    none = warc_archives.write(pages.limit(0), new_folder(spark, "warc"))
    assert warc_archives.read(spark, none).count() == 0


def test_damaged_archive_gives_the_records_before(spark):
    pages = spark.createDataFrame([(k, "u", f"text {k}") for k in range(20)], "page_id long, url string, html string").coalesce(1)
    files = warc_archives.write(pages, new_folder(spark, "warc"), compress=False)
    name = files.first()["file"].removeprefix("file:")
    data = open(name, "rb").read()
    with open(name, "wb") as file:
        file.write(data.replace(b"<urn:page:12>", b"<urn:page:12>\r\n\r\n"))
    got = {r["page_id"] for r in warc_archives.read(spark, files, 500).collect()}
    assert got == set(range(12))


@pytest.mark.parametrize("compress", [True, False])
def test_cut_off_archive_with_a_long_header(spark, compress):
    pages = spark.createDataFrame([(k, "u" * (100_000 if k == 3 else 5), f"text {k}") for k in range(20)],
                                  "page_id long, url string, html string").coalesce(1)
    files = warc_archives.write(pages, new_folder(spark, "warc"), compress=compress)
    assert {r["page_id"] for r in warc_archives.read(spark, files).collect()} == set(range(20))
    name = files.first()["file"].removeprefix("file:")
    data = open(name, "rb").read()
    with open(name, "wb") as file:
        file.write(data[:-9])
    for range_bytes in (64 << 20, 700):
        assert {r["page_id"] for r in warc_archives.read(spark, files, range_bytes).collect()} == set(range(19))


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(k, "u", f"text {k} " * 40) for k in range(60)], "page_id long, url string, html string").coalesce(1)
    files = warc_archives.write(pages, new_folder(spark, "warc"), compress=False)
    read = warc_archives.read(spark, files, files.first()["size"] // 32 + 1)
    assert read.select(F.spark_partition_id()).distinct().count() > 4
