"""Token counts against the tokenizer's own ids."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from layercake.llm.piece_counts import ANY, LATIN, LATIN_TEXT, SETTLED_TEXT, splitter, token_counts
from layercake.llm.tokens import byte_tokenizer, default_tokenizer

# Made-up odd texts: control strings, several scripts, white space of several kinds and signs in a row.
TEXTS = [None, "", " a  b ", "Don't stop, it's we'll...", "x<|endoftext|> y <|endoftext|><|endof", "é ́ İstanbul ΑΣ. ²³ ¼",
         "a\x0bb\x1cc\r\n\n    x ", "日本語 12345 a1b2 😀 ՘ ࢏", "-" * 3000, "the same", "the same", "long " * 9000]


def expected(tokenizer: str, text: str | None) -> int:
    return len(splitter(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids)


@given(st.text(st.sampled_from("aB's2²é.,́ \n\t \u0085\x1c <|日՘࢏"), max_size=30))
@settings(max_examples=300, deadline=None)
def test_pieces_make_up_the_text_and_its_tokens(text):
    cut = splitter(byte_tokenizer())
    pieces = cut.pieces(text)
    assert "".join(pieces) == text
    assert sum(cut.count(pieces)) == expected(byte_tokenizer(), text)


def test_patterns_cut_every_settled_character_as_the_tokenizer_does():
    """Each character beside a letter, a number and a sign, all in one text of lines."""
    cutter = splitter(byte_tokenizer()).tokenizer.pre_tokenizer
    for settled, pattern in ((LATIN_TEXT, LATIN), (SETTLED_TEXT, ANY)):
        chars = [c for c in map(chr, range(0x2B740)) if not 0xD800 <= ord(c) < 0xE000 and settled.fullmatch(c)]
        assert len(chars) > 500
        for at in range(0, len(chars), 5000):
            text = "a".join(f"{c}a1{c}1!{c}!" for c in chars[at:at + 5000])
            assert pattern.findall(text) == [text[a:b] for _, (a, b) in cutter.pre_tokenize_str(text)]


def test_counts_of_odd_rows(spark):
    rows = [(None if i == 3 else i % 7, text, "clash", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, n_tokens int").repartition(3)
    for tokenizer, common in ((byte_tokenizer(), 0), (byte_tokenizer(), 4), (byte_tokenizer(), 1000), (default_tokenizer(), 1)):
        want = Counter((i, len((text or "").encode()), expected(tokenizer, text)) for i, text, *_ in rows)
        assert Counter(map(tuple, token_counts(docs, tokenizer, common).collect())) == want


def test_no_rows(spark):
    got = token_counts(spark.createDataFrame([], "doc_id long, text string"), byte_tokenizer())
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"] and got.count() == 0
