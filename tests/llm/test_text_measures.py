"""Operators that judge one text at a time, against plain definitions.

All credentials, personal data and odd texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapmetrics.llm import bpe, compression, html_text, personal_data, secrets
from snapmetrics.llm.patterns import match_spans
from snapmetrics.llm.texts import measure_texts

SCHEMA = "doc_id long, text string, score double, spans string, found string"
ODD = [None, "", " ", "\n\n", "a", "a a a a", "ä€𝒳 　 \x00 x", "x" * 30_000, "one two\none two\n\none two"]


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "s", "f") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words_in_repeated_windows(words, size=8):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    hit = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            hit.update(range(i, i + size))
    return len(hit)


def test_compression_counts_match_definitions(spark):
    draw = random.Random(1)
    texts = ODD + [" ".join(draw.choice("abc") for _ in range(draw.randrange(60))) for _ in range(40)]
    texts += ["#a *b\t$c\n" * 3, "word\x0bnext\x0cthird\rfourth"]
    got = by_id(measure_texts(frame(spark, texts), compression.compression_verdict()))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = words_in_repeated_windows(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words))
        assert tuple(got[i])[1:7] == want, text
        assert not (got[i].base_failed and got[i].kept)


def test_compression_rejects_noise_and_repetition(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(800)]
    prose = " ".join(draw.choice(vocabulary) for _ in range(600))
    noise = " ".join(base64.b64encode(draw.randbytes(60)).decode() for _ in range(400))
    pattern = " ".join("tick" + "a" * (i % 97) for i in range(4000))
    got = by_id(measure_texts(frame(spark, [prose, noise, pattern]), compression.compression_verdict()))
    assert [got[i].kept for i in range(3)] == [True, False, False]


def test_encoded_data_is_rejected_in_long_texts_and_in_the_last_chunk(spark):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(800)]
    prose = lambda words: " ".join(draw.choice(vocabulary) for _ in range(words))
    encoded = lambda size: base64.b64encode(draw.randbytes(size * 3 // 4)).decode()
    texts = [f"{prose(1700)} {encoded(90_000)}", f"{prose(25)} {encoded(3000)}", f"{prose(700)} {encoded(3900)}", prose(1700)]
    got = by_id(measure_texts(frame(spark, texts), compression.compression_verdict()))
    assert [(got[i].base_failed, got[i].kept) for i in range(4)] == [(False, False)] * 3 + [(False, True)]


def tokenizer_definition():
    """A small byte-level tokenizer whose merges overlap and compete."""
    names = {b: c for c, b in bpe.byte_names().items()}
    merges = ["a b", "b c", "ab c", "a a", "aa a", "Ġ a", "c ab", "bc bc", "Ġa b", "Ã ¤"]
    tokens = [names[b] for b in range(256)] + [m.replace(" ", "") for m in merges]
    return {"version": "1.0", "truncation": None, "padding": None, "normalizer": None, "post_processor": None,
            "added_tokens": [{"id": len(tokens), "content": "<end>", "single_word": False, "lstrip": False,
                              "rstrip": False, "normalized": False, "special": True}],
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "decoder": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True},
            "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                      "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
                      "vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges}}


def test_automaton_encodes_like_merging(spark):
    definition, draw = tokenizer_definition(), random.Random(3)
    reference = Tokenizer.from_str(json.dumps(definition))
    texts = ODD + ["x<end>abc", "<end>", "it's 42  days\n"]
    texts += ["".join(draw.choice("aaabbc ä") for _ in range(draw.randrange(40))) for _ in range(400)]
    coded = by_id(bpe.encode_and_decode(frame(spark, texts), bpe.compile_automaton(definition)))
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[i].ids, "<u4").tolist() == ids, text
        assert coded[i].n_tokens == len(ids) and coded[i].decoded == (text or "")


def test_encoder_and_decoder_are_inverse(spark):
    automaton = bpe.compile_automaton(tokenizer_definition())
    docs = frame(spark, ["abcabc ä", None, ""])
    ids = docs.select("doc_id", bpe.token_encoder(spark, automaton)(docs.text)["ids"].alias("ids"))
    assert [r[0] for r in ids.orderBy("doc_id").select(bpe.token_decoder(spark, automaton)("ids")).collect()] == [
        "abcabc ä", "", ""]


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy shoes now</div>
<article><h1>Rain &amp; wind</h1><p>It   rained <b>all</b>
day.<script>var x = "</p>";</script><p>Caf&eacute;s stayed&nbsp;open &lt;late&gt;.<div class="comments"><p>First!</p></div></article>
<form>Name <input></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("page", [PAGE, PAGE.replace("article>", "div>")])
def test_article_text_is_found(spark, page):
    pages = frame(spark, [PAGE] * 5 + [page, None, "", "<p", "plain words", "<nav>" * 2000])
    extract = html_text.text_extractor(spark, html_text.fit_weights(pages, "text"))
    got = by_id(measure_texts(pages, extract))
    assert got[5].text == "Rain & wind\nIt rained all day.\nCafés stayed open <late>."
    assert got[5].n_chars == len(got[5].text)
    assert [got[i].text for i in (6, 7, 8, 9, 10)] == ["", "", "", "plain words", ""]


def fixed_secrets(text):
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         text, re.I | re.A)
    return sorted([(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_fixed_secrets_match_their_patterns(spark):
    draw = random.Random(4)
    pieces = ["password=", "Token: '", "api_key", "AKIA" + "Q" * 16, "0123456789abcdef" * 2, "𝒳", " ", ":", "abc123", "é"]
    texts = ODD + ["".join(draw.choice(pieces) for _ in range(draw.randrange(15))) for _ in range(200)]
    got = by_id(secrets.find_secrets(frame(spark, texts)))
    for i, text in enumerate(texts):
        spans = [(s.start, secrets.KINDS.index(s.kind), s.end) for s in got[i].spans if s.by_format]
        assert spans == fixed_secrets(text or ""), text


def test_weak_parts_are_reported_together_only(spark):
    value = "Zx81kQ07mPq2Lr93Tn46Vb58Wc10Yd72"
    texts = [f"account_id: jsmith {value}", f"nothing else {value}", "account_id: jsmith",
             f"account_id: jsmith {'far ' * 200}{value}",
             f"https://db.example.org login=ann {value}", "see https://db.example.org for more"]
    got = by_id(secrets.find_secrets(frame(spark, texts)))
    kinds = [{s.kind for s in got[i].spans} for i in range(6)]
    assert kinds == [{"identifier", "value"}, set(), set(), set(), {"endpoint", "identifier", "value"}, set()]


@pytest.mark.parametrize("length, gap", [(64, 150), (344, 20), (450, 190)])
def test_long_value_meets_a_later_identifier_at_any_offset(spark, length, gap):
    # The value and the account name are made up for this test.
    value = ("Zx81kQ07mPq2Lr93" * 30)[:length]
    texts = [" " * offset + value + " " * gap + "account_id: jsmith" for offset in range(0, 200, 3)]
    got = by_id(secrets.find_secrets(frame(spark, texts)))
    assert all([s.kind for s in got[i].spans] == ["value", "identifier"] for i in range(len(texts)))


def test_repeated_and_null_ids_keep_their_own_secrets(spark):
    rows = [(1, "secret=abcdef1"), (1, "none"), (None, "secret=abcdef1"), (None, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.spans) for r in found) == [0, 0, 1, 1]


def digits(text):
    return re.sub("[^0-9]", "", text)


def fixed_personal_data(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(rules)
                  for m in re.finditer(pattern, text) if good(m[0]))


def test_fixed_personal_data_matches_its_patterns():
    draw = random.Random(5)
    pieces = ["ann", "@", ".", "x-y", "10", "255", "+1", " ", "4539 1488 0343 6467", "(555)", "-", "0", "é", "%"]
    for text in [t or "" for t in ODD] + ["".join(draw.choice(pieces) for _ in range(draw.randrange(20))) for _ in range(4000)]:
        assert personal_data.format_spans(text) == [(a, b, k) for a, k, b in fixed_personal_data(text)], text


def test_random_field_adds_what_formats_miss(spark):
    texts = ["call (555) 201-7788 today", "write to ann.lee [at] mail [dot] org", "on 2024-03-10 we met", None]
    got = by_id(measure_texts(frame(spark, texts), personal_data.personal_data_finder()))
    assert [[(s.kind, texts[i][s.start:s.end]) for s in got[i].spans] for i in range(3)] == [
        [("phone", "(555) 201-7788")], [("email", "ann.lee [at] mail [dot] org")], []]
    masked = frame(spark, ["mail ann@example.org now"]).select(personal_data.personal_data_redactor()("text")["text"])
    assert masked.first()[0] == "mail [EMAIL] now"


def test_best_segmentation_equals_trying_all():
    weights = personal_data.trained_weights()
    for stretch in ("555-201-7788", "12 34 10.0.0.1"):
        borders, spans, rows = personal_data.lattice(stretch)
        scores = dict(zip(spans, rows @ weights.T))

        def best(at):
            if at == len(borders) - 1:
                return 0.0
            return max((row if j == i + 1 else row[:personal_data.OUTSIDE]).max() + best(j)
                       for (i, j), row in scores.items() if i == at)

        path = personal_data.best_path(len(borders) - 1, spans, rows @ weights.T)
        assert np.isclose(sum(scores[i, j][k] for i, j, k in path), best(0))


def test_articles_in_unusual_places_are_read():
    body = "<p>The river rose two metres in one night.</p><p>By noon the bridge was closed to all traffic.</p>"
    text = "The river rose two metres in one night.\nBy noon the bridge was closed to all traffic."
    menu = "<ul><li class='social'>Share<li>Home</ul>"
    pages = [f"<body>{menu}<div class='content has-sidebar'><article>{body}</article><aside>More</aside></div></body>",
             f"<body><form action='/'><main><article>{body}</article></main><button>Go</button></form></body>",
             f"<body><article><p class='notice'>We use cookies{body}</article><div class='comments'>"
             "<article>First of all readers to say so here!</article></div></body>",
             f"<body><div class='sidebar'>Top ten</div><div class='has-sidebar'>{body}</div></body>"]
    for page in pages:
        assert html_text.main_text(page, {"li": -1.0, "ul": -1.0, "p": 0.0}) == text


def test_matches_of_a_long_text_are_placed(spark):
    for n in (0, 1, 255, 256, 257, 30_000):
        text = "é" + "ab, " * n
        spans = frame(spark, [text]).select(match_spans(F.col("text"), "a(b)", 1).alias("s")).first().s
        assert [tuple(s) for s in spans] == [(m.start(), m.end(), "b") for m in re.finditer("ab", text)]


def test_national_phone_numbers_are_found():
    # Made-up numbers.
    weights = personal_data.trained_weights()
    for number in ("06 12 34 56 78", "020 7946 0958", "0171 2345678"):
        found = personal_data.find_personal_data([f"call {number} today"], weights)["spans"][0]
        assert [(s["kind"], s["start"], s["end"]) for s in found] == [("phone", 5, 5 + len(number))], number
    for plain in ("12 34 56 78 90", "2021-03-04", "1234 5678"):
        assert not personal_data.find_personal_data([f"read {plain} there"], weights)["spans"][0], plain
