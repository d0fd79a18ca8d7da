"""Tokens, packing, languages and personal data; all texts here are made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.byte_pairs import Lexicon, build_lexicon, decode_documents, encode_documents
from vitrine.llm.language import UNKNOWN, CrossParser, fit_languages, identified, suffix_automaton
from vitrine.llm.packing import pack, pack_documents
from vitrine.llm.personal_data import find_personal, find_plain, mask_personal, masked, personal_spans
from vitrine.llm.queries import document_languages, tokenizer_file

ODD = [None, "", " ", "  two  spaces \n\n", "it's 3.14 <|endoftext|><|endoftext|> <|endoftex", "naïve 漢字 🙂‍↔️ ​\x00", "a" * 5000, "é́" * 300,
       "\r\n\t x y　", "ab12cd ٣٤ ½ !?!?", "don't DON'T 's"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join("".join(rng.choices("etaoin é", k=5)) for _ in range(rng.randint(1, 3000))) for _ in range(30)]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, "clash")], "doc_id long, text string, ids string")


def test_the_lexicon_knows_its_words_and_no_others(tmp_path):
    words = {w.encode(): bytes([i, i]) for i, w in enumerate(["", "tap", "taps", "top", "tops", "stop", "é", "tap taps"])}
    path = tmp_path / "words"
    path.write_bytes(build_lexicon(words.items()))
    lexicon = Lexicon(str(path))
    assert {w: lexicon.find(w) for w in words} == words
    assert [lexicon.find(w) for w in (b"ta", b"tapss", b"s", b"\xc3", b"x")] == [None] * 5


def test_ids_and_texts_equal_the_tokenizers_library(docs):
    library = Tokenizer.from_file(tokenizer_file())
    for lexicon_size in (50_000, 3):
        for row in decode_documents(encode_documents(docs, tokenizer_file(), lexicon_size), tokenizer_file()).join(docs.select("doc_id", F.col("text").alias("source")).distinct(), "doc_id").collect():
            ids = library.encode(row.source or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.text == library.decode(ids, skip_special_tokens=False) == (row.source or "")


def test_very_long_runs_of_blanks_are_encoded(spark):
    library = Tokenizer.from_file(tokenizer_file())
    texts = ["so" + " " * 1_200_000 + "long <|endoftext|>", "\n" * 1_200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: library.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encode_documents(rows, tokenizer_file()).collect()} == expected
    packed = defaultdict(list)
    for r in sorted(pack_documents(rows, tokenizer_file()).collect(), key=lambda r: (r.doc_id, r.start)):
        packed[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert packed == {i: [*ids, 1] for i, ids in expected.items()}


def _check_sequences(pieces, window):
    """Pieces (sequence, offset, length) fill their sequences without gaps; returns tokens and padding."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    tokens = padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= window
        tokens += end
        padding += 0 if end & (end - 1) == 0 else window - end
    return tokens, padding


def test_packing_places_every_token_once():
    rng = np.random.default_rng(2)
    for lengths in ([1], [64] * 40, [63, 1, 64, 200], rng.integers(1, 300, 500), rng.geometric(0.05, 2000), [5000], [3] * 7):
        pieces = pack(np.array(lengths), 64)
        assert _check_sequences([(s, o, n) for _, _, n, s, o in pieces], 64) == (sum(lengths), 0)
        at = dict.fromkeys(range(len(lengths)), 0)
        for doc, start, length, *_ in sorted(pieces):
            assert start == at[doc]
            at[doc] += length
        assert list(at.values()) == list(lengths)


def test_packed_documents_hold_the_texts_tokens(docs):
    rows = pack_documents(docs.filter("doc_id > 0"), tokenizer_file(), window=256).collect()
    assert _check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 256)[1] == 0
    library = Tokenizer.from_file(tokenizer_file())
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.filter("doc_id > 0").collect()}
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_the_automaton_reads_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    steps = suffix_automaton(text)
    parts = {tuple(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1)}

    def paths(state, so_far):
        yield so_far
        for symbol, target in steps[state].items():
            yield from paths(target, (*so_far, symbol))
    found = list(paths(0, ()))
    assert len(found) == len(set(found)) and set(found) == parts


def test_languages_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lang = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, tables).filter("held_out and lang_pred <> 'und'").join(lang.filter("lang is not null"), "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.95 * found.count() > 0
    assert found.filter("score < 0 or score > 1").count() == 0


def test_phrases_are_the_longest_known_strings():
    rng = random.Random(8)
    letters = {"a": "abc ", "b": "bcdé ", "c": "".join(map(chr, range(0x4E00, 0x4E50)))}
    samples = {name: ["".join(rng.choices(own, k=300))] for name, own in letters.items()}
    parser = CrossParser(samples, 300)
    texts = ["".join(rng.choices("".join(letters.values()) + "xÉ", k=n)) for n in (1, 7, 400)] + [samples["c"][0][50:200], ""]
    counts, _ = parser.phrases(texts)

    def phrases(text: str, sample: str) -> int:
        """Plain parse into longest known strings; a letter that the sample lacks ends a phrase and belongs to it."""
        found = 1
        while text := text[max(n for n in range(len(text) + 1) if text[:n] in sample):]:
            text, found = text[text[0] not in sample:], found + 1
        return found
    for text, row in zip(texts, counts.tolist(), strict=True):
        plain = re.sub(" +", " ", text.lower())
        assert row == [phrases(plain, re.sub(" +", " ", samples[x][0])) if text else 0 for x in "abc"]


def test_languages_with_large_alphabets_of_their_own():
    rng = random.Random(9)
    alphabets = {"x": range(0x4E00, 0x4E00 + 400), "y": range(0xAC00, 0xAC00 + 400), "latin": range(97, 123), "greek": range(0x3B1, 0x3C9)}
    words = {name: ["".join(map(chr, rng.choices(own, k=4))) for _ in range(200)] for name, own in alphabets.items()}
    parser = CrossParser({name: [" ".join(rng.choices(own, k=60)) for _ in range(40)] for name, own in words.items()}, 30_000)
    for name, own in words.items():
        assert parser.identify([" ".join(rng.choices(own, k=30)) for _ in range(100)])[0] == [name] * 100


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat sat on the mat", "en", ""), (2, "die katze saß auf der matte", "de", ""), (3, None, "fr", ""), (4, "x", None, "")],
                                     "doc_id long, text string, lang string, score string")
    parser = fit_languages(labelled)
    texts = [("the cat", "en"), ("Die Katze " * 300_000, "de"), (None, UNKNOWN), ("", UNKNOWN), ("12 !", UNKNOWN)]
    found = spark.createDataFrame([(t,) for t, _ in texts], "text string").select(identified(F.col("text"), parser).alias("x")).collect()
    assert [r.x.lang for r in found] == [lang for _, lang in texts]
    nothing = fit_languages(labelled.limit(0))
    assert spark.range(1).select(identified(F.lit("the cat"), nothing)["lang"]).first()[0] == UNKNOWN


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(6)
    tokens = ["a", "@", ".", "b.c", "1", "25", "300", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "é", "x@y.z", "10.0.0.1", "+49 30 1234567", "0", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        expected = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if _valid(kind, m[0])]
        assert find_plain(text) == expected, text


def test_disguised_identifiers_map_back_to_the_source():
    # Made-up identifiers, disguised in different ways.
    for disguised, kind in {"jane.doe [at] example [dot] org": "email", "jane at example dot org": "email", "jаne@example.org": "email",
                            "four one one one one one one one one one one one one one one one": "card", "１９２.168.0.1": "ip",
                            "plus four nine three zero one two three four five six seven": "phone"}.items():
        text = f"Écrivez 🙂: {disguised}, merci"
        hidden = [x for x in find_personal(text) if not x[3]]
        assert [(k, text[a:b]) for k, a, b, _ in hidden] == [(kind, disguised)], text
        assert mask_personal(text) == f"Écrivez 🙂: <{kind.upper()}>, merci"
    for clean in ("We met at noon.", "Look at example two. Then stop.", "one two three", "the dot at the end", "версия 1.2"):
        assert find_personal(clean) == []


def test_a_bare_at_is_read_whatever_else_the_text_holds():
    # Made-up addresses.
    for text, address in {"write to jane at example.org": "jane at example.org", "Jane.Doe AT mail.example.co.uk, please": "Jane.Doe AT mail.example.co.uk",
                          "jane [at] example.org": "jane [at] example.org", "Mail Bob at jane dot doe at example dot org.": "jane dot doe at example dot org",
                          "me at example dot org": "me at example dot org"}.items():
        for more in ("", " The dot is blue.", " Ελλάδα"):
            assert [(k, text[a:b]) for k, a, b, _ in find_personal(text + more)] == [("email", address)], text + more
    assert find_personal("Reach Jane at jane.doe@example.org") == [("email", 14, 34, True)]
    for site in ("Look at example.com", "Visit us at example.com.", "Jane works at www.example.com", "the article at example.com/news",
                 "Prices stood at 3.50 then", "bases at U.S. ports", "Jane stayed at home.Then she left"):
        for more in ("", " The dot is blue."):
            assert find_personal(site + more) == [], site + more


def test_spelled_digits_mix_with_figures():
    # Made-up numbers; the card number is a well-known one for tests.
    card = "four one one one one one one one one one one one one one one one"
    for text, kind in {"+49 three zero 1 two 3 four 5 six 7": "phone", "+49, three, zero, 1, two, 3, four, 5, six, 7": "phone", card.replace(" ", ", "): "card",
                       card.replace(" ", "\n"): "card", card.replace("one one one", "1 one 1"): "card", "4111 1111 1111 one one one one": "card",
                       "192 dot 168 dot 1 dot 20": "ip", "192 dot 168 dot one dot 20": "ip", "1 nine 2 dot 168 dot 1 dot two zero": "ip",
                       "one nine two [dot] one six eight [dot] one [dot] two zero": "ip"}.items():
        for before in ("", "Écrivez: ", "In 2019, "):
            assert [(k, (before + text)[a:b]) for k, a, b, _ in find_personal(before + text)] == [(kind, text)], before + text
    assert find_personal("Call +49 30 1234567, one of 3 lines") == [("phone", 5, 19, True)]
    for clean in ("one, two, 3, four", "300 dot 168 dot 1 dot 20", "One. Two. Three. Four.", "one of 4111, 1111, 1111, 1111", "5 dot 30"):
        assert find_personal(clean) == [], clean


def test_disguises_in_german_french_and_spanish():
    # Made-up identifiers; the card number is a well-known one for tests.
    for text, kind in {"jane at example punkt de": "email", "jane (ät) example (Punkt) de": "email", "jane arobase example point fr": "email",
                       "jane [arroba] example [punto] es": "email", "jane arroba example punto es": "email",
                       "plus vier neun drei null eins zwei drei vier fünf sechs": "phone", "plus trois trois un deux trois quatre cinq six sept huit": "phone",
                       "más tres cuatro nueve uno dos tres cuatro cinco seis siete": "phone", "vier" + " eins" * 15: "card", "quatre" + " un" * 15: "card",
                       "cuatro" + " uno" * 15: "card", "eins neun zwei Punkt eins sechs acht Punkt eins Punkt zwei": "ip"}.items():
        assert [(k, ("Écrivez: " + text)[a:b]) for k, a, b, _ in find_personal("Écrivez: " + text + ", merci")] == [(kind, text)], text
    for clean in ("Eins, zwei, drei: los geht es.", "un point de vue", "Der Punkt ist klar.", "cuatro o cinco seis veces", "une arobase dans le texte",
                  "punto por punto", "Il a dit un deux trois quatre.", "ein Kilo, dos litros, sept jours"):
        assert find_personal(clean) == [], clean


def test_personal_data_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("x@y.z",), ("+" * 100_000,), ("1 " * 100_000,), ("a" * 300_000 + "@",)], "text string")
    found = rows.select(F.size(personal_spans(F.col("text"))).alias("n"), masked(F.col("text")).alias("masked")).collect()
    assert [r.n for r in found] == [0, 0, 1, 0, 0, 0]
    assert [r.masked for r in found][:3] == [None, "", "<EMAIL>"]
