"""Classifiers by held-out accuracy, surrogates and pieces by their properties. All texts, names and numbers are made up here."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from circulation.llm.language_id import grams, identified, learn, letters_table
from circulation.llm.mixing import mixed, mixing_rates
from circulation.llm.piece_codec import SPACE, Encoder, decoded, encoded, load
from circulation.llm.quality_ranking import ranked
from circulation.llm.quality_rules import judged
from circulation.llm.surrogates import luhn, permuted, remainder, replaced, surrogate, with_surrogates

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "eit", "öl"]}


def prose(lang, n, seed):
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(lang, 40 + i, i), lang) for i, lang in enumerate(["aa"] * 30 + ["bb"] * 10)]
    return spark.createDataFrame([*rows, (90, None, "aa"), (91, "", None), (92, "12 !", "bb"), (None, "kalo", "aa")], "doc_id long, text string, lang string")


def test_languages(spark, docs):
    found = {r["doc_id"]: r for r in identified(docs, learn(docs.where("doc_id % 2 = 0"))).collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] and found[i]["score"] > 0.9 for i in range(40))
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und"] * 3
    assert {r["lang_pred"] for r in identified(docs, learn(docs.limit(0))).collect()} == {"und"}


def test_quality(spark, docs):
    bad = [(100 + i, " ".join(w + "$$$" for w in prose("aa", 60, i).split())) for i in range(12)]
    both = docs.where("doc_id < 90").select("doc_id", "text").unionByName(spark.createDataFrame(bad, "doc_id long, text string"))
    kept = {r["doc_id"]: r["kept"] for r in judged(both).collect()}
    assert all(k == (i < 100) for i, k in kept.items())
    labels = both.selectExpr("doc_id", "int(doc_id < 100) quality", "doc_id % 3 = 0 known")
    scores = {r["doc_id"]: r for r in ranked(both.unionByName(docs.where("doc_id >= 90").select("doc_id", "text")), labels.where("known")).collect()}
    assert all(scores[i]["predicted"] == (i < 100) for i in kept)
    assert 0 <= scores[90]["score"] <= 1


def test_variety_of_long_texts(spark):
    rnd = random.Random(1)
    few, many = (" ".join(rnd.choices([f"w{i}" for i in range(n)], k=25_000)) for n in (5, 3000))
    votes = {r["doc_id"]: r["vote_variety"] for r in judged(spark.createDataFrame([(1, few), (2, many)], "doc_id long, text string")).collect()}
    assert votes == {1: -1, 2: 1}


def test_quality_cut_covers_all_labels(spark):
    """Texts with ever more signs, of which only a few teach the weights."""
    rows = [(i, " ".join(w + "$" * (k < i) for k, w in enumerate(prose("aa", 80, i).split())), int(i < 45)) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert ranked(texts, texts, most=3).where("predicted = 1").count() == 45


def test_mixing(spark, docs):
    rates = mixing_rates(docs, docs.selectExpr("text", "lang domain"), {"aa": 0.5, "bb": 0.5})
    total = {"aa": 0.0, "bb": 0.0}
    for r in rates.join(docs.select("doc_id", "lang"), "doc_id").where("doc_id < 90").collect():
        assert r["rate"] >= 0 and abs(r["copies"] - r["rate"]) < 1
        total[r["lang"]] += r["rate"] * r["n_tokens"]
    assert abs(total["aa"] / total["bb"] - 1) < 0.05
    assert mixed(docs, rates).columns == docs.columns


def test_surrogates(spark):
    key = b"test"
    for kind, shape in (("phone", "+1 (555) 555-%04d"), ("card", "45395787636%05d"), ("ip", "10.20.3.%d"), ("email", "ann.%d@mail.example.com"), ("secret", "24be64439e3e49cf46b2d7c90f36%04d")):
        own = [shape % i for i in range(200)]
        made = [surrogate(kind, x, key) for x in own]
        assert len(set(made)) == 200 and all(a != b and len(a) == len(b) for a, b in zip(own, made))
    assert luhn(surrogate("card", "4539578763621486", key)) == luhn("4539578763621486")
    assert surrogate("name", "Anna Petrova", key).endswith("va")
    rows = [(1, "Mrs. Anna Petrova (ann@example.com) paid. Mrs. Anna Petrova left."), (2, "plain text, Version 2.0."), (3, None), (4, ""), (5, "password=hunter2hunter")]
    got = {r["doc_id"]: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()}
    assert got[1]["pii_kinds"] == ["email", "name", "name"] and "Anna" not in got[1]["text"]
    name = got[1]["text"][5:17]
    assert got[1]["text"].count(name) == 2
    assert [got[i]["text"] for i in (2, 3, 4)] == ["plain text, Version 2.0.", None, ""]
    assert got[5]["text"].startswith("password=") and "hunter" not in got[5]["text"]


def test_nothing_stays_as_it_was():
    """Short names and numbers, made up for the test, under many keys."""
    own = ["Ann", "Una", "Bo", "Li", "Ed", "Max", "Ana", "Ann Lee", "Éva", "Ян"]
    for i in range(300):
        key = b"key %d" % i
        made = [surrogate("name", x, key) for x in own]
        assert not any(set(a.split()) & set(b.split()) for a, b in zip(own, made)) and len(set(made)) == len(own)
        assert surrogate("ip", "1.2.3.4", key) != "1.2.3.4"
    assert sorted(permuted(permuted(i, 77, b"k", b""), 77, b"k", b"", back=True) for i in range(77)) == list(range(77))


def test_account_numbers_stay_valid():
    """The account numbers are the public examples of their format."""
    for account in ("DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"):
        made, kinds = replaced(f"Pay to {account}.", b"test", {})
        made = made[7:-1]
        assert kinds == ["iban"] and made != account and made[:2] == account[:2] and remainder(made.replace(" ", "")) == 1


def test_names_of_any_length_and_without_title():
    """The people are made up for the test."""
    for text, hidden in (
        ("Señor Juan Carlos Pérez Gómez left. Gómez rang.", "Juan Carlos Pérez Gómez"),
        ("Hello, my name is Anna Petrova and I live here.", "Anna Petrova"),
        ("Doña María de la Cruz y Vega came. Vega paid.", "María Cruz Vega"),
        ("Ich heiße Ole Lind.", "Ole Lind"),
    ):
        made, kinds = replaced(text, b"test", {})
        assert set(kinds) == {"name"} and not any(name in made for name in hidden.split()) and len(made) == len(text)
    for text in ("My name is not important.", "Mr. and Mrs. are titles."):
        assert replaced(text, b"test", {}) == (text, [])


def test_phone_numbers_end_before_other_numbers():
    """The numbers are made up for the test."""
    for phone in ("+1 (826) 555-4081", "+18265554081", "+33 1 55 50 12 34", "+49 30 5550123", "+44 (0)20 7946 0958"):
        alone, kinds = replaced(phone, b"test", {})
        assert kinds == ["phone"] and alone[:2] == phone[:2] and len(alone) == len(phone)
        for after, kind in (("190.137.223.204", ["ip"]), ("4539578763621486", ["card"]), ("12 copies", []), ("12@example.com", ["email"])):
            made, kinds = replaced(f"{phone} {after}", b"test", {})
            assert made.startswith(alone + " ") and kinds == ["phone", *kind]
            assert (made == f"{alone} {after}") == (not kind)
    assert replaced("+1 (826) 555-4081", b"test", {})[0][4:7] != "826"


def test_secrets_are_replaced_to_their_end():
    """The passwords and keys are made up for the test."""
    for text, start in (
        ("password: correcthorse", 10), ("password=" + "correcthorse" * 40, 9), ("token = 'abc.def,ghi$jkl'", 9), ("pwd=horse$battery.staple", 4),
        ("ab12" * 100, 0), ("abcdef" * 8, 0), ("sk-" + "Horse" * 30, 3), ("sk-proj-horse_battery_staple", 3), ("ghp_" + "battery" * 20, 4),
    ):
        made, kinds = replaced(f"See {text}. Done", b"test", {})
        assert kinds == ["secret"] and len(made) == len(text) + 10 and made.startswith("See " + text[:start]) and made.endswith(". Done")
        own, new = text[start:], made[4 + start : -6]
        assert all(own[i : i + 12] != new[i : i + 12] for i in range(0, len(own) - 11, 12)) and own[-5:] != new[-5:]
    one, other = (replaced("ab12" * 100 + end, b"test", {})[0] for end in ("c", "d"))
    assert one != other


def test_names_are_replaced_wherever_they_stand():
    """The people are made up for the test."""
    made, kinds = replaced("Petrova rang. Mrs. Anna Petrova paid. Anna Petrova left. PETROVA called Ann. Petrova's bill", b"test", {})
    first, last = surrogate("name", "Anna Petrova", b"test").split(" ")
    assert made == f"{last} rang. Mrs. {first} {last} paid. {first} {last} left. {last.upper()} called Ann. {last}'s bill"
    assert kinds == ["name"] * 5 and first != "Anna" and last != "Petrova"
    made, _ = replaced("Dr. O'Hara-Meier's son met Frau Lind Herr Berg. I saw Meier, O'Hara and Frau Berg.", b"test", {})
    assert not any(name in made for name in ("Hara", "Meier", "Lind", "Berg")) and made.count("Frau") == 2 and " I saw " in made
    assert replaced("Anna Petrova left.", b"test", {}) == ("Anna Petrova left.", [])


def test_pieces(spark):
    pieces = load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world\n", "", None, "▁", " a ▁▁ b\t", "漢字 😀 ß\x00", "x" * 5000, "ab" * 40 + " end", prose("bb", 500, 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = {r["doc_id"]: r["text"] for r in decoded(encoded(rows, pieces), pieces).collect()}
    assert back == dict(enumerate(texts))


def test_ids_are_the_models_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, encoder = SentencePieceProcessor(model_file=path), Encoder(load(path))
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))["text"].to_pylist()
    texts += [prose("bb", 300, 1), "x" * 3000, "ab" * 700 + " the  end\n\n", "漢字😀" * 40, " ", "\t a", "internationalization" * 20]
    texts += ["national nationality nationwide, nation's\nnation", "  nation   nation ", "nation漢 nation漢字s nation"]  # words that begin alike
    for text in filter(None, texts):
        assert SPACE not in text and np.frombuffer(encoder(text), np.int32).tolist() == model.encode(text)


def test_languages_by_text_alone(spark, docs):
    """The n-grams of a text, and so its language, are the same whatever stands beside it."""
    letter, texts = letters_table(), ["Ka lo", "", "öl", "x", "mi-tu 3", "ß"]
    found, bounds, _ = grams(texts, letter)
    for i, text in enumerate(texts):
        alone, _, _ = grams([text], letter)
        plain = " ".join(["", *"".join(c if c.isalpha() else " " for c in text.lower()).split(), ""]) if any(map(str.isalpha, text)) else " "
        for size, (all_, own) in enumerate(zip(found, alone), 1):
            assert all_[bounds[i] : bounds[i + 1]].tolist() == own.tolist()
            assert (own >= 0).sum() == max(0, len(plain) - size + 1)
    model = learn(docs)
    one, other = ({r["doc_id"]: (r["lang_pred"], r["score"]) for r in identified(d, model).collect()} for d in (docs.coalesce(1).orderBy("text"), docs.repartition(7)))
    assert one.keys() == other.keys() and all(one[i][0] == other[i][0] and abs(one[i][1] - other[i][1]) < 1e-9 for i in one)
