"""Personal data, toxicity, language, piece ids and token files: patterns, held-out accuracy and round trips."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import language, pieces, pii, token_files, toxicity
from tarmac.llm.words import WordValues

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789999++..--@@ ()ab%é") for _ in range(rng.randint(0, 40)))
        want = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert pii.exact_spans(text) == sorted(want, key=lambda s: (s[0], pii.EXACT.index(s[2])))
        assert set(want) <= set(pii.find_spans(text)[1])


def test_model_finds_held_out_entities():
    right = wrong = missed = 0
    for text, spans in pii._made_up_sentences(random.Random(77), 400):
        found, spans = set(pii.find_spans(text)[1]), set(spans)
        right, wrong, missed = right + len(found & spans), wrong + len(found - spans), missed + len(spans - found)
    assert right / (right + wrong) > 0.9 and right / (right + missed) > 0.9


def test_card_numbers_beside_other_digits():
    # Well-known example numbers, no real cards.
    for text, want in (("Cards 4111111111111111 5500000000000004 on file", "Cards [card] [card] on file"),
                       ("Paid by 4111 1111 1111 1111 12/27 today", "Paid by [card] 12/27 today"),
                       ("Order 4111111111111112 5500000000000005 sent", "Order 4111111111111112 5500000000000005 sent")):
        assert pii.exact_spans(text) == [] and pii.redact(text) == want


def test_entities_across_the_reach_of_an_at_sign():
    # Made-up names and numbers.
    for gap in range(60):
        filler = ("or if it is urgent and you have no time to write then call ")[:gap].rstrip()
        assert pii.redact(f"Write to jane@example.com {filler} (212) 555-0147 today.") == (
            f"Write to [email] {filler} [local_phone] today.")
        assert pii.redact(f"Write to jane@example.com {filler} marlo.tine (at) example.org today.") == (
            f"Write to [email] {filler} [spelled_email] today.")


def test_redaction_on_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in pii.redacted_documents(odd_docs).collect()}
    assert rows[6].text == "mail me at [email] or [phone] now" and rows[6].n_chars == len(rows[6].text)
    assert rows[5].text is None and rows[4].text == "" and rows[1].text.startswith("word0")
    assert pii.redacted_documents(no_docs).count() == 0
    assert odd_docs.select(pii.personal_data(F.col("text")).alias("p")).filter("p.spans = ''").count() == 9


def _sentence(rng, stems, n=40):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 3))) for _ in range(n)) + "."


def test_toxicity_finds_plain_and_disguised_insults(spark, odd_docs):
    rng = random.Random(5)
    stems = ["an", "er", "ti", "lo", "mas", "be", "ou", "st", "re"]
    texts = [_sentence(rng, stems) + " " + _sentence(rng, stems) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    texts = [t.replace(" ", f" {rng.choice(['blockhead', 'nitwit'])} ", 1) if y else t for t, y in zip(texts, toxic)]
    model = toxicity.train(texts[:240], toxic[:240])
    score = lambda rows: model.score(model.raw(rows, WordValues(model.word_values)))
    assert ((score(texts[240:]) >= 0.5) == toxic[240:]).mean() > 0.95
    clean = _sentence(rng, stems)
    assert (score([f"{clean} you b.l.o.c.k.h.e.a.d", f"{clean} n i t w i t", f"{clean} block3head"]) > score([clean] * 3)).all()
    rows = odd_docs.select(toxicity.toxicity(spark, F.col("text"), model).alias("s")).collect()
    assert len(rows) == 10 and all(0 <= r.s <= 1 for r in rows)
    none = toxicity.train([], np.zeros(0))
    assert odd_docs.select(toxicity.toxicity(spark, F.col("text"), none).alias("s")).filter("s = 0").count() == 10


def test_kernel_equals_definition():
    words, marks = ["idiot", "id1iot", "a", "clown"], ["idiot", "crown"]

    def features(word):
        w, out = "^" + word, {}
        for i in range(len(w)):
            for k in range(i + 2, min(i + toxicity.SPREAD, len(w))):
                for j in range(i + 1, k):
                    key = w[i] + w[j] + w[k]
                    out[key] = out.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return out

    norm = dict(zip(words + marks, toxicity._norms(words + marks)))
    want = [[sum(v * features(m).get(k, 0) for k, v in features(w).items()) / norm[w] / norm[m] for m in marks] for w in words]
    assert np.allclose(toxicity.Landmarks(marks, 1).kernels(words), want, atol=1e-5)


def test_languages_by_codewords(spark, odd_docs):
    rng = random.Random(6)
    stems = {"aa": ["an", "er", "th"], "bb": ["ción", "os", "ll"], "cc": ["eau", "oi", "qu"], "dd": ["sch", "ung", "ei"]}
    rows = [(lang, _sentence(rng, s)) for lang, s in stems.items() for _ in range(60)]
    rng.shuffle(rows)
    model = language.train([t for _, t in rows[:160]], [lang for lang, _ in rows[:160]])
    found = model.identify([t for _, t in rows[160:]], WordValues(model.word_values))
    assert (found.lang_pred == [lang for lang, _ in rows[160:]]).mean() > 0.97
    codes = language.codewords(5)
    assert min((codes[i] != codes[j]).sum() for i in range(5) for j in range(i)) >= 8
    out = odd_docs.select("text", language.language(spark, F.col("text"), model).alias("l")).collect()
    assert all((r.l.lang_pred == "und") == (not re.search("[a-z]", r.text or "")) for r in out)
    assert set(language.train([], []).identify(["abc", None], WordValues(len)).lang_pred) == {"und"}


def test_every_language_is_learned_from(spark):
    """Many languages loaded one after another, the last of them in long texts only."""
    lang, n = F.format_string("l%02d", F.floor(F.col("id") / 400)), F.when(F.col("id") < 3600, 2).otherwise(4500)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), n).alias("text"), lang.alias("lang"))
    sample = language.labelled_texts(docs)
    assert sample.lang.value_counts().to_dict() == {f"l{i:02}": 400 for i in range(10)}
    assert sample.text.str.len().max() == 8000


def test_languages_fitted_in_blocks():
    rng = random.Random(8)
    stems = [["".join(rng.choice("abcdefghijklmnop") for _ in range(3)) for _ in range(6)] for _ in range(12)]
    rows = [(f"l{i}", _sentence(rng, s)) for i, s in enumerate(stems) for _ in range(20)]
    texts, names = [t for _, t in rows], [lang for lang, _ in rows]
    whole, blocks = language.train(texts, names), language.train(texts, names, at_once=0)
    assert np.allclose(whole.table, blocks.table, atol=1e-2 * np.abs(whole.table).max())
    for model in (whole, blocks):
        assert (model.identify(texts, WordValues(model.word_values)).lang_pred == names).mean() > 0.97


def test_piece_ids_equal_library_in_any_chunks(spark, odd_docs, no_docs, tokenizers):
    from sentencepiece import SentencePieceProcessor
    model = pieces.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_proto=model)
    rng = random.Random(7)
    parts = ["the", "ing", " ", "er", "\n", "tion", "a", "  ", "é", "日本", "x", "😀", "international"]
    texts = ["".join(rng.choice(parts if i % 2 else "aeinrstto") for _ in range(rng.randint(1, 400))) for i in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for chunk in (40, 50_000):
        rows = pieces.encode(spark, docs, model, chunk_chars=chunk).withColumn("back", pieces.decode(spark, F.col("ids"), model)).collect()
        assert len(rows) == len(texts) and all(r.ids == library.encode(r.text) and r.back == r.text for r in rows)
    odd = pieces.encode(spark, odd_docs, model, chunk_chars=1000).collect()
    assert len(odd) == 10 and all(r.ids == (None if r.text is None else library.encode(r.text)) for r in odd)
    assert pieces.encode(spark, no_docs, model).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizers):
    from tokenizers import Tokenizer
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        text = f.read()
    library = Tokenizer.from_str(text)
    store = token_files.write_store(spark, odd_docs, text, end_id=2)
    keys = token_files.document_keys(odd_docs)
    rows = token_files.look_up(spark, keys, store).orderBy("start").collect()
    want, start = [], 0
    for r in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows] == want
    missing = spark.createDataFrame([(99, 0), (1, 5)], "doc_id long, copy long")
    assert all(r.n_tokens is None for r in token_files.look_up(spark, missing, store).collect())
    assert token_files.look_up(spark, missing, token_files.write_store(spark, no_docs, text, 2)).filter("start is null").count() == 2


def test_perfect_hash_is_minimal():
    keys = token_files.keys_of(np.arange(5000), np.zeros(5000, bool), np.zeros(5000, int))
    function = token_files.PerfectHash.build(keys)
    assert sorted(function.slots(keys)) == list(range(5000))


def test_spelled_out_addresses_leave_nothing_behind():
    # Made-up names.
    for address in ("john.smith (at) example (dot) com", "john.smith (at) mail (dot) example (dot) com", "john.smith[at]example.com",
                    "jo (dot) smith (at) example (dot) com", "a.b.c_d-e+f77 [at] x [dot] y [dot] co [dot] uk"):
        for before, after in (("", ""), ("Write to ", " today."), ("Contact: ", ", please.")):
            assert pii.redact(before + address + after) == f"{before}[spelled_email]{after}"
    assert pii.redact("meet me (at) the big house. ok") == "meet me (at) the big house. ok"


def test_token_ids_equal_the_library_beside_added_tokens(tokenizers):
    from tokenizers import Tokenizer
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    library, encoder, rng = Tokenizer.from_str(content), token_files.Encoder(content), random.Random(2)
    parts = ["a", "The", " ", "  ", "'s", "'", ".", ",", "!", "%", "###", "<|endoftext|>", "é", "\n", "x1", "(", "\t", "中", "½"]
    texts = ["abc <|endoftext|> def", None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_numbers_are_no_letters():
    assert language.words_of_text("½ ² ① 12 _ Ⅷ") == [] and language.words_of_text("x² é") == ["x", "é"]


def test_piece_ids_beside_a_column_of_that_name(spark, tokenizers):
    model = pieces.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "One text, two words!", "x"), (2, None, None), (3, "w" * 100 + " word" * 50, "y")],
                                 "doc_id long, text string, IDS string")
    rows = {r.doc_id: r for r in pieces.encode(spark, docs, model, lossless="same", chunk_chars=200).collect()}
    assert rows[2].ids is None and all(r.same for r in rows.values())
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=model)
    assert all(rows[i].ids == library.encode(rows[i].text) for i in (1, 3))
