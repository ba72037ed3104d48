"""Quality rules: counts compared with plain Python, and verdicts on made-up prose and junk."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken

from tablepulse.llm import fertility
from tablepulse.llm.byte_tokens import load_encoding
from tablepulse.llm.fertility import VOCABULARIES, quality_rules, token_measures
from tablepulse.llm.words import text_chunks

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b ", "é", " ", "\n", "#", "\t|", "漢"]) for _ in range(rng.randint(0, 200))) for _ in range(150)]
    return [*texts, None, "", " \n \n", "\n\na\na\na ", "a b c d e a b c d e", "x " * 40_000, "日本語 " * 12]


def test_counts_equal_plain_python(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, text, None, "x") for i, text in enumerate(texts)], "doc_id long, text string, lang string, kept string").repartition(3)
    found = {r["doc_id"]: r for r in quality_rules(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        wanted = counts_by_hand(text)
        assert tuple(found[i][name] for name in COUNTS) == wanted
        assert found[i]["base_failed"] == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0])
        assert not (found[i]["kept"] and found[i]["base_failed"])


def test_token_measures_equal_the_encoding():
    texts = [text or "" for text in made_up_texts()]
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES["english"])
    encoding: tiktoken.Encoding = load_encoding(path)[0]
    for first, data, offsets in text_chunks(pa.array(texts)):
        found = token_measures(data, offsets, path)
        for i, text in enumerate(texts[first : first + len(offsets) - 1]):
            ids = encoding.encode_ordinary(text)
            parts = sum("�" in encoding.decode([token]) for token in ids)
            shares = np.array(list(Counter(ids).values())) / max(len(ids), 1)
            wanted = (len(ids), len(text) / max(len(ids), 1), parts / max(len(ids), 1), -(shares * np.log2(shares)).sum())
            assert np.allclose([found[name][i] for name in ("n_tokens", "chars_per_token", "part_share", "entropy")], wanted)


def test_junk_lies_outside_the_bands_of_its_language(spark):
    """Invented prose in two languages, some of it broken up by symbols."""
    rng = random.Random(9)
    prose = {"en": "the house of many people was open and they went there with some water for every small garden near town", "de": "das alte Haus war offen und viele Leute gingen mit etwas Wasser dorthin für jeden kleinen Garten"}
    rows = []
    for i in range(600):
        lang = ("en", "de", None)[i % 3]
        words = rng.choices((prose[lang or "en"]).split(), k=rng.randint(60, 150 if i % 20 == 0 else 500))
        if i % 20 == 0:
            words = [word + rng.choice(("***", "###", "$$$", "|%|")) for word in words]
        rows.append((i, " ".join(words), lang))
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    rejected, junk = {r["doc_id"] for r in found if not r["kept"]}, set(range(0, 600, 20))
    assert junk <= rejected and len(rejected - junk) <= 0.01 * 570
    assert all(r["outside"] for r in found if not r["kept"])


def test_scripts():
    (_, data, offsets), = text_chunks(pa.array(["Haus und élan", "Дом и сад ok", "漢字かな", "", "בית"]))
    assert fertility.scripts(data, offsets).tolist() == ["latin", "cyrillic", "han_kana", "latin", "semitic"]


def test_no_documents_give_no_rows(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
