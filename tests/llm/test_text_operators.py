"""Operators on texts compared with plain Python over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablepulse.llm import jaccard_join
from tablepulse.llm.fingerprints import fingerprints_with_edits
from tablepulse.llm.jaccard_join import similarity_components
from tablepulse.llm.licenses import FULL_TEXTS, TEXTS, license_scan
from tablepulse.llm.packing import pack_documents
from tablepulse.llm.personal_data import PersonalDataModel, find_personal_data, redact, rule_spans, spans_text
from tablepulse.llm.sentencepiece_ids import piece_ids, piece_text
from tablepulse.llm.toxicity import fit, toxicity_score, train

SCHEMA = "doc_id long, text string, n_shingles string, component string"


def made_up_texts(seed: int = 3, groups: int = 25) -> list[str]:
    """Invented word salad: bases with copies that differ in a few words, so similarities lie around 0.8."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))

    out = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice((1, 3, 5, 6, 9, 40, 200)))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            out.append(rng.choice((" ", "\n", "  ")).join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, text, "x", "y") for i, text in enumerate(made_up_texts())]
    rows += [(901, None, None, None), (902, "", "", ""), (903, " \n\t", "", ""), (904, "a " * 30_000, "", ""), (905, "A " * 30_000, "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def rows_of(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def components_by_hand(documents) -> dict:
    """Size of each document's shingle set and its component, from all pairs."""
    sets = {}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def components_found(documents) -> dict:
    return {i: (row["n_shingles"], row["component_id"]) for i, row in rows_of(similarity_components(documents)).items()}


def test_components_equal_brute_force(documents):
    expected = components_by_hand(documents)
    assert components_found(documents) == expected
    assert len({component for _, component in expected.values()}) < len(expected)


@pytest.mark.parametrize("crowd_pairs", [1, jaccard_join.CROWD_PAIRS])
def test_components_of_one_large_family(spark, monkeypatch, crowd_pairs):
    monkeypatch.setattr(jaccard_join, "CROWD_PAIRS", crowd_pairs)
    # Made-up copies of one text with up to seven changes, many of them shared: most pairs lie near the threshold.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(("new", f"own{i}"))
        texts.append(" ".join(copy[: rng.randint(100, 120)]))
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    expected = components_by_hand(documents)
    assert components_found(documents) == expected
    assert len({component for _, component in expected.values()}) > 1


def test_linked_texts_share_a_difference_that_is_looked_up():
    rng, checked = random.Random(5), 0
    for _ in range(6000):
        percent = rng.choice((60, 80, 90))
        centre = set(range(rng.randint(1, 60)))

        def changed(items: set, most: int) -> set:
            kept = {i for i in items if rng.random() > rng.random() * most / 20}
            return (kept | {rng.randrange(100) for _ in range(rng.randint(0, most))}) or {0}

        x = changed(centre, 12)
        y = changed(x, 5)
        linked = [100 * len(a & b) >= percent * len(a | b) for a, b in ((x, y), (y, centre))]
        if linked == [True, False] and x != centre:
            checked += 1
            order = rng.sample(range(100), 100)
            one, other = (sorted(s ^ centre, key=order.index) for s in (x, y))
            seek, _ = jaccard_join.prefix_lengths(len(one), len(x), len(centre), percent)
            _, show = jaccard_join.prefix_lengths(len(other), len(y), len(centre), percent)
            assert set(one[:seek]) & set(other[:show])
    assert checked > 100


def test_packing_is_gapless_and_keeps_every_token(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(documents).withColumn("crc", F.crc32("ids")).drop("ids").collect()
    sequences, by_text = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        by_text[piece["doc_id"]].append(piece)
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 1024 or ends[-1] & (ends[-1] - 1) == 0
    for row in documents.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece in sorted(by_text[row["doc_id"]], key=lambda p: p["start"]):
            part = ids[at : at + piece["length"]]
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            assert piece["crc"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            at += piece["length"]
        assert at == len(ids)


def test_piece_ids_equal_the_processor_and_decode_back(spark):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*made_up_texts(), None, "", " ", "   x  ", "a" * 300, "tab\tline\n", "𝔘 😀", "x　y"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", piece_ids("text"))
    for row in frame.withColumn("back", piece_text("ids")).collect():
        assert row["ids"] == processor.encode(row["text"] or "")
        assert row["back"] == (row["text"] or "")


def test_fingerprints_follow_edits(documents):
    texts = sorted((row["doc_id"], row["text"] or "") for row in documents.collect())
    found = rows_of(fingerprints_with_edits(documents))
    assert len(found) == len(texts)
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert found[i]["edited_text"] == text[: len(text) - half] + following[:half]
        assert 0 <= found[i]["near_edited"] <= 1
        if len(text.split()) >= 200 and following != text:
            assert found[i]["near_edited"] > 0.2
    by_text = defaultdict(set)
    for i, text in texts:
        by_text[text].add(tuple(found[i]["marks"]))
    assert all(len(marks) == 1 for marks in by_text.values())


def test_fingerprint_keeps_the_rightmost_minimum_of_each_window(spark):
    from tablepulse.llm.fingerprints import winnow

    words = [f"w{i % 23}" for i in range(90)]
    row = spark.createDataFrame([(words, " ".join(words))], "words array<string>, text string").select(
        winnow(F.col("text")).alias("marks"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")
    ).first()
    places = {(1 << 31) - 1 - (x & ((1 << 31) - 1)): x >> 31 for x in row["marks"]}
    known = {}
    for place, value in places.items():
        assert known.setdefault(tuple(words[place : place + 5]), value) == value
    for start in range(len(words) - 5 - 16 + 2):
        window = [p for p in places if start <= p < start + 16]
        assert window, "every window keeps an entry"


def test_license_forms_that_count_as_equal(spark):
    rows = [
        (1, "Some words.\nReleased under the MIT licence\nmore"),
        (2, "This work is licensed under the GNU General Public License, Version 3"),
        (3, "we released under the mit license our work"),
        (4, None),
        (5, ""),
        (6, "Copyright 2020 Nobody\nLicensed under CC BY-NC 4.0."),
    ]
    found = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT", False), (2, "GPL-3.0-only", True), (6, "CC-BY-NC-4.0", True)}


def test_license_texts_are_found_whole_and_inside_documents(spark):
    full = {file.stem: file.read_text("utf-8") for file in FULL_TEXTS.glob("*.txt")}
    rows, expected = [], set()
    for name, text in (TEXTS | full).items():
        wrapped = "\n\n".join(textwrap.fill(part, 71) for part in text.split("\n\n")) if name in TEXTS else text
        rows += [(name, wrapped), (f"{name} inside", f"Some words.\n\n{wrapped}\n\nMore words.")]
        expected |= {(name, name, True), (f"{name} inside", name, False)}
    rows.append(("titled", f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n\n{TEXTS['MIT']}\n"))
    expected.add(("titled", "MIT", True))
    # The full texts end with the notice to put into programs.
    expected |= {(f"GPL-{v}.0-only{where}", f"GPL-{v}.0-or-later", False) for v in (2, 3) for where in ("", " inside")}
    found = {tuple(r) for r in license_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == expected


def test_rule_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    text = "é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111 or +1 (529) 555-1546."
    frame = spark.createDataFrame([(text,), (None,), ("",)], "text string").select("text", rule_spans(F.coalesce("text", F.lit(""))).alias("spans"))
    rows = frame.select("text", spans_text(F.col("spans")).alias("found"), redact(F.coalesce("text", F.lit("")), F.col("spans")).alias("clean")).collect()
    assert rows[0]["found"] == "email:2:7,email:7:13,ip:14:21,card:35:54,phone:58:75"
    assert rows[0]["clean"] == "é [EMAIL][EMAIL] [IP].5 300.1.1.1, [CARD] or [PHONE]."
    assert [r["found"] for r in rows[1:]] == ["", ""]


def test_trees_find_secrets_and_leave_plain_numbers(spark):
    # Made-up credentials.
    rows = [(1, 'token = "' + "4b3c0ccfe238b708c668e7561bf3c9a68798bcd9" + '" of'), (2, "on 2024-05-17 order 12345678 came"), (3, None)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["start"], s["end"]) for s in found[1]] == [(9, 49)]
    assert found[2] == found[3] == []
    assert PersonalDataModel(spark).threshold < float("inf")


def test_toxicity_generalises_to_unseen_endings(spark):
    # Invented insults: a stem with changing endings.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(5, 120))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "grulk" + word()
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = fit(frame, frame.where("doc_id < 400").select("doc_id", "toxic"))
    scored = frame.withColumn("score", toxicity_score(model, frame)).collect()
    held = Counter((r["toxic"], r["score"] >= 0.5) for r in scored if 400 <= r["doc_id"] < 600)
    assert held[1, True] >= 45 and held[0, True] <= 8
    assert all(r["score"] < 0.5 for r in scored if r["doc_id"] >= 1000)
    assert train([], []).intercept < 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for frame in (similarity_components(none), pack_documents(none), fingerprints_with_edits(none), license_scan(none), find_personal_data(none)):
        assert frame.count() == 0
