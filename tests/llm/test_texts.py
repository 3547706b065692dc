"""Token counts, packing, secrets, languages, benchmark passages and scores of single texts."""

from __future__ import annotations

import base64
import json
import math
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import table, texts, words
from tokenizers import Tokenizer

from textlens.llm import decontaminate, language_id, packing, secrets, token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n: int = 1500) -> list[str]:
    """Made-up texts of characters at which tokens are cut."""
    marks, chosen = ["a", "B", "é", ".", "!", " ", " ", "\n", "\t", "'s", "1", "\xa0", "\x1c", "́", "<|endoftext|>", "?", "İ", "Σ"], random.Random(1)
    return ["", " ", "  a", *("".join(chosen.choices(marks, k=chosen.randint(1, 40))) for _ in range(n))]


def test_token_counts_equal_whole_texts(spark):
    whole = Tokenizer.from_file(BYTES)
    given = odd_texts()
    assert token_counts.count_tokens(pa.array(given), BYTES).tolist() == [len(e) for e in whole.encode_batch(given, add_special_tokens=False)]
    got = token_counts.token_counts(table(spark), BYTES).collect()
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in texts()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_remembered_ids_go_with_their_task():
    known = packing.encoded(WORDS)
    assert len(list(packing.token_ids(pa.array(["some words", "more words"]), WORDS, known))) == 2
    assert len(known) == 3
    assert not packing.encoded(WORDS)


def test_packed_ids_are_the_whole_text(spark):
    whole = Tokenizer.from_file(WORDS)
    given = odd_texts()
    assert list(packing.token_ids(pa.array(given), WORDS)) == [packing.id_bytes(e.ids) for e in whole.encode_batch(given, add_special_tokens=False)]
    rows = [(i, t) for i, t in texts() if i is not None and i != 4]
    pieces = packing.pack(table(spark, rows), WORDS, end_id=2, capacity=256).collect()
    for i, t in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == packing.id_bytes([*whole.encode(t or "", add_special_tokens=False).ids, 2])
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for held in sequences.values():
        total = 0
        for offset, length in sorted(held):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    with pytest.raises(ValueError):
        packing.pack(table(spark), WORDS, 2, capacity=100)


def test_secret_structures():
    """All keys and tokens here are made up."""
    part = lambda x: base64.urlsafe_b64encode(x).rstrip(b"=").decode()
    signed = ".".join([part(json.dumps({"alg": "HS256"}).encode()), part(b'{"sub":"1"}'), part(b"made up")])
    number = b"\x02\x04\x01\x02\x03\x04"
    rsa = base64.b64encode(b"\x30" + bytes([9 * len(number)]) + 9 * number).decode()
    field = lambda x: len(x).to_bytes(4, "big") + x
    ssh = base64.b64encode(field(b"ssh-ed25519") + field(b"k" * 32)).decode()
    kinds = lambda t: [k for *_, k in secrets.found_in(t)]
    assert kinds(f"x {signed} y") == ["signed_token"]
    assert kinds(f"-----BEGIN KEY-----\n{rsa[:40]}\n{rsa[40:]}\n-----END KEY-----") == ["der_key"]
    assert kinds(f"key {ssh}") == ["ssh_key"]
    assert kinds("eyJub3Qi.abc.def " + "A" * 40 + " plain") == []
    assert secrets.found_in('Password = "abc12" API_KEY: abcdef') == [(19, 34, "assign")]
    assert kinds("AKIA" + "A" * 16 + " " + "0" * 24 + " AKIA" + "A" * 15 + " " + "0" * 23) == ["access", "hex"]


def test_keys_below_long_lines():
    """Structures of keys made up for the test, without any real key, in lines as key files have them."""

    def element(tag: int, *parts: bytes) -> bytes:
        data = b"".join(parts)
        return bytes([tag, 0x82]) + len(data).to_bytes(2, "big") + data

    algorithm = element(0x30, element(0x06, b"\x2a\x03"))
    for key in (element(0x30, element(0x02, b"\0"), algorithm, element(0x04, bytes(200))), element(0x30, algorithm, element(0x04, bytes(130)))):
        encoded = base64.b64encode(key).decode()
        lines = "\n".join(encoded[k : k + 64] for k in range(0, len(encoded), 64))
        for before in ("", "x" * 30 + "\n", "Headline" * 5 + "\r\n", "M" * 64 + "\n" + "x" * 64 + "\n"):
            assert secrets.found_in(before + lines + " end") == [(len(before), len(before + lines), "der_key")]


def test_secrets_of_a_table(spark):
    assert secrets.secret_spans(table(spark)).where(F.size("secrets") == 0).count() == len(texts())


def test_languages(spark):
    """Two made-up languages of different letters."""
    make = lambda letters, k: " ".join("".join(random.Random(k * 99 + j).choices(letters, k=5)) for j in range(30))
    rows = [(k, make("abcde" if k % 2 else "vwxyz", k), "low" if k % 2 else "high") for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, F.col("doc_id") < 80)
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[k]["lang_pred"] == lang and 0.5 < found[k]["score"] <= 1 for k, _, lang in rows)
    odd = language_id.identify(table(spark), model).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {None, 5, 6, 7, 14} and len(odd) == len(texts())
    assert language_id.recognised(docs.unionByName(table(spark).select(docs.columns)), model, 0.5).where("text is null").count() == 0
    with pytest.raises(ValueError):
        language_id.fit(docs.limit(0), F.lit(True))


def test_passages_equal_brute_force():
    chosen = random.Random(3)
    for trial in range(200):
        items = [(str(i), " ".join(chosen.choices("abc", k=chosen.choice([0, 1, 2, 3, 5, 6, 9])))) for i in range(4)]
        automaton = decontaminate.Automaton(4)
        for i, t in items:
            automaton.add(i, t.encode())
        doc = [x.encode() for x in chosen.choices("abcd", k=30)]
        hit, names = set(), set()
        for i, t in items:
            w = t.encode().split()
            for part in [w] if 0 < len(w) < 4 else [w[k : k + 4] for k in range(len(w) - 3)]:
                for k in range(len(doc) - len(part) + 1):
                    if doc[k : k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        names.add(i)
        spans, found = automaton.finish().match(doc)
        assert {k for a, b in spans for k in range(a, b)} == hit and found == names, trial


def test_passages_go(spark, monkeypatch):
    passage = words(7, 15)
    items = spark.createDataFrame([(1, passage), (2, words(8, 15)), (3, None), (None, "")], "item_id long, text string")
    docs = table(spark, [*texts(), (20, f"{words(6, 40)}, {passage.upper()}! end"), (21, passage)])
    for most in (decontaminate.BLOCK_WORDS, 10):  # all items together, then one automaton for each
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", most)
        found = {r["doc_id"]: r for r in decontaminate.contamination(docs, items).collect()}
        assert found[20]["item_ids"] == ["1"] and [tuple(s) for s in found[20]["spans"]] == [(40, 55)] and not found[1]["spans"]
        left = {r["doc_id"]: r["text"] for r in decontaminate.decontaminated(docs, items).collect()}
        assert left[20] == f"{words(6, 40)}, ! end" and 21 not in left and left[5] is None and left[1] == words(1, 120)


def test_share_of_passages_counts_over_all_automata(spark, monkeypatch):
    """Two items make up 60 % of one document; in another they overlap, and the second one's rest is short."""
    one, two, own = words(61, 12, 10_000), words(62, 12, 10_000), words(63, 16, 10_000)
    items = spark.createDataFrame([("a", one), ("b", two), ("c", " ".join(one.split()[6:]) + " x1 x2 x3 x4")], "item_id string, text string")
    rows = [(1, f"{one} {own} {two}"), (2, f"{own} {one} x1 x2 x3 x4 {own}")]
    for most in (1_000_000, 5):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", most)
        left = decontaminate.decontaminated(table(spark, rows), items).collect()
        assert [(r["doc_id"], r["text"].split()) for r in left] == [(2, own.split() * 2)]
