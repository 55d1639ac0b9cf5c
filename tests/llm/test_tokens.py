"""Token ids, packing and edits against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import jobs, packing, token_counts, tokens

ODD = ["", " ", "  ", "a   b", "a \n b", "\n \nb", "x<|endoftext|> y", "x  <|endoftext|>  y", "  \tif x:\n\n        y\n", "I'm 12 don't!!", "é\x85 \x1c b"]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(jobs.vocabulary())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def noise(rng, most):
    return "".join(rng.choice("ab   \n\t.1'sé\x1c\x85") for _ in range(rng.randint(0, most)))


def ids_of(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_are_the_tokenizers(encoder, tokenizer, monkeypatch):
    rng = random.Random(1)
    for size in (3, 1 << 20):
        monkeypatch.setattr(tokens, "SLICE", size)
        for text in ODD + [noise(rng, 15) for _ in range(3000)]:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer, text)


def test_first_fit_equals_a_search_from_the_left():
    rng = random.Random(2)
    for _ in range(200):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 40))), reverse=True)
        room, want = [20] * len(sizes), []
        for size in sizes:
            at = next(i for i, r in enumerate(room) if r >= size)
            want.append((at, 20 - room[at]))
            room[at] -= size
        assert packing.first_fit(sizes, 20) == want


def test_pieces_give_back_every_document(spark, tokenizer):
    rng = random.Random(3)
    texts = [None, *ODD, "word " * 3000, *(noise(rng, 400) for _ in range(60))]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, start int")
    large = spark.createDataFrame([(None, "a"), ((1 << 53) + 1, "b")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack(large, jobs.vocabulary()).collect()} == {None, (1 << 53) + 1}
    found = packing.pack(docs.filter("doc_id is not null").distinct(), jobs.vocabulary(), 64, group=20).collect()
    pieces, bins = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*ids_of(tokenizer, text or ""), 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for placed in bins.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(len(p) for p in pieces.values()) and packing.pack(docs, jobs.vocabulary(), 64).filter(
        "doc_id is null").count() == 1
    assert packing.pack(docs.limit(0), jobs.vocabulary()).count() == 0


def test_edits_leave_the_counts_of_the_new_text(encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 2)
    rng = random.Random(4)
    for _ in range(3000):
        text = noise(rng, 40)
        tree = token_counts.plant(text, encoder)
        for _ in range(2):
            cuts = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3)))
            edits = [(a, b, noise(rng, 3)) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
            want = text
            for a, b, new in reversed(edits):
                want = want[:a] + new + want[b:]
            text, _ = token_counts.edit(text, tree, edits, encoder)
            assert text == want
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoder.ids(text)) // 4)


def test_an_edit_in_indented_text_encodes_its_surroundings(encoder):
    text = "".join(f"    if value_{i}:\n\t\tcall   {i}\n\n" for i in range(2000))
    tree = token_counts.plant(text, encoder)
    new, encoded = token_counts.edit(text, tree, [(30_000, 30_004, "x")], encoder)
    assert tree.tokens[1] == len(encoder.ids(new)) // 4
    assert encoded < 1500


def test_edited_columns(spark, encoder):
    texts = [None, "", "call 5551234567 or 99999 now", "nothing here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, jobs.vocabulary()).withColumn(
        "edits", token_counts.replacements(F.col("text"), "[0-9]{5,}", "#"))
    found = {r.doc_id: r.edited for r in token_counts.apply_edits(rows, jobs.vocabulary()).collect()}
    for i, new in enumerate(["", "", "call # or # now", "nothing here"]):
        assert (found[i].text, found[i].tree.tokens[1]) == (new, len(encoder.ids(new)) // 4)
    assert found[3].encoded == 0
