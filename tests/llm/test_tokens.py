"""Tokenizing operators against the libraries themselves, exact round trips and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import byte_bpe, packing, token_counts, token_files
from carelake.llm.tokenize import encoder


def library_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library_on_random_text(tokenizer, name):
    rnd, path = random.Random(3), tokenizer(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for _ in range(2_000):
        text = "".join(rnd.choice("ab \n\t'sS!1é́\x85\x1f日Σ　") for _ in range(rnd.randint(0, 30)))
        assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, make_docs, odd_rows, tokenizer, scratch_dir):
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(make_docs(odd_rows).withColumn("ids", F.lit(1)), f"{scratch_dir}/tokens", path)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    expected = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0]))
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], ids) == (doc_id, start, [*library_ids(path, text), 2])
        start += len(ids)


def test_token_files_of_no_documents(spark, make_docs, tokenizer, scratch_dir):
    token_files.write_token_files(make_docs([]), f"{scratch_dir}/none", tokenizer("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("n", [1, 63, 5_000, 300_001])
def test_segment_coding_is_exact_and_compact(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000).astype("<u4")
    segment = token_files.encode_segment(ids)
    assert (token_files.decode_segment(segment) == ids).all()
    if n > 100_000:
        share = np.unique(ids, return_counts=True)[1] / n
        entropy = -(share * np.log2(share)).sum() * n / 8
        assert sum(len(b["words"]) + len(b["states"]) for b in segment["blocks"]) < entropy * 1.1


def test_damaged_block_is_noticed():
    segment = token_files.encode_segment(np.arange(5_000, dtype="<u4") % 97)
    words = bytearray(segment["blocks"][0]["words"])
    words[100] ^= 1  # deliberately corrupted for the test
    segment["blocks"][0]["words"] = bytes(words)
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_segment(segment)


def test_packing_places_every_piece(make_docs, odd_rows, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    docs = make_docs(odd_rows).withColumn("offset", F.lit("clash"))
    rows = packing.pack_pieces(packing.cut_documents(docs, path)).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    whole = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == 4), key=lambda r: r["piece"]))
    assert np.frombuffer(whole, "<u4").tolist() == [*library_ids(path, odd_rows[3][1]), 2]
    total = sum(r["length"] for r in rows)
    assert total == sum(len(library_ids(path, text)) + 1 for _, text in odd_rows)
    assert len(sequences) == -(-total // 1024)
    assert packing.pack_pieces(packing.cut_documents(make_docs([]), path)).count() == 0


def test_two_shorter_pieces_replace_the_smallest():
    # Greedy filling gives 6 + 3 and leaves a gap of 1; 2 + 2 fill it in place of the 3.
    runs = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(zip((runs["key"] >> 44).tolist(), runs["sequence"].tolist(), strict=True)) == [(2, 0), (2, 0), (3, 1), (6, 0)]


def test_repeated_fillings_equal_a_plan_of_single_sequences():
    rnd = random.Random(5)
    for _ in range(30):
        histogram = {length: rnd.randint(1, 40) for length in rnd.sample(range(1, 65), 12)}
        runs = packing.plan_sequences(histogram, 64)
        left, n = np.zeros(65, "i8"), 0
        left[list(histogram)] = list(histogram.values())
        while left.any():
            for length in packing._fill(left.copy(), 64):
                left[length] -= 1
            n += 1
        firsts = np.append(runs["key"], 0)
        last = 0
        for length, count in histogram.items():
            own = np.flatnonzero(runs["key"] >> 44 == length)
            ends = np.append(firsts[own[1:]], length << 44 | count)
            last = max(last, int((runs["sequence"][own] + ends - runs["key"][own]).max()))
        assert last == n


def test_byte_bpe_round_trip(make_docs, odd_rows, tokenizer):
    encoding = byte_bpe.load_encoding(tokenizer("byte_bpe_50k.tiktoken"))
    rows = byte_bpe.encode_documents(make_docs(odd_rows).withColumn("ids", F.lit(0)), tokenizer("byte_bpe_50k.tiktoken")).collect()
    expected = sorted((str(i), encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_rows)
    assert sorted((str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in rows) == expected


def test_long_texts_are_cut_where_no_match_is_split(tokenizer):
    rnd, encoding = random.Random(9), byte_bpe.load_encoding(tokenizer("byte_bpe_50k.tiktoken"))
    for _ in range(300):
        text = "".join(rnd.choice("ab  \n\t'sS!1é　") for _ in range(200))
        assert byte_bpe.encode_text(encoding, text, long_text=rnd.randint(1, 50)) == encoding.encode_ordinary(text)


def test_trie_counts_equal_brute_force(make_docs, odd_rows, tokenizer):
    path = tokenizer("byte_bpe_50k.tiktoken")
    counter, _ = token_counts.load_counter(path)
    rnd = random.Random(2)
    sample = list({"".join(rnd.choice("the ion\né-") for _ in range(rnd.randint(1, 60))).encode() for _ in range(1_500)})
    assert counter.count(sample).tolist() == [counter.count_one(w) for w in sample]
    got = {(r["doc_id"], r["n_tokens"]) for r in token_counts.count_tokens(make_docs(odd_rows), path).collect()}
    assert got == {(i, sum(counter.count_one(w.encode()) for w in token_counts._WORDS.findall(t or ""))) for i, t in odd_rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_latin_words_get_the_ids_of_the_library(tokenizer, name):
    # Words made up for the test.
    for text in ["", "Äpfel ÉTÉ, İzmir ǅep ſtraße. ǰ!", "é.. º? µm ª_a 'S x's, ¿Qué?", "é Σας Ñu; \x85 Ÿ"]:
        assert np.frombuffer(encoder(tokenizer(name)).encode(text), "<u4").tolist() == library_ids(tokenizer(name), text)
