from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from immostat.llm import byte_pairs, encoding
from immostat.llm.byte_pairs import decode, encode_documents, packed, piece_literal, read_ranks
from immostat.llm.encoding import WordEncoder, read_definition
from immostat.llm.grammar import compress
from immostat.llm.token_counts import context_table, cut_total, length_histogram, length_quantile
from immostat.llm.token_files import SHARD_SCHEMA, read_document, read_documents, write_token_files

#: As the rank files' notes give it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encodings(odd_rows, tokenizer_dir):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(read_definition(tokenizer_dir))
    return [whole.encode(row[1] or "", add_special_tokens=False).ids for row in odd_rows]


def test_words_encode_like_whole_texts(odd_rows, encodings, tokenizer_dir):
    words = WordEncoder(read_definition(tokenizer_dir))
    assert [words.encode(row[1]).tolist() for row in odd_rows] == encodings
    latin = "".join(map(chr, range(0x21, 0x100)))
    rng = random.Random(2)
    others = ["a <|endoftext|>b\u001cc d ΟΔΟΣ e\u0301 \u0301f", "Ab\tc\r\nD\u00a0e \u3000 f", latin, "it's we'LL 'twas''d o'd--'s", "日本 語 İI ǅ"]
    others += [" ".join("".join(rng.choices(latin, k=rng.randrange(1, 9))) for _ in range(50)) for _ in range(200)]
    for text in others:
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_word_cache_is_bounded(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_BYTES", 50_000)
    words = WordEncoder(read_definition(tokenizer_dir))
    for i in range(5000):
        words.encode(f"word{i} " + "y" * 5000)
        assert words.held < 60_000 and len(words) < 300


def test_grammar_round_trip():
    rng = np.random.default_rng(5)
    for ids in (rng.integers(0, 12, 5000), np.full(3000, 7), np.tile(np.arange(50), 60), np.array([3])):
        ends = rng.random(len(ids)) < 0.01
        ends[-1] = True
        grammar, last = compress(ids, ends, 100)
        assert grammar.expand().tolist() == grammar.expand_all().tolist() == ids.tolist()
        assert grammar.spans().sum() == len(ids)
        stops, marks = np.flatnonzero(last) + 1, np.flatnonzero(ends) + 1
        assert len(stops) == len(marks)
        assert grammar.expand(0, stops[0]).tolist() == ids[: marks[0]].tolist()
    assert len(compress(np.tile(np.arange(50), 60), np.zeros(3000, bool), 100)[0].symbols) < 1000


def test_grammar_leaves_no_frequent_pair():
    ends = np.zeros(80_000, bool)
    ends[1999::2000] = True
    copies = np.tile(np.random.default_rng(1).integers(0, 500, 2000), 40)
    grammar, last = compress(copies, ends, 500)
    assert len(grammar.symbols) == 2 * 40 == 2 * last.sum()
    assert (grammar.expand() == copies).all()


def test_token_files_round_trip(spark, odd_docs, odd_rows, encodings, tokenizer_dir, scratch):
    write_token_files(odd_docs, f"{scratch}/tokens", read_definition(tokenizer_dir))
    found = sorted(read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i))
    expected = sorted((row[0] or -1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for row, ids in zip(odd_rows, encodings))
    assert sorted((r.doc_id or -1, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    row = spark.read.schema(SHARD_SCHEMA).parquet(f"{scratch}/tokens").first().asDict()
    ids = {zlib.crc32(np.array([*x, 2], "<u4").tobytes()) for x in encodings}
    assert all(zlib.crc32(read_document(row, i).astype("<u4").tobytes()) in ids for i in range(len(row["doc_ids"])))


def test_token_files_without_documents(spark, no_docs, tokenizer_dir, scratch):
    write_token_files(no_docs, f"{scratch}/none", read_definition(tokenizer_dir))
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_context_table(odd_docs, no_docs, encodings, tokenizer_dir):
    lengths = np.array([len(ids) for ids in encodings])
    contexts = context_table(length_histogram(odd_docs, read_definition(tokenizer_dir))).cache()
    for row in contexts.collect():
        within = lengths <= row.length
        assert (row.documents, row.longer) == ((lengths == row.length).sum(), (~within).sum())
        assert row.tokens_cut == np.minimum(lengths, row.length).sum()
    for limit in (0, 1, 5, 1000, 10**6):
        assert cut_total(contexts, limit) == np.minimum(lengths, limit).sum()
    assert length_quantile(contexts, 0.5) == np.sort(lengths)[(len(lengths) + 1) // 2 - 1]
    assert context_table(length_histogram(no_docs, read_definition(tokenizer_dir))).count() == 0


def test_byte_pairs_equal_tiktoken(spark, odd_docs, odd_rows, no_docs, tokenizer_dir, monkeypatch):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    own = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks={k.encode("iso-8859-1"): v for k, v in ranks.items()}, special_tokens={}
    )
    # One word of 3,000 letters and one text of 12,000 words are among them.
    rows = encode_documents(odd_docs, path).select(
        "row.text", "token_ids", F.sha2(packed(F.col("token_ids"), len(ranks)), 256).alias("digest"),
        decode(F.col("token_ids"), piece_literal(ranks)).alias("bytes"),
    ).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        ids = own.encode_ordinary(row.text or "")
        assert row.token_ids == ids
        assert bytes(row.bytes) == (row.text or "").encode()
        assert row.digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_documents(no_docs, path).count() == 0
    # Words that no map knows: of letters that repeat, of any characters, and one of 20,000 letters.
    rng = random.Random(9)
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 30))) for letters in ("ab", "aeinrst", "aé日\U0001f600 \x00-") for _ in range(700)]
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + ["".join(rng.choices("etaoin", k=20_000)), "a" * 20_000]
    monkeypatch.setattr(byte_pairs, "FREQUENT_WORDS", 10)
    for row in encode_documents(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect():
        assert row.token_ids == own.encode_ordinary(row.row.text)


def test_descriptions_of_plans_leave_out_the_merges(odd_docs, tokenizer_dir, capsys):
    encode_documents(odd_docs, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")).explain()
    described = capsys.readouterr().out
    assert "Subquery" in described and len(described) < 500_000
