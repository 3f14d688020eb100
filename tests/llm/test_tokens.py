"""Token counts and packed sequences against the tokenizer libraries themselves."""

import os
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from hurstlab.llm.packing import END_OF_TEXT, LATIN_LETTERS, ChunkIds, best_two_fit, pack
from hurstlab.llm.token_counts import count_tokens


def table(spark, texts):
    rows = [(i, t, "extra", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, n_tokens int").repartition(4)


def test_counts_equal_sentencepiece(spark, odd_texts, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r.doc_id: r for r in count_tokens(table(spark, odd_texts), file).collect()}
    for i, text in enumerate(odd_texts):
        assert got[i].n_tokens == len(model.encode(text or "")), repr(text)[:80]
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (got[i].n_tokens > 4096)


def test_packed_sequences_hold_the_documents(spark, odd_texts, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = pack(table(spark, odd_texts), file, size=256, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length <= 256
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts):
        pieces = sorted(documents[i], key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_TEXT]
        assert [x for r in pieces for x in r.ids] == ids, repr(text)[:80]
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_single_words_need_only_the_merges(tokenizer_dir, monkeypatch):
    ids = ChunkIds(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    words = [space + a + b for space in ("", " ") for a in LATIN_LETTERS for b in ("", "é", "tion", "ÿß")]
    others = ["  a", "a1", "don't", " ª", " \u0130x", "", " ", "a\n", "<|endoftext|>"]
    texts = [*others[:4], *words, *others[4:]]
    expected = [np.array(ids.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    whole, seen = ids.encoded_whole, []
    monkeypatch.setattr(ids, "encoded_whole", lambda texts: seen.extend(texts) or whole(texts))
    assert ids.encoded(texts) == expected
    assert seen == others


def test_second_fit_improves_a_greedy_bin():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedy fills 6 + 3; 6 + 2 + 2 is full
    bins, total = best_two_fit(counts)
    assert sorted(bins[0][0]) == [2, 2, 6] and total == 2


def test_empty_tables(spark, tokenizer_dir):
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert count_tokens(empty, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
    assert pack(empty, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
