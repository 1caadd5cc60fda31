"""Token files: an exact round trip, against the tokenizer on whole texts."""

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contractlens.llm import huffman, queries, token_files
from contractlens.llm.word_tokens import WordEncoder
from contractlens.session import work_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with characters that tokenizers treat in ways of their own.
ODD = [
    None, "", " ", "\n\t\r\x0b\x0c", "a", "It's l'été, don't! ’s 'S", "<|endoftext|> <|ENDOFTEXT|>x<|startoftext|>", "İstanbul ΣΑΣ ǅ ﬁ K Å",
    "é ́a .́ a.́b", "12,5€ ½ ² ٣", "a\x1cb\x85c d e​f", "ÀÉ ß ẞ ª º µ a×b a÷b", "漢字 かな 😀😀!!", "\x00a\x00", "x" * 300_000, " " * 300_000 + "end",
    "one two. " * 20_000, ".,;:!?()\"" * 3000, "(\"a'b\"'s')",
]


def test_words_alone_have_the_ids_they_have_in_a_text(spark, small):
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER)
    texts = ODD + [r[0] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    ids, rows = encoder.column(pa.array(texts))
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        assert ids[rows[i] : rows[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="alone"):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _plain_cost(counts):
    heap, cost = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000])
def test_code_is_as_short_as_can_be_and_decodes(n):
    rng = np.random.default_rng(n)
    counts = (rng.pareto(1, n) * 10).astype(int) + 1
    counts[n // 2 + 1 :: 3] = 0
    free, short = huffman.code_lengths(counts, 24), huffman.code_lengths(counts, 12)
    if n > 1:
        assert (free * counts).sum() == _plain_cost(counts)
        assert short.max() <= 12 and (0.5 ** short[short > 0]).sum() == 1
    sizes = rng.integers(0, 500, 60)
    ids = rng.choice(np.flatnonzero(counts), sizes.sum())
    for lengths in (free, short):
        code = huffman.Code(lengths)
        packed, offsets, bits, _ = code.pack(ids, np.append(0, np.cumsum(sizes)))
        assert (code.unpack(packed, offsets, bits, sizes) == ids).all()


def test_files_give_back_every_document_in_order(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(i * 7 % 101, text, "x", i) for i, text in enumerate(ODD * 2)] + [(None, "none", "x", 0), (3, "again", "x", 0), (3, "again", "x", 0)]
    folder = work_path(spark, "files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3), TOKENIZER, 2, folder)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = sorted(((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in rows), key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in found] == [r[0] for r in expected]
    assert sorted((r["doc_id"] or -1, tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == sorted((r[0] or -1, r[1]) for r in expected)
    sizes = [r["n_tokens"] for r in found]
    assert sizes == [len(r["ids"]) // 4 for r in found] and [r["start"] for r in found] == (np.cumsum(sizes) - sizes).tolist()


def test_no_documents_give_empty_files_and_unfinished_ones_an_error(spark):
    folder = work_path(spark, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
    with pytest.raises(Exception, match="shards"):
        token_files.read_token_files(spark, work_path(spark, "never-written"))


def test_checksums_are_those_of_the_ids(spark, tiny):
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    texts = dict(spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect())
    found = queries.token_file_contents(spark, tiny)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    found = sorted(found.collect())
    assert [r["doc_id"] for r in found] == sorted(texts)
    for row in found:
        ids = np.array(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
