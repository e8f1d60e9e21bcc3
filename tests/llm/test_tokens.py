"""Token files, rank codec, token counts and packing, each against the tokenizer used directly."""

import io
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cutover.llm import rank_codec, token_counts
from cutover.llm.packing import pack_documents, pack_ends
from cutover.llm.pieces import encode_text, tokenizer_file
from cutover.llm.token_counts import token_count
from cutover.llm.token_files import DamagedFrame, TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from tests.llm.rows import odd_table, odd_texts, prose, table

BPE = tokenizer_file("byte_bpe_50k.json")
RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(BPE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(ids_of):
    texts = [*odd_texts(), "a  b", "a\n b", "\n a\n", "BY!! THOU!!", "ab.\ncd", "a ", " a", "ÀÉ?! ×a ÷.", "of#%&$$$ x"]
    for text in texts:
        assert np.frombuffer(encode_text(BPE, text or ""), "<u4").tolist() == ids_of(text), repr(text)[:80]


def test_token_files_round_trip(spark, ids_of):
    docs = odd_table(spark)
    files = write_token_files(docs, BPE, end_id=2)
    got = sorted(read_token_files(files).collect(), key=lambda row: row["start"])
    want = sorted(((row["doc_id"], row["text"]) for row in docs.collect()), key=lambda row: (row[0] is not None, row[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(got, want, strict=True):
        ids = ids_of(text) + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    some = read_token_files(files, [5, 9]).collect()
    assert Counter(row["doc_id"] for row in some) == {5: 1, 9: 2}


def test_token_files_of_an_empty_table(spark):
    assert read_token_files(write_token_files(table(spark, []), BPE)).collect() == []


class Memory(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_a_reader_opens_only_the_frames_it_needs():
    out = Memory()
    writer = TokenFileWriter(out, width=2, frame_bytes=1000)
    docs = {doc_id: np.random.default_rng(doc_id).integers(0, 50_000, size) for doc_id, size in enumerate([0, 5000, 3, 400, 400, 7])}
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.close()
    reader = TokenFileReader(out)
    opened = []
    frame = reader.frame
    reader.frame = lambda k: opened.append(k) or frame(k)
    [(doc_id, start, ids)] = reader.documents([5])
    assert (doc_id, start, np.frombuffer(ids, "<u4").tolist()) == (5, 5803, docs[5].tolist())
    assert len(set(opened)) == 1
    assert [np.frombuffer(ids, "<u4").tolist() for _, _, ids in reader.documents()] == [ids.tolist() for ids in docs.values()]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole.startswith(docs[1].astype("<u2").tobytes())  # ordinary tools read the file too


def test_a_damaged_frame_is_noticed():
    out = Memory()
    writer = TokenFileWriter(out, frame_bytes=1000)
    writer.add(1, np.arange(2000))
    writer.close()
    reader = TokenFileReader(out)
    reader._sizes[0, 2] ^= 1
    with pytest.raises(DamagedFrame):
        list(reader.documents())


def test_rank_codec_equals_the_library_and_decodes_to_the_same_bytes(spark):
    ranks = {token: rank for token, rank in rank_codec.encodings(RANKS)[0]._mergeable_ranks.items()}
    plain = tiktoken.Encoding("plain", pat_str=rank_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_table(spark)
    ids = docs.select("text", rank_codec.encode(docs["text"], RANKS).alias("ids"))
    for row in ids.select("text", "ids", rank_codec.decode(ids["ids"], RANKS).alias("raw")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(row["text"] or "")
        assert row["raw"] == (row["text"] or "").encode()


def test_long_texts_are_cut_only_where_ids_stay_the_same():
    plain = rank_codec.encodings(RANKS)[0]
    for text in (prose(3, 40_000), "a" + " " * 150_000 + "b", "a" + "\n" * 120_000 + "b c", "a" + " " * 120_000, "x \n" * 50_000):
        assert rank_codec.encode_text(RANKS, text) == plain.encode_ordinary(text)
    spaces = rank_codec.encode_text(RANKS, "a" + " " * 2_000_000 + "b")  # more than the library takes in one run
    assert plain.decode_bytes(spaces) == b"a" + b" " * 2_000_000 + b"b"


def test_token_counts(spark, ids_of):
    docs = odd_table(spark)
    for row in docs.select("text", token_count(docs, BPE, words=5).alias("count")).collect():
        assert row["count"] == len(ids_of(row["text"]))
    empty = table(spark, [])
    assert empty.select(token_count(empty, BPE)).collect() == []


def test_packing_places_every_token_once(spark, ids_of):
    docs = odd_table(spark).union(table(spark, [(100 + k, prose(k, 20 + 13 * k)) for k in range(120)]))
    rows = pack_documents(docs.coalesce(2), BPE, end_id=0).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"] > 0
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for row in docs.filter("doc_id is not null and doc_id <> 9").collect():
        found = sorted(pieces[row["doc_id"]], key=lambda piece: piece["start"])
        assert np.frombuffer(b"".join(piece["ids"] for piece in found), "<u4").tolist() == ids_of(row["text"]) + [0]
        assert {piece["doc_tokens"] for piece in found} == {sum(piece["length"] for piece in found)}
    for found in sequences.values():
        at = 0
        for piece in sorted(found, key=lambda piece: piece["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at == 1024 or at & (at - 1) == 0 and at < 1024
    assert pack_documents(table(spark, []), BPE, end_id=0).collect() == []


def test_most_ends_are_placed_uncut():
    draw = np.random.default_rng(1)
    ends = [(at, 0, int(size)) for at, size in enumerate(draw.integers(1, 1024, 4000))]
    pieces = [piece for sequence in pack_ends(ends) for piece in sequence]
    assert sum(size for _, _, size in pieces) == sum(size for _, _, size in ends)
    assert len(pieces) < 1.2 * len(ends)


def test_tokenizers_come_from_the_folder_given(tmp_path):
    assert tokenizer_file("a.json", str(tmp_path)) == os.path.join(tmp_path, "a.json")


def test_counting_shuffles_no_words(spark):
    docs = table(spark, [(at, prose(at, 50)) for at in range(30)])
    counted = docs.select(token_count(docs, tokenizer_file("byte_bpe_50k.json")).alias("n"))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert len(token_counts.frequent_words(BPE, words=7)) == 7
    assert token_counts.frequent_words(BPE, words=0) == []


def test_counting_reads_no_text_beforehand(spark):
    docs = spark.range(3).select(F.raise_error(F.lit("text was read")).cast("string").alias("text"))
    docs.select(token_count(docs, BPE))
    assert {"the", "of", "and"} <= {*token_counts.frequent_words(BPE, words=200)}
