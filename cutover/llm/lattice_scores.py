"""Language-model scores of texts that sum over all ways to cut words into subwords.

The model draws subwords one after another from a unigram distribution; a subword that
begins with ``▁`` starts a word, and one more symbol ends the text. A word's probability
is the sum over all its segmentations, found by a forward recursion in log space. A word
seen in training is also one segment of its own; the share of probability left to spelling
is that of distinct words among all training tokens, the rate at which new words turned up.

The subwords and their order of frequency come from an existing SentencePiece vocabulary;
their probabilities are learnt from the training documents.

Texts are read once. Each task numbers the words of a block of documents and writes the
documents as lists of those numbers. The words of all blocks are then counted and scored, in
a row per word and block, and the values go back to the blocks, so nothing grows
with the corpus but tables that Spark partitions.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.batches import text_slices, texts_of
from cutover.sources.scratch import stored

WORD_START = "▁"
BLOCK_WORDS = 200_000  # distinct words after which a block ends
BLOCK_TOKENS = 4_000_000
PRIOR_WEIGHT = 1000.0  # how many training subwords the vocabulary's own scores count for


@functools.lru_cache(maxsize=2)
def load_pieces(model: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


def prior_shares(model: str) -> np.ndarray:
    """Share of each subword by its score in the vocabulary.

    Scores of a unigram vocabulary are log probabilities. Those of a merge vocabulary are
    negative ranks, read here by Zipf's law as shares inverse to the rank.
    """
    pieces = load_pieces(model)
    scores = np.array([pieces.get_score(at) for at in range(pieces.get_piece_size())])
    ranked = scores.min() < -1000
    weights = 1 / (3 - scores) if ranked else np.exp(scores)
    weights[[at for at in range(len(scores)) if pieces.is_control(at) or pieces.is_unknown(at)]] = 0
    return weights / weights.sum()


def word_scorer(model: str, shares: np.ndarray) -> Callable[[str], float]:
    """A function giving the log10 probability of a word, summed over all segmentations."""
    pieces = load_pieces(model)
    known, single = {}, {}
    for at, share in enumerate(shares):
        if share > 0:
            (single if pieces.is_byte(at) else known)[pieces.id_to_piece(at)] = math.log10(share)
    longest = max(map(len, known), default=1)
    by_byte = [single.get(f"<0x{byte:02X}>", -8.0) for byte in range(256)]
    score_of = known.get

    def score(word: str) -> float:
        text = WORD_START + word
        reached = [0.0]
        for end in range(1, len(text) + 1):
            paths = [
                reached[start] + share
                for start in range(max(0, end - longest), end)
                if (share := score_of(text[start:end])) is not None
            ]
            if text[end - 1] not in known:  # a character without a subword is spelt in bytes
                paths.append(reached[end - 1] + sum(by_byte[byte] for byte in text[end - 1].encode("utf-8", "replace")))
            best = max(paths)
            reached.append(best + math.log10(sum(10 ** (path - best) for path in paths)) if len(paths) > 1 else best)
        return reached[-1]

    return score


BLOCKS = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        ("tokens", pa.binary()),
        ("place", pa.int32()),
        ("word", pa.string()),
        ("n", pa.int64()),
    ]
)
BLOCKS_DDL = "block long, doc_id long, held_out boolean, tokens binary, place int, word string, n long"


def _rows(**columns) -> pa.RecordBatch:
    """Rows of ``BLOCKS`` with the columns given and NULL in the others."""
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in BLOCKS]
    return pa.RecordBatch.from_arrays(arrays, schema=BLOCKS)


def number_words(batches):
    """Per document its words as numbers of its block, and per block the words with their training counts."""
    block = TaskContext.get().partitionId() << 32
    numbers, counts, tokens = _numbering(), np.zeros(0, np.int64), 0

    def words_of_block():
        words = list(numbers)
        for at in range(0, len(words), 50_000):
            part = pa.array(words[at : at + 50_000], pa.binary()).cast(pa.string())
            yield _rows(block=[block] * len(part), place=np.arange(at, at + len(part)), word=part, n=counts[at : at + len(part)])

    for batch in text_slices(batches, "text"):
        docs = [np.fromiter(map(numbers.__getitem__, text.encode("utf-8", "replace").lower().split()), np.int32) for text in texts_of(batch, "text")]
        held_out = batch.column("held_out").to_pylist()
        learnt = [doc for doc, out in zip(docs, held_out) if not out]
        counts = np.pad(counts, (0, len(numbers) - len(counts)))
        if learnt:
            counts += np.bincount(np.concatenate(learnt), minlength=len(numbers))
        tokens += sum(map(len, docs))
        yield _rows(block=[block] * len(docs), doc_id=batch.column("doc_id"), held_out=held_out, tokens=[doc.tobytes() for doc in docs])
        if len(numbers) > BLOCK_WORDS or tokens > BLOCK_TOKENS:
            yield from words_of_block()
            block, numbers, counts, tokens = block + 1, _numbering(), np.zeros(0, np.int64), 0
    yield from words_of_block()


def _numbering() -> defaultdict:
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def count_subwords(words: DataFrame, model: str) -> np.ndarray:
    """Occurrences of each subword in the best segmentations of the distinct ``words``.

    Each word counts once, as spelling matters for words that are new, not for frequent ones.
    """

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for ids in load_pieces(model).encode(batch.column("word").to_pylist(), num_threads=1):
                found.update(ids)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], names=["piece", "n"])

    out = np.zeros(load_pieces(model).get_piece_size())
    for piece, n in words.select("word").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect():
        out[piece] = n
    return out


RESULT = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def score_documents(docs: DataFrame, held_out: Column, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, learnt from the documents where ``held_out`` is false.

    ``model`` names a SentencePiece file. Tokens are words between ASCII white space, with
    A-Z in lower case, and one end per text. Besides ``score`` there are ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and as a yardstick
    ``base_score``, the add-one word unigram. A NULL text counts as an empty one, which is its
    end alone. Without training documents the vocabulary's own scores are used.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(rows.mapInArrow(number_words, BLOCKS_DDL), "word-blocks")
    texts = blocks.filter("word is null")
    of_word = Window.partitionBy("word")  # a row per block that uses the word, so it grows by one for millions of tokens
    first = F.row_number().over(of_word.orderBy("block", "place")) == 1
    words = blocks.filter("word is not null").select("block", "place", "word", F.sum("n").over(of_word).alias("n"), first.alias("first"))
    words = stored(words, "words")
    learnt = words.filter("first and n > 0")
    known, total = learnt.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.filter("not held_out").count()
    train_tokens, distinct = total + ends, known + (ends > 0)

    shares = count_subwords(learnt, model) + PRIOR_WEIGHT * prior_shares(model)
    shares, name = shares / shares.sum(), uuid.uuid4().hex
    spelt = max(1, distinct)  # weight of spelling against the counts of whole words
    smooth, everything = math.log10(train_tokens + distinct + 1), math.log10(train_tokens + spelt)
    end_score = math.log10(max(1, ends)) - everything

    @F.arrow_udf("double")
    def word_score(column: pa.Array, counts: pa.Array) -> pa.Array:
        score = _scorer(name, model, shares)
        places = column.dictionary_encode()  # equal words follow one another, so each is scored about once
        spellings = np.array([score(word) + math.log10(spelt) for word in places.dictionary.to_pylist()])[places.indices.to_numpy()]
        seen = counts.to_numpy()
        return pa.array(np.where(seen > 0, np.log10(seen + 10**spellings), spellings) - everything)

    values = words.select("block", "place", "n", word_score("word", "n").alias("score"))

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        place = values.column("place").to_numpy()
        seen, scores = np.zeros(len(place)), np.zeros(len(place))
        seen[place], scores[place] = values.column("n").to_numpy(), values.column("score").to_numpy()
        known, base = seen > 0, np.log10(seen + 1) - smooth
        out = []
        for doc_id, out_of, tokens in zip(*(texts.column(name).to_pylist() for name in ("doc_id", "held_out", "tokens"))):
            at = np.frombuffer(tokens, np.int32)
            out.append((doc_id, out_of, len(at) + 1, int(known[at].sum()) + (ends > 0), base[at].sum() + math.log10(ends + 1) - smooth, scores[at].sum() + end_score))
        return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), RESULT)], schema=RESULT)

    scored = (
        texts.select("block", "doc_id", "held_out", "tokens")
        .groupBy("block")
        .cogroup(values.groupBy("block"))
        .applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


_scorers: dict[str, Callable[[str], float]] = {}


def _scorer(name: str, model: str, shares: np.ndarray) -> Callable[[str], float]:
    """The worker's scorer of one run, built once."""
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = word_scorer(model, shares)
    return _scorers[name]
