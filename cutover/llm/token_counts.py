"""Token counts of texts from a small table of frequent words and per-worker caches.

Counting tokens needs the length in tokens of every word, not the tokens. The
lengths of frequent words are worked out once and broadcast; other words are encoded
where they occur and kept in the worker's cache. No word is shuffled, and texts are read once.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.llm.pieces import KEPT_LENGTH, PieceCache, load_tokenizer, piece_encoder, token_text

FREQUENT_WORDS = 20_000


def frequent_words(tokenizer: str, words: int = FREQUENT_WORDS) -> list[str]:
    """At most ``words`` frequent words, most frequent first, from the tokenizer's vocabulary.

    A BPE vocabulary lists the words that were frequent in the tokenizer's training texts as tokens of
    their own, in the order in which they were merged. So no text has to be read to find them.
    """
    vocabulary = load_tokenizer(tokenizer).get_vocab(with_added_tokens=False)
    texts = map(token_text, sorted(vocabulary, key=vocabulary.get))
    found = (text[1:] for text in texts if text and text[0] == " ")
    return [word for word in found if word and not any(map(str.isspace, word)) and len(word) <= KEPT_LENGTH][:words]


_lengths: dict[str, PieceCache] = {}


def token_count(docs: DataFrame, tokenizer: str, text_col: str = "text", words: int = FREQUENT_WORDS) -> Column:
    """A column of ``docs`` with the number of tokens in each text, 0 for a NULL or empty one.

    ``tokenizer`` names the JSON file of a byte-level BPE tokenizer. Counts equal those
    of the tokenizers library without added special tokens; special strings inside
    a text count as the library has them by default.
    """
    frequent = frequent_words(tokenizer, words)
    encode = piece_encoder(tokenizer)
    lengths = bytes(min(255, len(encode(" " + word))) for word in frequent)
    table = docs.sparkSession.sparkContext.broadcast(("\n".join(frequent), lengths))
    name = uuid.uuid4().hex

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if name not in _lengths:
            _lengths.clear()
            known, size = table.value
            encode = piece_encoder(tokenizer)
            known = {word: n for word, n in zip(known.split("\n"), size) if word and n < 255}
            _lengths[name] = PieceCache(lambda piece: len(encode(piece)), sum, known)
        of = _lengths[name].of
        return pa.array([of(text.as_py()) if text.is_valid and len(text.as_buffer()) else 0 for text in texts], pa.int64())

    return count(docs[text_col])
