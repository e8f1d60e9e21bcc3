"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw text of labelled documents; a text is compressed with every
dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLED_DOCS = 200
MOST_DOCS = 1_000  # Spark drops further rows before it shuffles them, up to this number
DICTIONARY_BYTES = 96 << 10
BLOCK_BYTES = 1024
NARROW_MARGIN = 0.003


def learn_dictionaries(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sampled_docs: int = SAMPLED_DOCS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """Lower-cased sample text per language, ``dictionary_bytes`` long at most.

    The sample is bounded. Documents are taken by their hashed ids, least first, ``MOST_DOCS`` at most. Each
    gives one passage from a place that its hash sets, no longer than a ``sampled_docs``-th of the dictionary, until
    that is full. So long documents give equal shares, and a language of short ones uses more of
    them. Rows without text or language are skipped.
    """
    share = max(1, dictionary_bytes // sampled_docs)
    mark = F.xxhash64("doc_id")
    start = F.pmod(mark, F.greatest(F.length("text") - share, F.lit(0)) + 1) + 1
    order = Window.partitionBy("lang").orderBy("mark", "doc_id", "text")
    rows = (
        docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
        .filter("text <> '' and lang is not null")
        .select("doc_id", mark.alias("mark"), F.lower(F.substring("text", start.cast("int"), F.lit(share))).alias("text"), "lang")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= MOST_DOCS)
        .withColumn("before", F.sum(F.least(F.octet_length("text"), F.lit(share)) + 1).over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.coalesce("before", F.lit(0)) < dictionary_bytes)
        .orderBy("lang", "place")
        .select("lang", "text")
        .collect()
    )
    out: dict[str, bytes] = {}
    for row in rows:
        out[row["lang"]] = out.get(row["lang"], b"") + row["text"].encode()[:share] + b"\n"
    return {lang: text[:dictionary_bytes] for lang, text in out.items()}


@functools.lru_cache(maxsize=4)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """A compressor per language; matches of four bytes count, so that word parts tell, and frames carry no size or checksum."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=17, hash_log=17, search_log=2, min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False
    )
    out = []
    for lang, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        out.append((lang, zstandard.ZstdCompressor(dict_data=data, compression_params=settings)))
    return out


def classify(text: str | None, packers: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """The language with the smallest compressed size, and how much smaller it is than the next, from 0 to 1.

    A long text is compressed in blocks, as otherwise its own beginning would serve as its
    dictionary. The first language in order wins a tie, with a margin of 0.
    """
    if not text or not packers or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = text.lower().encode()
    blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(packer.compress(block)) for block in blocks), lang) for lang, packer in packers)
    best, lang = sizes[0]
    return lang, 1.0 if len(sizes) == 1 else 1 - best / sizes[1][0]


def predict_language(text: Column, dictionaries: dict[str, bytes], narrow: float = NARROW_MARGIN) -> Column:
    """A struct of ``lang``, ``score`` and ``accepted`` for each whole text.

    ``score`` is the relative margin between the two smallest sizes. A prediction with
    a margin below ``narrow`` isn't accepted. A text that is NULL or has no letter gives
    ``und``, 0 and FALSE.
    """
    known = tuple(sorted(dictionaries.items()))
    fields = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        packers = compressors(known)
        found = [classify(text, packers) for text in texts.to_pylist()]
        return pa.array([{"lang": lang, "score": score, "accepted": lang != UNDETERMINED and score >= narrow} for lang, score in found], fields)

    return predict(text)
