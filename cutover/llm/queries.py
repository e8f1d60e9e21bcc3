"""The named queries of this package: each applies one operator to its whole table.

Every function takes the session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import language_id, merkle, multiset_hash, rank_codec, text_divergence, whitening
from cutover.llm.batches import in_fold, lower_ascii
from cutover.llm.lattice_scores import score_documents
from cutover.llm.license_scan import scan_licenses
from cutover.llm.packing import pack_documents
from cutover.llm.pieces import tokenizer_file
from cutover.llm.simhash import near_duplicates
from cutover.llm.token_counts import token_count
from cutover.llm.token_files import read_token_files, write_token_files
from cutover.llm.warc import read_archives, write_archives
from cutover.sources.tables import read_table


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids to seekable files, read them back, and give place, length and checksum of each."""
    files = write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_by_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the rest tell the accuracy."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = language_id.predict_language(F.col("text"), language_id.learn_dictionaries(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, base_dir, "documents").select("doc_id", rank_codec.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(rank_codec.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def quality_by_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document, against references from all documents."""
    docs = read_table(spark, base_dir, "documents")
    figures = text_divergence.quality(F.col("text"), text_divergence.learn_references(docs))
    return docs.select("doc_id", figures.alias("figures")).select("doc_id", "figures.*")


def multiset_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter comes from the next document."""
    pairs = multiset_hash.with_next(read_table(spark, base_dir, "documents"))
    n_chars = F.char_length("text")
    taken = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - taken), F.substring("next_text", F.lit(1), taken))
    prints = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    prints = prints.withColumn("edited_print", multiset_hash.fingerprint(F.col("edited")))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        multiset_hash.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document and the least document id in its group of near duplicates."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    docs = read_table(spark, base_dir, "documents")
    counted = docs.select("doc_id", "text", token_count(docs, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def lattice_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a subword lattice learnt from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    return score_documents(docs, in_fold(F.col("doc_id"), 7, 2), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens: the place and checksum of every piece."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and list the records read back."""
    folder = write_archives(read_table(spark, base_dir, "pages"))
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    page = lambda record: F.regexp_extract(record, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return read_archives(spark, folder, columns).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, by phrases and by whole notices."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def merkle_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A hash and a proof for every document, and whether the proof still holds after some texts were changed.

    One document in five is checked with its text in lower case, as if it had been tampered with.
    """
    docs = read_table(spark, base_dir, "documents")
    leaf = lambda text: merkle.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(in_fold(F.col("doc_id"), 5, 0), F.unhex(leaf(lower_ascii(F.col("text")))))
    proofs = merkle.merkle_manifest(docs, "source", ["doc_id"], leaf(F.col("text")), doc_id=F.col("doc_id"), changed=changed)
    shown = F.coalesce(merkle.digest_text(F.col("changed")), F.col("leaf"))
    folded = proofs.select("doc_id", "leaf", "subroot", "root", merkle.path_hash(F.col("path")).alias("proof_sha256"), merkle.fold(shown, F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding along the first eight principal components of all, with variance one in each."""
    rows = read_table(spark, base_dir, "embeddings")
    steps = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * 1024) + 100_000)
    return whitening.whiten(rows, "vec_id", F.when(whitening.usable(F.col("embedding")), steps))
