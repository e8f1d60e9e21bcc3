"""Language, quality, scores, fingerprints and near duplicates, against brute force on small rows."""

import math
from collections import Counter

import numpy as np
import pytest

from cutover.llm import language_id, lattice_scores, multiset_hash, simhash, text_divergence
from cutover.llm.batches import in_fold
from cutover.llm.golay import nearest, reachable
from cutover.llm.pieces import tokenizer_file
from cutover.operators.components import components
from pyspark.sql import functions as F
from tests.llm.rows import odd_table, odd_texts, prose, table

PIECES = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(3 * k + at, prose(1000 * at + k, 60 + k, lang), lang) for at, lang in enumerate(("en", "de", "fr")) for k in range(40)]
    return table(spark, rows).cache()


def test_held_out_languages_are_told_apart(spark, languages):
    held_out = in_fold(F.col("doc_id"), 4, 2)
    learnt = language_id.learn_dictionaries(languages.filter(~held_out))
    assert set(learnt) == {"en", "de", "fr"}
    rows = languages.filter(held_out).select("lang", language_id.predict_language(F.col("text"), learnt).alias("found")).collect()
    assert len(rows) > 10
    assert sum(row["found"]["lang"] == row["lang"] for row in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(spark, languages):
    learnt = language_id.learn_dictionaries(languages)
    for row in odd_table(spark).select("text", language_id.predict_language(F.col("text"), learnt).alias("found")).collect():
        letters = any(char.isalpha() for char in row["text"] or "")
        assert (row["found"]["lang"] == "und") == (not letters)
        assert 0 <= row["found"]["score"] <= 1
    assert language_id.learn_dictionaries(table(spark, [])) == {}
    [none] = table(spark, [(1, "text")]).select(language_id.predict_language(F.col("text"), {}).alias("found")).collect()
    assert none["found"]["lang"] == "und" and not none["found"]["accepted"]


def test_signs_that_only_look_like_letters(spark, languages):
    learnt = language_id.learn_dictionaries(languages)
    packers = language_id.compressors(tuple(sorted(learnt.items())))
    assert [language_id.classify(text, packers)[0] for text in ("25 ½", "² ① 7", "...")] == ["und"] * 3
    assert language_id.classify("ª the", packers)[0] != "und"


def test_a_language_with_only_short_documents_is_learnt(spark, languages):
    short = "mä jä sä nö ty kö hyvä yö työ pää".split()
    rows = [(1000 + at, " ".join(short[(at * k) % 10] for k in (1, 3, 7)), "fi") for at in range(300)]
    learnt = language_id.learn_dictionaries(languages.unionByName(table(spark, rows)))
    assert len(learnt["fi"]) > 3000
    assert language_id.classify("työ sä hyvä yö mä", language_id.compressors(tuple(sorted(learnt.items()))))[0] == "fi"


def test_documents_give_equal_shares_from_anywhere_in_them(spark):
    rows = [(at, f"{at:04d} " * 2000, "en") for at in range(50)]
    [content] = language_id.learn_dictionaries(table(spark, rows), sampled_docs=40, dictionary_bytes=4000).values()
    shares = content.decode().split("\n")
    assert len(content) == 4000 and len(shares) == 40 and {len(share) for share in shares[:-1]} == {100}
    assert len({share.split()[2] for share in shares}) == 40
    rows = [(at, "start " + "x" * 5000 + " end", "en") for at in range(50)]
    assert b"start" not in language_id.learn_dictionaries(table(spark, rows), sampled_docs=40)["en"][:2000]


def test_predictions_are_the_smallest_of_separate_compressions(spark, languages):
    learnt = language_id.learn_dictionaries(languages)
    packers = dict(language_id.compressors(tuple(sorted(learnt.items()))))
    for text in (prose(3, 40, "fr"), prose(4, 2000, "de")):
        data = text.lower().encode()
        size = {lang: sum(len(packer.compress(data[at : at + 1024])) for at in range(0, len(data), 1024)) for lang, packer in packers.items()}
        first, second = sorted(size.values())[:2]
        assert language_id.classify(text, list(packers.items())) == (min(size, key=size.get), pytest.approx(1 - first / second))


def figures(text):
    words = text_divergence.WORD.findall(text or "")
    windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {at + k for at, window in enumerate(windows) if n[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if text_divergence.WORD.search(line)]
    return len(words), len(repeated), sum(line in lines[:at] for at, line in enumerate(lines))


def test_quality_figures_and_verdicts(spark, languages):
    references = text_divergence.learn_references(languages)
    repeats = ["a b c a b c d", "a a a a", "a b a b a b", "one line\none line\n\n\none line ", prose(5, 80) + "\n" + prose(5, 80)]
    shouting = " ".join(word.upper() + "***" for word in prose(7, 200).split())
    texts = [*odd_texts(), *repeats, prose(8, 300), prose(9, 60, "de"), shouting]
    docs = table(spark, list(enumerate(texts)))
    rows = sorted(docs.select("doc_id", text_divergence.quality(F.col("text"), references).alias("got")).collect())
    for row, text in zip(rows, texts, strict=True):
        got = row["got"]
        assert (got["n_words"], got["n_repeat_words"], got["n_dup_lines"]) == figures(text)
        assert got["base_failed"] == (got["n_words"] < 50 or 100 * got["n_repeat_words"] > 50 * got["n_words"])
        assert not (got["kept"] and got["base_failed"])
    assert [row["got"]["kept"] for row in rows[-3:]] == [True, True, False]
    assert text_divergence.learn_references(table(spark, [])) == {}


def test_texts_of_few_letters_are_judged(spark, languages):
    references = text_divergence.learn_references(languages)
    for text in (" ".join(str(7**40 + at) for at in range(60)), " ".join("=" * at + "|" * 20 for at in range(60))):
        figures = text_divergence.judge(text, references)
        assert figures["class_distance"] > text_divergence.MAX_CLASS_DISTANCE
        assert not figures["base_failed"] and not figures["kept"]


def test_another_language_does_not_weaken_the_word_rule(spark, languages):
    made_up = " ".join(f"{word}q{at}" for at, word in enumerate(prose(4, 300).split()))
    before = text_divergence.learn_references(languages)
    fifth = table(spark, [(5000 + k, " ".join(f"zu{(k * at) % 7}o ba" for at in range(200)).replace("0", "a"), "xx") for k in range(40)])
    after = text_divergence.learn_references(languages.unionByName(fifth))
    assert set(after) - set(before) == {"xx"}
    for text in (made_up, prose(6, 300), prose(6, 300, "fr")):
        one, other = (text_divergence.judge(text, known)["word_distance"] for known in (before, after))
        assert other == pytest.approx(one)
    assert text_divergence.judge(made_up, after)["word_distance"] > text_divergence.MAX_WORD_DISTANCE


def test_common_words_are_the_most_frequent_ones(spark, languages):
    known = text_divergence.learn_references(languages)
    counts = Counter(word for row in languages.filter("lang = 'de'").collect() for word in text_divergence.WORD.findall(row["text"].lower()))
    most = sorted(((n, word) for word, n in counts.items() if word.isalpha()), key=lambda pair: (-pair[0], pair[1]))[: text_divergence.COMMON_WORDS]
    assert known["de"].common == {word: n for n, word in most} and known["de"].n_words == counts.total()


def test_js_distance():
    one, other = np.array([1.0, 1, 0]), np.array([0.0, 0, 5])
    assert text_divergence.js_distance(one, 3 * one) == 0
    assert text_divergence.js_distance(one, other) == pytest.approx(1)
    assert text_divergence.js_distance(one, np.zeros(3)) == 1


def test_lattice_sums_over_all_segmentations():
    shares = np.random.default_rng(2).random(32_000)
    score = lattice_scores.word_scorer(PIECES, shares / shares.sum())
    pieces = lattice_scores.load_pieces(PIECES)
    share = {pieces.id_to_piece(at): value / shares.sum() for at, value in enumerate(shares)}

    def every(text):
        return 1.0 if not text else sum(share[text[:end]] * every(text[end:]) for end in range(1, len(text) + 1) if text[:end] in share)

    for word in ("the", "nation", "thereof", "a"):
        assert score(word) == pytest.approx(math.log10(every("▁" + word)))
    assert math.isfinite(score("日😀\x01" * 500))


def test_document_scores(spark):
    docs = odd_table(spark).filter("doc_id is not null").union(table(spark, [(20 + k, prose(k % 9, 50)) for k in range(40)]))
    held_out = in_fold(F.col("doc_id"), 7, 2)
    rows = docs.select("doc_id", "text", held_out.alias("held_out")).collect()
    tokens = lambda text: (text or "").encode().lower().split()
    counts = Counter(word for row in rows if not row["held_out"] for word in [*tokens(row["text"]), None])
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for row in rows:
        found = [*tokens(row["text"]), None]
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in found)
        want[row["doc_id"], row["held_out"], len(found), sum(counts[word] > 0 for word in found), round(base, 6)] += 1
    got = lattice_scores.score_documents(docs, held_out, PIECES).collect()
    assert Counter((row["doc_id"], row["held_out"], row["n_tokens"], row["n_known"], round(row["base_score"], 6)) for row in got) == want
    assert all(row["train_tokens"] == total and row["score"] < 0 for row in got)
    assert lattice_scores.score_documents(table(spark, []), held_out, PIECES).collect() == []


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    one, two, more = "First one.\nSecond one.\nThird.", "Third.\nFirst one.\nSecond one.", "A new one.\nAnother."
    docs = spark.createDataFrame([(one, two, more)], "one string, two string, more string")
    print_ = lambda text: multiset_hash.fingerprint(text)
    row = docs.select(
        print_(F.col("one")).alias("one"),
        print_(F.col("two")).alias("two"),
        print_(F.concat_ws("\n", "one", "more")).alias("longer"),
        multiset_hash.updated(print_(F.col("one")), F.col("more"), F.lit(None).cast("string")).alias("added"),
        multiset_hash.updated(print_(F.concat_ws("\n", "two", "more")), F.lit(""), F.col("more")).alias("removed"),
    ).first()
    assert row["one"] == row["two"] == row["removed"] != row["longer"]
    assert row["added"] == row["longer"]


def test_likeness_follows_the_share_of_common_paragraphs():
    parts = [f"Paragraph {at}." for at in range(400)]
    likeness = lambda common: multiset_hash.estimated_likeness(multiset_hash.summed(parts[:200]), multiset_hash.summed(parts[200 - common : 400 - common]))
    assert likeness(200) == 1
    assert [likeness(common) for common in (180, 100, 0)] == pytest.approx([0.9, 0.5, 0], abs=0.17)


@pytest.mark.parametrize("size", [5_000, 50_000])
def test_likeness_of_long_texts(size):
    parts = [f"Line {at} of {size}." for at in range(2 * size)]
    one = multiset_hash.summed(parts[:size])
    likeness = lambda common: multiset_hash.estimated_likeness(one, multiset_hash.summed(parts[size - common : 2 * size - common]))
    assert likeness(size * 3 // 4) == pytest.approx(0.75, abs=0.12)
    assert likeness(size // 2) == pytest.approx(0.5, abs=0.24)
    assert likeness(0) < 0.4


@pytest.mark.parametrize("times", [128, 256, 65_536])
def test_repeated_paragraphs_count_in_full(times):
    shared = [f"Paragraph {at}." for at in range(times)]
    one, other = (multiset_hash.summed([*shared, *[line] * times]) for line in ("One line.", "Other line."))
    assert multiset_hash.packed(one) != multiset_hash.packed(other)
    assert multiset_hash.estimated_likeness(one, other) == pytest.approx(0.5, abs=0.24)


def test_next_document(spark):
    docs = odd_table(spark).repartition(3)
    order = sorted(((row["doc_id"], row["text"] or "") for row in docs.collect()), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    got = multiset_hash.with_next(docs).collect()
    assert Counter((row["doc_id"], row["text"], row["next_text"]) for row in got) == Counter((*row, after[1]) for row, after in zip(order, order[1:] + order[:1]))
    [alone] = multiset_hash.with_next(table(spark, [(4, "alone")])).collect()
    assert alone["next_text"] == "alone" and alone["next_print"] == alone["print"]
    assert multiset_hash.with_next(table(spark, [])).collect() == []


def test_golay_code():
    words = np.random.default_rng(3).integers(0, 1 << 23, 3000).astype(np.int32)
    assert len(np.unique(nearest(np.arange(1 << 23, dtype=np.int32)), return_counts=True)[1]) == 4096
    near = reachable(words, 23)
    assert max(len(set(row)) for row in near.tolist()) == 6
    for bit in range(23):
        assert (near == nearest(words ^ (1 << bit))[:, None]).any(axis=1).all()


def test_prints_within_four_bits_share_a_key():
    draw = np.random.default_rng(4)
    one = draw.integers(0, 1 << 63, 4000, dtype=np.uint64)
    other = one.copy()
    for _ in range(4):
        other ^= np.uint64(1) << draw.integers(0, 64, len(one), dtype=np.uint64)
    keys = [{(row, key) for row, key in zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(prints)))} for prints in (one, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(one)))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    texts = [prose(k, 120) for k in range(60)]
    for k in range(150):  # copies with a few words changed, in groups
        words = texts[k % 7].split(" ")
        words[int(draw.integers(len(words)))] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate([*odd_texts(), *texts, texts[0]]))
    prints = np.array([simhash.simhash(text) for _, text in rows], np.uint64)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        least = np.array([group[np.bitwise_count(prints ^ one) <= 4].min() for one in prints])
        if (least == group).all():
            break
        group = least
    got = sorted(simhash.near_duplicates(table(spark, rows)).collect())
    assert [row["component_id"] for row in got] == group.tolist()
    assert [row["fingerprint"] for row in got] == [f"{one:016x}" for one in prints.tolist()]
    assert len(set(group)) < len(rows) - 100
    assert simhash.near_duplicates(table(spark, [])).collect() == []


def test_a_long_run_of_equal_keys_needs_few_links():
    center = np.uint64(0x0123456789ABCDEF)
    prints = np.unique(np.array([center ^ np.uint64(1 << a | 1 << b) for a in range(64) for b in range(64)], np.uint64))
    found = simhash.run_links(prints, 4)
    assert len(found) == len(prints) - 1


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (500, 400), (500, 400)]
    got = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 400: 400, 500: 400}
