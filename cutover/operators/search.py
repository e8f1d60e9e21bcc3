"""Search: substring and containment filters, document text, full-text match, trigram similarity, vectors.

All matching is done with built-in expressions on the executors. Top-k
results use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.keys import as_col
from cutover.functions.text import (
    contains_word,
    fold_accents,
    python_tokens,
    squash_spaces,
    strip_html,
    trigram_set,
)


def any_term(texts: Sequence[Column], terms: Sequence[str]) -> Column:
    """True when any text contains any term as a substring, ignoring case.

    Terms are literal: '%', '_' and '&' have no special meaning. NULL text
    matches nothing.
    """
    cond = None
    for t in texts:
        low = F.lower(t)
        for term in terms:
            hit = F.coalesce(low.contains(F.lower(F.lit(term))), F.lit(False))
            cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)


def first_by_id(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest ids."""
    return df.orderBy(F.col(id_col).asc()).limit(limit)


def contains_values(arr, values: Sequence[str], mode: str = "all") -> Column:
    """Array holds all (``mode='all'``) or any (``'any'``) of ``values``, compared exactly."""
    lits = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    a = as_col(arr)
    if mode == "all":
        return F.size(F.array_except(lits, a)) == 0
    if mode == "any":
        return F.arrays_overlap(a, lits)
    raise ValueError("mode must be 'all' or 'any'")


def search_document(parts: Sequence[Column], html_parts: Sequence[int] = ()) -> Column:
    """One plain text from several parts: HTML stripped, white space squashed, blanks skipped."""
    cleaned = []
    for i, p in enumerate(parts):
        text = strip_html(p) if i in html_parts else p
        cleaned.append(squash_spaces(text))
    kept = F.filter(F.array(*cleaned), lambda x: x.isNotNull() & (x != ""))
    return F.array_join(kept, " ")


# Stop words dropped from full-text queries.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from",
    "in", "is", "it", "of", "on", "or", "that", "the", "to", "with",
]


def query_tokens(query: str, stop_words: Sequence[str] = STOP_WORDS) -> list[str]:
    stop = set(stop_words)
    out = []
    for t in python_tokens(query):
        if t not in stop and t not in out:
            out.append(t)
    return out


def fulltext_filter(text, tokens: Sequence[str]) -> Column:
    """Every token occurs in the text as a whole word (case-insensitive); no tokens match nothing."""
    if not tokens:
        return F.lit(False)
    low = F.lower(as_col(text))
    cond = None
    for tok in tokens:
        # The plain substring test is cheap and rules out most rows before the regex runs.
        hit = low.contains(F.lit(tok)) & contains_word(low, tok)
        cond = hit if cond is None else (cond & hit)
    return F.coalesce(cond, F.lit(False))


def _jaccard_parts(threshold: float) -> tuple[int, int]:
    frac = Fraction(str(threshold))
    return frac.numerator, frac.denominator


def trigram_match(left: DataFrame, right: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of names whose accent-folded trigram sets have Jaccard similarity >= threshold.

    ``left`` and ``right`` each have one column ``name``. Exact, without
    comparing all pairs: each name's trigrams are ordered rarest first, and a
    pair can only reach the threshold if the two names share a trigram within
    their first ``n - ceil(t * n) + 1`` (the prefix filter). Names of very
    different sizes are skipped by the size filter. The candidates that
    survive are verified on their full sets.
    """
    num, den = _jaccard_parts(threshold)
    sides = []
    for tag, df in (("L", left), ("R", right)):
        names = df.select(F.col(df.columns[0]).alias("name")).filter(
            F.col("name").isNotNull() & (F.col("name") != "")
        ).distinct()
        sides.append(names.select(F.lit(tag).alias("side"), "name", trigram_set(fold_accents("name")).alias("grams")))
    both = sides[0].unionByName(sides[1])
    exploded = both.select("side", "name", F.explode("grams").alias("g"))
    freq = exploded.groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    ranked = exploded.join(freq, "g").groupBy("side", "name").agg(
        F.array_sort(F.collect_list(F.struct("f", "g"))).alias("sorted"), F.count(F.lit(1)).alias("n")
    )
    # Prefix length n - ceil(t n) + 1, in integer arithmetic.
    plen = F.col("n") - F.floor((F.col("n") * num + (den - 1)) / den) + 1
    prefixes = ranked.select(
        "side", "name", "n", F.explode(F.slice("sorted", F.lit(1), plen.cast("int"))).alias("p")
    ).select("side", "name", "n", F.col("p.g").alias("g"))
    lp = prefixes.filter(F.col("side") == "L").select(F.col("name").alias("left_name"), F.col("n").alias("ln"), "g")
    rp = prefixes.filter(F.col("side") == "R").select(F.col("name").alias("right_name"), F.col("n").alias("rn"), "g")
    cand = (
        lp.join(rp, "g")
        .filter((F.col("rn") * den >= F.col("ln") * num) & (F.col("ln") * den >= F.col("rn") * num))
        .select("left_name", "right_name")
        .distinct()
    )
    lg = sides[0].select(F.col("name").alias("left_name"), F.col("grams").alias("lg"))
    rg = sides[1].select(F.col("name").alias("right_name"), F.col("grams").alias("rg"))
    pairs = cand.join(lg, "left_name").join(rg, "right_name")
    shared = F.size(F.array_intersect("lg", "rg"))
    union = F.size("lg") + F.size("rg") - shared
    scored = pairs.select("left_name", "right_name", shared.alias("_s"), union.alias("_u"))
    return scored.filter((F.col("_u") > 0) & (F.col("_s") * den >= F.col("_u") * num)).select(
        "left_name", "right_name", (F.col("_s") / F.col("_u")).cast("double").alias("similarity")
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def cosine_distance_to(vec_col: str, query: Sequence[float]) -> tuple[Column, Column]:
    """(distance, usable): 1 - cos(vec, query) in double precision, and whether vec is comparable."""
    q = [float(x) for x in query]
    qq = sum(x * x for x in q)
    v = F.col(vec_col).cast("array<double>")
    qa = F.array(*[F.lit(x) for x in q])
    vv = _dot(v, v)
    usable = (F.size(v) == len(q)) & (vv > 0) & F.lit(qq > 0)
    # sqrt(|v|^2 |q|^2) rather than |v| |q|: a vector's distance to itself is then exactly 0.
    dist = F.lit(1.0) - _dot(v, qa) / F.sqrt(vv * F.lit(qq if qq > 0 else 1.0))
    return dist, usable


def cosine_topk(vectors: DataFrame, query: Sequence[float], k: int = 10, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """The k nearest vectors by exact cosine distance; ties by smaller id; rank 1..k."""
    dist, usable = cosine_distance_to(vec_col, query)
    scored = vectors.select(id_col, vec_col).filter(usable).select(id_col, dist.alias("distance"))
    top = scored.orderBy(F.col("distance").asc(), F.col(id_col).asc()).limit(k)
    # ``top`` has at most k rows, so ranking it in one window is cheap.
    w = Window.orderBy(F.col("distance").asc(), F.col(id_col).asc())
    return top.select(id_col, "distance", F.row_number().over(w).cast("int").alias("rank"))


def query_vector(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> list[float]:
    """The vector of the row with the smallest id (one row reaches the driver)."""
    row = vectors.select(id_col, vec_col).orderBy(F.col(id_col).asc()).limit(1).first()
    if row is None:
        raise ValueError("no vectors")
    return list(row[vec_col])
