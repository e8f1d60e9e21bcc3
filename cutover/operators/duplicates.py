"""Profiles that seem to belong to the same person."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions import contact as C
from cutover.functions.text import fold_accents, trigram_set
from cutover.operators.components import components
from cutover.sources.scratch import join_aggregate, stored


def contact_keys(email: str, phone: str) -> Column:
    """What two profiles can share: the folded e-mail address and the digits of a valid phone."""
    address = fold_accents(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.array_compact(
        F.array(
            F.when(address != "", F.concat(F.lit("email:"), address)),
            F.when(C.phone_valid(phone), F.concat(F.lit("phone:"), C.normalized_phone(phone))),
        )
    )


def same_person_links(profiles: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Links ``(a, b)`` that join all profiles with similar names and an e-mail or phone in common.

    Profiles with one contact and one name are linked to the least id among them, so a contact
    that very many share gives one link a profile. Only different names of a contact are then compared, and
    only those that share one of their rarest trigrams, without which two names can't reach ``threshold``.
    """
    limit = Fraction(str(threshold))
    held = profiles.select(
        F.col("id").cast("long").alias("id"),
        F.array_sort(trigram_set(fold_accents("name"))).alias("grams"),
        F.explode(contact_keys("email", "phone")).alias("contact"),
    ).filter("id is not null and size(grams) > 0")
    held = stored(held.withColumn("named", F.struct("contact", "grams")), "contacts")
    alike = join_aggregate(held.select("id", "named"), "named", least=F.min("id")).select(F.col("id").alias("a"), F.col("least").alias("b"))

    names = stored(held.groupBy("contact", "grams").agg(F.min("id").alias("id")), "contact-names")
    several = stored(join_aggregate(names, "contact", names=F.count("*")).filter("names > 1").drop("names"), "shared-contacts")
    by_rarity = join_aggregate(several.withColumn("gram", F.explode("grams")), "gram", uses=F.count("*"))
    ranked = by_rarity.groupBy("contact", "id", "grams").agg(F.array_sort(F.collect_list(F.struct("uses", "gram"))).alias("ranked"))
    size = F.size("ranked")
    needed = F.floor((size * limit.numerator + limit.denominator - 1) / limit.denominator).cast("int")
    keys = ranked.withColumn("key", F.explode(F.slice("ranked", F.lit(1), size - needed + 1))).select("contact", "id", "grams", "key.gram")
    keys = stored(keys, "name-prefixes")

    one = keys.select("contact", "gram", F.col("id").alias("a"), F.col("grams").alias("of_a"))
    other = keys.select("contact", "gram", F.col("id").alias("b"), F.col("grams").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - shared
    pairs = one.join(other, ["contact", "gram"]).filter(F.col("a") < F.col("b"))
    similar = pairs.filter(shared * limit.denominator >= either * limit.numerator).select("a", "b")
    return alike.unionByName(similar)


def same_person_groups(profiles: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Every profile linked to another, with its group's least id and size; links chain.

    Profiles without an id, a name with a letter or digit, or a usable contact are in no group. Rows that repeat an id
    count as one profile.
    """
    found = components(same_person_links(profiles, threshold))
    sized = join_aggregate(found, "component", group_size=F.count("*"))
    return sized.select(F.col("node").alias("profile_id"), F.col("component").alias("group_id"), "group_size")
