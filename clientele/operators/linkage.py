"""Records of a second customer list linked to the customers they belong to, although their emails are misspelt.

Two emails at most one letter apart (dropped, added or replaced) have a common form once up to one letter is left out of
each.  So a join on these forms finds all such pairs, and no block is compared all against all.  Whether a pair is one person
then follows from country and signup date, too.  What an agreement is worth is learned without labels: chance
agreements from how common the values are, agreements of true pairs by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.runtime import staged

PROFILE = ("email", "country", "signup_date")
FIELDS = ("same_email", "same_country", "same_signup_date")


def _forms(distinct: DataFrame, name: str) -> DataFrame:
    """Hashes of each email and of all that is left of it without one letter, next to the email's own hash."""
    shorter = F.transform(F.sequence(F.lit(0), F.char_length("email")), lambda i: F.xxhash64(F.concat(
        F.substring(F.col("email"), F.lit(1), i - 1), F.substring(F.col("email"), i + 1, F.char_length("email")))))
    return distinct.select(F.xxhash64("email").alias(name), F.explode(F.array_distinct(shorter)).alias("form"))


def near_emails(known: DataFrame, sought: DataFrame) -> DataFrame:
    """All pairs of an email of ``known`` and one of ``sought`` (as sought_email) at most one letter apart.

    An email has about as many forms as letters, so only its hash goes along with them.  The texts are joined to the pairs
    found and then compared, which also parts emails that share a hash.
    """
    known, sought = (t.where("email <> ''").select("email").distinct() for t in (known, sought))
    pairs = _forms(known, "a").join(_forms(sought, "b"), "form").select("a", "b").distinct()
    theirs = sought.select(F.xxhash64("email").alias("b"), F.col("email").alias("sought_email"))
    texts = pairs.join(known.withColumn("a", F.xxhash64("email")), "a").join(theirs, "b").select("email", "sought_email")
    return texts.where(F.levenshtein("email", "sought_email", 1) >= 0)


def _chance(known: DataFrame, sought: DataFrame, column: str) -> float:
    """How often ``column`` agrees in a random pair of rows that both have a value."""
    a, b = (t.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").cast("double").alias(n))
            for t, n in ((known, "a"), (sought, "b")))
    found = a.join(b, column, "full").agg((F.sum(F.col("a") * F.col("b")) / F.sum("a") / F.sum("b")).alias("p")).first()["p"]
    return min(max(found or 0.0, 1e-9), 0.999)


def _weight(agreements: tuple, chances: Mapping[str, float]) -> float:
    """The probability of these agreements; a field without a value on one side says nothing."""
    return prod(chances[f] if same else 1 - chances[f] for f, same in zip(FIELDS, agreements) if same is not None)


def learn_weights(counts: Mapping[tuple, int], chance: Mapping[str, float], rounds: int = 50) -> dict[tuple, float]:
    """The match probability of each pattern of agreements, from the number of pairs that show it.

    ``chance`` gives the agreements between strangers and stays as it is.  The share of true pairs and their
    agreements are estimated in turns (expectation-maximisation).  There are at most 27 patterns.
    """
    share, true = 0.5, dict.fromkeys(FIELDS, 0.9)
    found: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern in counts:
            match, stranger = share * _weight(pattern, true), (1 - share) * _weight(pattern, chance)
            found[pattern] = match / (match + stranger)
        matches = {p: n * found[p] for p, n in counts.items()}
        share = (sum(matches.values()) + 1) / (sum(counts.values()) + 2)
        for i, field in enumerate(FIELDS):
            told = sum(m for p, m in matches.items() if p[i] is not None)
            true[field] = (sum(m for p, m in matches.items() if p[i]) + 0.9) / (told + 1)
    return found


def link_records(customers: DataFrame, records: DataFrame, least: float = 0.5) -> DataFrame:
    """The most probable customer of each record: customer_id, record_id and match_probability.

    ``records`` has a record_id and, as ``customers``, email, country and signup_date.  Records without an email, or
    whose best customer is less probable than ``least``, aren't linked.  Rows equal in all three columns are compared once; their smallest
    customer_id stands for them, as nothing tells them apart.
    """
    known = customers.where("email <> ''").groupBy(*PROFILE).agg(F.min("customer_id").alias("customer_id"))
    sought = records.where("email <> ''").groupBy(*PROFILE).agg(F.min("record_id").alias("profile"))
    known, sought = staged(known, "known-profiles"), staged(sought, "sought-profiles")
    theirs = sought.select("profile", *[F.col(c).alias(f"sought_{c}") for c in PROFILE])

    def same(column: str) -> Column:
        return (F.col(column) == F.col(f"sought_{column}")).alias(f"same_{column}")

    pairs = staged(near_emails(known, sought).join(known, "email").join(theirs, "sought_email")
                   .select("customer_id", "profile", *map(same, PROFILE)), "linked-pairs")
    counts = {tuple(r[f] for f in FIELDS): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    # Any two emails that got here are close, so equal ones are as likely among strangers as not.
    chance = {"same_email": 0.5, "same_country": _chance(known, sought, "country"),
              "same_signup_date": _chance(known, sought, "signup_date")}
    weights = [(*p, w) for p, w in learn_weights(counts, chance).items()]
    table = customers.sparkSession.createDataFrame(weights, ", ".join(f"{f} boolean" for f in FIELDS) + ", match_probability double")
    agree = [pairs[f].eqNullSafe(table[f]) for f in FIELDS]
    best = (pairs.join(F.broadcast(table), agree).where(F.col("match_probability") >= least).groupBy("profile")
            .agg(F.max(F.struct("match_probability", (-F.col("customer_id")).alias("id"))).alias("best")))
    members = records.alias("r").join(sought.alias("s"), [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PROFILE])
    return members.select("record_id", "profile").join(best, "profile").select(
        (-F.col("best.id")).alias("customer_id"), "record_id", "best.match_probability")
