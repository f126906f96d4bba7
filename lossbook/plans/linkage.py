"""Recognise persons of a delivery who are stored already, without a common key.

Two records of one person rarely agree in everything, and two persons may agree in much. Each attribute is
compared on its own, and what an agreement is worth is learnt from the data: how often it happens by chance follows from
the shares of the values, how often it happens for one person is estimated by expectation-maximisation over the pairs
that share a block. Only a table of comparison patterns, at most ``3 ** len(ATTRIBUTES)`` rows, reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.operators.ordering import materialize

ZIP_AREA = "left(insured_zip, length(insured_zip) - 1)"
#: What makes an attribute agree (level 2) or nearly agree (level 1): equal values of (stored, delivered).
ATTRIBUTES = {
    "age": (("age", "age"), ("age + 1", "age")),  # a birthday since
    "zip": (("insured_zip", "insured_zip"), (ZIP_AREA, ZIP_AREA)),
    **{c: ((c, c), None) for c in ("insured_sex", "insured_education_level", "insured_occupation", "insured_hobbies", "insured_relationship",
                                   "capital_gains", "capital_loss")},
}
FIELDS = ("age", "insured_zip", "insured_sex", "insured_education_level", "insured_occupation", "insured_hobbies", "insured_relationship", "capital_gains", "capital_loss")
#: Records are compared if they agree in all of one of these.
BLOCKS = ((ZIP_AREA, "insured_sex", "insured_education_level", "insured_hobbies"),
          (ZIP_AREA, "insured_sex", "insured_occupation", "insured_relationship"),
          ("insured_zip", "insured_hobbies", "insured_relationship"))
TURNS = 100


def _profiles(people: DataFrame) -> DataFrame:
    """Each combination of FIELDS once, with the lowest customer_id and the number of people that have it."""
    return people.groupBy("person", *FIELDS).agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("copies"))


def _chance(stored: DataFrame, delivered: DataFrame) -> np.ndarray:
    """How often two unrelated records differ, nearly agree and agree in each attribute: one row per attribute."""
    def keys(rows: DataFrame, side: int) -> DataFrame:
        parts = []
        for i, (exact, near) in enumerate(ATTRIBUTES.values()):
            parts.append((3 * i, f"cast({exact[side]} AS string)"))
            if near:
                parts.append((3 * i + 1, f"cast({near[side]} AS string)"))
                parts.append((3 * i + 2, f"concat({exact[side]}, '|', {near[side]})"))  # agrees in both ways
        found = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.expr(e).alias("value")) for k, e in parts)))
        return rows.select(found.alias("k"), "copies").groupBy("k.kind", "k.value").agg(F.sum("copies").cast("double").alias(f"n{side}"))

    both = keys(stored, 0).join(keys(delivered, 1), ["kind", "value"]).groupBy("kind").agg(F.sum(F.col("n0") * F.col("n1")).alias("pairs"))
    met = np.zeros(3 * len(ATTRIBUTES))
    for r in both.collect():  # at most three rows per attribute
        met[r.kind] = r.pairs
    exact, near, doubled = met.reshape(-1, 3).T
    return np.column_stack([np.zeros_like(exact), near - doubled, exact])


def _compared(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Pairs of profiles that share a block, with the level of each attribute."""
    def level(exact: tuple[str, str], near: tuple[str, str] | None) -> str:
        also = f" WHEN {_of('s', near[0])} = {_of('d', near[1])} THEN 1" if near else ""
        return f"CASE WHEN {_of('s', exact[0])} = {_of('d', exact[1])} THEN 2{also} ELSE 0 END"

    levels = [F.expr(level(*rule)).alias(f"l_{name}") for name, rule in ATTRIBUTES.items()]
    earlier, pairs = F.lit(False), None
    for block in BLOCKS:
        shared = F.lit(True)
        for key in block:
            shared = shared & F.expr(f"{_of('s', key)} = {_of('d', key)}")
        # A pair that an earlier block has found is not compared again.
        found = (stored.alias("s").join(delivered.alias("d"), shared).where(~F.coalesce(earlier, F.lit(False)))
                       .select(F.col("d.person").alias("person"), F.col("d.copies").alias("asked"), F.col("s.customer_id").alias("stored_customer_id"), F.col("s.copies").alias("copies"), *levels))
        pairs = found if pairs is None else pairs.unionByName(found)
        earlier = earlier | F.coalesce(shared, F.lit(False))
    return pairs


def _of(side: str, expression: str) -> str:
    """``expression`` with its columns taken from ``side`` of a join."""
    for column in FIELDS:
        expression = expression.replace(column, f"{side}.{column}")
    return expression


def learn_weights(levels: np.ndarray, pairs: np.ndarray, chance: np.ndarray, all_pairs: float) -> tuple[np.ndarray, float]:
    """Log odds of each level of each attribute, and those of any pair before it is compared.

    ``levels`` has a row for each pattern that occurs and ``pairs`` how often it does. ``chance`` stays as it is.
    """
    at = np.arange(chance.shape[0])
    same = np.where(chance > 0, [0.1, 0.1, 0.8], [0.1, 1e-6, 0.8])
    prior = 0.5 * np.sqrt(all_pairs) / all_pairs
    for _ in range(TURNS):
        weights = np.log(same) - np.log(chance)
        odds = np.log(prior / (1 - prior)) + weights[at, levels].sum(axis=1)
        matches = pairs / (1 + np.exp(-np.clip(odds, -500, 500)))
        for level in range(3):
            same[:, level] = ((levels == level) * matches[:, None]).sum(axis=0) + 0.5
        same /= same.sum(axis=1, keepdims=True)
        prior = min(max(matches.sum(), 0.5) / all_pairs, 0.5)
    return np.log(same) - np.log(chance), float(np.log(prior / (1 - prior)))


def recognise_customers(delivered: DataFrame, stored: DataFrame, least: float = 0.5) -> DataFrame:
    """Each delivered customer_id with the stored customer taken for the same person and the probability of that.

    Both tables have customer_id and FIELDS; customer_id decides nothing. A person whose best match is
    less likely than ``least`` is new: stored_customer_id and match_probability are NULL. NULL values agree with nothing. Stored
    customers that are alike in every field share the probability, and the lowest customer_id stands for them.
    """
    person = F.md5(F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"})).alias("person")
    known, asked = (materialize(_profiles(rows.select("customer_id", person, *FIELDS))) for rows in (stored, delivered))
    totals = [rows.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0] for rows in (known, asked)]
    all_pairs = float(max(totals[0] * totals[1], 2))
    met = _chance(known, asked)
    met[:, 0] = all_pairs - met[:, 1:].sum(axis=1)
    chance = np.maximum(met, 0.5) / all_pairs
    names = [f"l_{name}" for name in ATTRIBUTES]
    pairs = materialize(_compared(known, asked))
    patterns = pairs.groupBy(*names).agg(F.sum(F.col("copies") * F.col("asked")).cast("double").alias("pairs")).toPandas()
    weights, before = learn_weights(patterns[names].to_numpy(np.int64), patterns["pairs"].to_numpy(), chance, all_pairs)

    def worth(i: int, name: str) -> Column:
        return F.element_at(F.array(*(F.lit(float(w)) for w in weights[i])), F.col(name) + 1)

    odds = sum((worth(i, name) for i, name in enumerate(names)), F.lit(before))
    # At most one stored customer is the person, so the candidates compete with each other and with none.
    rated = pairs.select("person", "stored_customer_id", "copies", F.exp(F.least(odds, F.lit(500.0))).alias("odds"))
    best = (rated.groupBy("person").agg(F.max(F.struct("odds", -F.col("stored_customer_id"))).alias("best"), F.sum(F.col("odds") * F.col("copies")).alias("all"))
                 .select("person", (-F.col("best.col2")).alias("stored_customer_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("match_probability"))
                 .where(F.col("match_probability") >= least))
    return delivered.select("customer_id", person).join(best, "person", "left").select("customer_id", "stored_customer_id", "match_probability")
