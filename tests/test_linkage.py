"""Recognising stored customers: chance agreement against all pairs, and quality on planted copies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lossbook.plans import linkage
from lossbook.sources.tables import read_table

KEYS = ["customer_id", *linkage.FIELDS]


def level(name, s, d):
    if name == "age":
        return 2 if s.age == d.age else int(s.age + 1 == d.age)
    if name == "zip":
        return 2 if s.insured_zip == d.insured_zip else int(s.insured_zip[:-1] == d.insured_zip[:-1])
    return 2 * (s[name] == d[name])


def test_chance_agreement_equals_all_pairs(spark, sf0001):
    people = read_table(spark, sf0001, "dim_customers").select(*KEYS).withColumn("insured_zip", F.expr("cast(customer_id % 37 + 100 AS string)"))
    stored, delivered = people.where("customer_id % 2 = 0"), people.where("customer_id % 3 = 0")
    sides = [linkage._profiles(rows.withColumn("person", F.md5(F.to_json(F.struct(*linkage.FIELDS))))) for rows in (stored, delivered)]
    got = linkage._chance(*sides)
    want = np.zeros_like(got)
    asked = delivered.collect()
    for s in stored.collect():
        for d in asked:
            for i, name in enumerate(linkage.ATTRIBUTES):
                want[i, level(name, s, d)] += 1
    assert (got[:, 1:] == want[:, 1:]).all() and want[1, 1] > 0


def test_changed_customers_are_recognised(spark, sf001):
    people = read_table(spark, sf001, "dim_customers").select(*KEYS)
    stored = people.where("customer_id % 4 <> 0")
    # Made-up changes: a year older, and for some a new hobby, a new occupation or a mistyped zip code.
    pick = F.pmod(F.xxhash64("customer_id"), F.lit(10))
    moved = people.withColumns({"age": F.col("age") + 1, "insured_hobbies": F.when(pick == 0, "gardening").otherwise(F.col("insured_hobbies")),
                                "insured_occupation": F.when(pick == 1, "retired").otherwise(F.col("insured_occupation")),
                                "insured_zip": F.when(pick == 2, F.expr("left(insured_zip, 5) || '7'")).otherwise(F.col("insured_zip"))})
    rows = linkage.recognise_customers(moved, stored).collect()
    assert len(rows) == people.count()
    known = [r for r in rows if r.customer_id % 4]
    assert sum(r.stored_customer_id == r.customer_id for r in known) >= 0.95 * len(known)
    assert sum(r.stored_customer_id not in (None, r.customer_id) for r in rows) <= 0.01 * len(rows)
    assert all((r.match_probability is None) == (r.stored_customer_id is None) and 0 <= (r.match_probability or 0) <= 1 for r in rows)


def test_repeated_incomplete_and_missing_rows(spark, sf0001):
    people = read_table(spark, sf0001, "dim_customers").select(*KEYS)
    twins = people.unionByName(people.where("customer_id <= 5").withColumn("customer_id", F.col("customer_id") + 1_000_000))
    blank = people.limit(1).select(F.lit(-1).cast("long").alias("customer_id"), *(F.lit(None).cast(people.schema[c].dataType).alias(c) for c in linkage.FIELDS))
    found = {r.customer_id: r for r in linkage.recognise_customers(people.unionByName(blank), twins.unionByName(blank), least=0.3).collect()}
    assert len(found) == people.count() + 1 and found[-1].stored_customer_id is None
    assert all(found[i].stored_customer_id == i and found[i].match_probability <= 0.5 for i in range(1, 6))  # two are alike
    assert found[10].stored_customer_id == 10 and found[10].match_probability > 0.9
    assert {r.stored_customer_id for r in linkage.recognise_customers(people, people.limit(0)).collect()} == {None}
    assert linkage.recognise_customers(people.limit(0), people).count() == 0
