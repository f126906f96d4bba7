"""Drift of delivered files against exact fractions counted by hand."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from lossbook.operators.cleaning import NULL_TOKENS
from lossbook.plans.drift import NUMBERS, TEXTS, extract_drift
from lossbook.schema import STAR_TABLES, Star
from lossbook.sources.tables import read_claim_extract, read_star


def two_places(x):
    hundredths = (Decimal(x.numerator) * 100 / Decimal(x.denominator)).quantize(Decimal(1), ROUND_HALF_UP)
    return float(hundredths / 100)


def drift_by_hand(extract, star):
    files = defaultdict(dict)
    for r in extract.collect():
        files[r.source_file][r.source_line] = r
    want = {}
    for name in TEXTS + NUMBERS:
        table = next(t for t, schema in STAR_TABLES.items() if name in schema.names)
        old = [r[0] for r in star.table(table).select(name).collect()]
        for file, lines in files.items():
            new = [None if r[name] is None or r[name] in (*NULL_TOKENS, "?") else r[name] for r in lines.values()]
            if name in TEXTS:
                a, b = Counter(new), Counter(old)
                drift = sum(abs(Fraction(a[v], len(new)) - Fraction(b[v], len(old))) for v in a | b) * 50 if old else None
                unseen = sum(v is not None and v not in b for v in new)
            else:
                a, b = Counter(Decimal(v.strip()) for v in new if v is not None), Counter(Decimal(v) for v in old if v is not None)
                n, m, drift, unseen, up_a, up_b = a.total(), b.total(), None, None, 0, 0
                if n and m:
                    drift = Fraction(0)
                    for v in sorted(a | b):
                        up_a, up_b = up_a + a[v], up_b + b[v]
                        drift = max(drift, 100 * abs(Fraction(up_a, n) - Fraction(up_b, m)))
            want[file, name] = (None if drift is None else two_places(drift), unseen)
    return want


def found(extract, star):
    rows = extract_drift(extract, star).collect()
    assert len(rows) == len({(r.source_file, r.attribute) for r in rows})
    return {(r.source_file, r.attribute): (r.drift_pct, r.unseen_lines) for r in rows}


def test_drift_equals_fractions_counted_by_hand(spark, sf0001):
    star, extract = read_star(spark, sf0001), read_claim_extract(spark, sf0001)
    # A made-up file with unknown texts and no ages.
    odd = extract.limit(30).withColumns({"source_file": F.lit("odd.csv"), "auto_make": F.lit("Unheard"), "age": F.lit("?"), "policy_csl": F.lit("NA"),
                                         "total_claim_amount": F.lit("99999999.125")})
    assert found(extract.union(odd), star) == drift_by_hand(extract.union(odd), star)


def test_drift_without_history(spark, sf0001):
    star, extract = read_star(spark, sf0001), read_claim_extract(spark, sf0001).limit(20)
    empty = Star.of({t: rows.limit(0) for t, rows in star.tables().items()})
    rows = found(extract, empty)
    assert rows == drift_by_hand(extract, empty) and {d for d, _ in rows.values()} == {None}
    assert extract_drift(extract.limit(0), star).count() == 0
