"""Codes one typing error apart, against the edit distance of all pairs."""

import random
from collections import Counter
from itertools import combinations

from conftest import tables

from medroute.operators.code_neighbours import mistyped_codes
from medroute.plans import report_jobs as rpj
from medroute.plans import routing_jobs as rj


def one_error_apart(a, b):
    """Strip what both begin and end with, and look at the rest."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len(a), len(b)) == 1 or (len(a) == len(b) == 2 and a == b[::-1])


def plain(counts):
    out = []
    for a, b in combinations(counts, 2):
        if one_error_apart(a, b):
            rare, likely = sorted((a, b), key=lambda c: (-counts[c], c))[::-1]
            out.append((rare, likely, counts[rare], counts[likely]))
    return sorted(out)


def test_routed_codes_equal_all_pairs(spark):
    source = tables("sf0.01")
    counts = Counter(r.clean_code for r in rj.classify_routing_records(spark, source).where("reason is null").collect())
    assert sorted(map(tuple, rpj.mistyped_facility_codes(spark, source).collect())) == plain(counts)


def test_made_up_codes_equal_all_pairs(spark):
    rng = random.Random(3)
    codes = {"".join(rng.choices("ab-A", k=rng.randint(1, 6))) for _ in range(400)} | {"x" * 242, "x" * 241 + "y", "x" * 241}
    counts = {c: rng.randint(1, 3) for c in sorted(codes)}
    got = mistyped_codes(spark.createDataFrame(list(counts.items()), "code string, records long")).collect()
    want = plain(counts)
    assert sorted(map(tuple, got)) == want and len(want) > 500
