"""Secret scans against Python's own regular expressions; every credential here is made up for the test."""

import random
import re

from parcel_energy.llm.secret_scan import RULES, scan_versions

KINDS = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          lambda m: len(m[2]) >= 6),
         ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, keep) in enumerate(KINDS)
             for m in re.finditer(pattern, text or "") if keep(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(row):
    return [(f["kind"], f["start"], f["end"]) for f in row["findings"] or []]


def test_equals_a_plain_search(spark, documents):
    rng = random.Random(9)
    parts = ["token", "API_KEY", "passwd", "=", ": ", "'", '"', " ", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "ab", "é😀", "x.y"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)] + [None, "", "token=" * 3000]
    found, _ = scan_versions(spark, documents(texts))
    assert {r["doc_id"]: spans(r) for r in found.collect()} == {i: plain(t) for i, t in enumerate(texts)}


def test_ledger_leaves_only_new_pairs(spark, documents):
    secret = "token=abcdef1"
    first, ledger = scan_versions(spark, documents([secret, secret, "none"]))
    assert ledger.count() == 2 * len(RULES)
    found, new = scan_versions(spark, documents([secret, "more passwd: abcdefg"]), ledger)
    assert new.select("blob").distinct().count() == 1
    assert [len(spans(r)) for r in found.orderBy("doc_id").collect()] == [1, 1]
    changed = (*RULES[:2], RULES[2]._replace(least=30))
    _, rescanned = scan_versions(spark, documents([secret, "none"]), ledger, changed)
    assert {r["kind"] for r in rescanned.collect()} == {"hex"} and rescanned.count() == 2


def test_empty_table(spark, documents):
    found, ledger = scan_versions(spark, documents(["x"]).limit(0))
    assert found.count() == 0 and ledger.count() == 0
