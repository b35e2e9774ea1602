"""Filter interactions against a step-by-step run of every order on made-up documents."""

import re
from itertools import permutations

from streamtally.llm import filter_audit


def replayed(docs, labels):
    """Each order of the filters, applied to the documents one after another."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    fails = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)}
        failed |= {"D": any(c in text for c in "#$%&*|"), "E": i > first[text]}
        fails.append((lang or "", {f for f, yes in failed.items() if yes}, *marks.get(i, (False, False))))
    out = {}
    for part in {f[0] for f in fails}:
        mine = [f for f in fails if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[name] += len(removed)
                redundant = sum(name in f[1] for f in mine) - len(removed)
                only = sum(f[1] == {name} for f in mine)
                out[part, order, step] = (len(left), len(removed), redundant, only, sum(f[2] for f in removed), sum(f[3] for f in removed))
        out |= {k: (*v[:6], shapley[k[1][k[2] - 1]]) for k, v in out.items() if k[0] == part}
    return out


def test_equals_a_run_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", "", long, long, long + " #", long.upper(), "same " * 300, "same " * 300, "SAME * " * 150, long + "\x0b\tx", "日本 " * 210, long.title(), "one $"]
    docs = [(i, t, (None, "", "en", "fr")[i % 4], "mine", 5) for i, t in enumerate(texts * 3)]
    labels = [(i, i % 3 % 2, (None, 0, 1)[i % 3]) for i in range(0, 60, 2)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string, mask int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(filter_audit.failure_counts(table, marks)).collect()}
    assert got == replayed(docs, labels)
    assert len(got) == 3 * 120 * 5
    none = filter_audit.audit_filters(filter_audit.failure_counts(table.where("false"), marks))
    assert none.count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(3, "x"), (3, "x"), (None, "x"), (None, "y"), (2, "z")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, marks).where("mask >= 16").collect()
    assert [r["documents"] for r in counts] == [2]
