import random
from fractions import Fraction

from texts import sentence, table

from rinkgraph.llm.line_dedup import drop_repeated_lines


def brute_force(rows):
    """Each document's text without lines that have an earlier match."""
    lines = [(i, n, set(line.encode().lower().split())) for i, text in sorted(rows) for n, line in enumerate((text or "").split("\n"))]
    gone = {(i, n) for at, (i, n, s) in enumerate(lines) if any(s and len(s & t) >= Fraction(4, 5) * len(s | t) for _, _, t in lines[:at])}
    return {i: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in rows}


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    pool = [sentence(rng, rng.randrange(1, 20), 60) for _ in range(60)]

    def line():
        words = rng.choice(pool).split()
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "one\n\n one \nONE\n"), (104, "x" * 9000)]
    got = drop_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows)
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in got}[103] == (5, 2)
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in got}[100] == (0, 0)


def test_empty_table(spark):
    assert drop_repeated_lines(table(spark, [])).count() == 0


def test_large_group_of_near_copies(spark):
    """Lines that differ in a word or two from one another, some of them only from a middle one."""
    rng = random.Random(8)
    base = [f"common{i}" for i in range(20)]
    rows = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(20), rng.randrange(4)):
            words[at] = f"other{rng.randrange(6)}"
        rows.append((i, " ".join(words)))
    got = drop_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows)
