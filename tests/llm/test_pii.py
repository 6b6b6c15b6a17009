import hashlib
import re

from texts import table

from rinkgraph.llm.pii import KINDS, find_personal_data

# All addresses and numbers below are made up for the test.
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 13 <= len(number) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(number[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def strict(text):
    return [f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(BASE[k], text or "") if passes(k, m.group())]


TEXTS = [
    None, "", "a@b.c_d@e.f, x@y", "🙂 é mail me@example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255", "4111 1111-1111 1111 and 4111111111111112",
    "+1 (555) 010-9999 4111111111111111", "+49 30 1234567, +1", "1" * 5000, "a" * 20000 + "@x.y", "+" + "-" * 3000, "@@a@b..c a@b.c@d.e", "9 9 9", "..%@a-.b-",
]


def test_strict_spans_match_python(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, "x@y.zz")]
    got = find_personal_data(table(spark, rows)).collect()
    digest = lambda t: hashlib.sha256(",".join(strict(t)).encode()).hexdigest()
    assert sorted((r.doc_id or -1, r.base_sha256) for r in got) == sorted((i or -1, digest(t)) for i, t in rows)
    for r in got:
        if r.doc_id is not None:
            assert set(strict(TEXTS[r.doc_id])) <= set(r.spans.split(",")) and r.n_email == sum(s[:2] == "em" for s in strict(TEXTS[r.doc_id]))
    assert find_personal_data(table(spark, [])).count() == 0


def test_contexts_name_unseen_identifiers(spark):
    rows = [(i, f"Please reach-me: +1 (555) 010-{1000 + i} or say item {i}0000001 now") for i in range(40)]
    rows.append((99, "Please reach-me: 555.010.7777 or say item 770000001 now"))
    got = {r.doc_id: r for r in find_personal_data(table(spark, rows)).collect()}
    assert got[99].spans == "phone:17:29" and got[99].n_phone == 0 and got[99].n_learned == 1
    assert all(got[i].n_learned == 0 for i in range(40))


def test_contexts_name_spaced_numbers(spark):
    rows = [(i, f"Please reach-me: +49 30 {1234000 + i} or item {i}") for i in range(60)]
    cards = [n for n in range(1000, 3000) if passes("card", f"4111 1111 1111 {n}")][:60]
    rows += [(100 + i, f"Charge my-card: 4111 1111 1111 {n} today") for i, n in enumerate(cards)]
    unseen = {200: ("Please reach-me: ", "(555) 010-7777", "phone"), 201: ("Please reach-me: ", "555 010 7777", "phone"),
              202: ("Please reach-me: (", "030 123.4567", "phone"), 203: ("Charge my-card: ", "4111 1111 1111 1112", "card")}
    rows += [(i, f"{before}{number}. 12 more") for i, (before, number, _) in unseen.items()]
    rows.append((204, "Please count 555 010 8888 sheep"))
    got = {r.doc_id: r for r in find_personal_data(table(spark, rows)).collect()}
    for i, (before, number, kind) in unseen.items():
        assert (got[i].spans, got[i].n_learned) == (f"{kind}:{len(before)}:{len(before) + len(number)}", 1)
    assert all(r.n_learned == 0 for i, r in got.items() if i not in unseen)
