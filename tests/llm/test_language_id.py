import random

from texts import table

from rinkgraph.llm.language_id import identify, keep_identified, learn_profiles

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"], "cc": ["дом", "ка", "ро"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    seen = table(spark, [(i, text(rng, lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)] + [(99, "12", "aa"), (98, None, "bb"), (97, "x", None)])
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    odd = [(100, None), (101, ""), (102, "12 !?"), (103, "k"), (104, text(rng, "bb", 20000), "bb")]
    got = {r.doc_id: r for r in identify(table(spark, rows + odd), learn_profiles(seen)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[104].lang_pred == "bb"
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[103].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = learn_profiles(seen.limit(0))
    assert {r.lang_pred for r in identify(seen, nothing).collect()} == {"und"}


def test_filter_keeps_texts_with_letters(spark):
    rng = random.Random(4)
    rows = [(1, text(rng, "aa"), "aa"), (2, text(rng, "bb"), "bb"), (3, None, "aa"), (4, "123", "aa"), (5, "ok", None)]
    for docs in (table(spark, rows), table(spark, [(i, t, None) for i, t, _ in rows])):
        assert sorted(r.doc_id for r in keep_identified(docs).collect()) == [1, 2, 5]
        assert keep_identified(docs).columns == docs.columns
    assert keep_identified(table(spark, [])).count() == 0


def test_filter_fills_missing_languages(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * 10)]
    rows += [(100 + i, text(rng, lang), None) for i, lang in enumerate(sorted(SYLLABLES))] + [(200, text(rng, "aa"), "bb")]
    got = {r.doc_id: r.lang for r in keep_identified(table(spark, rows)).collect()}
    assert [got[i] for i in (100, 101, 102)] == sorted(SYLLABLES) and got[200] == "bb"
