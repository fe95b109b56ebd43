"""Quality, decontamination, URL, licence, language and personal-data operators on rows made up here."""

import random
import re

import numpy as np

from lexiflow.llm import decontaminate, language, license_scan, licenses, line_quality, personal_data, url_filter

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (3, " \n\t"), (4, "word " * 30_000), (5, "é" * 50_000)]


def brute_overlap(text, items):
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = split(text), set(), set()
    for item, t in items:
        own = split(t)
        n = min(10, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) == window:
                    hit |= set(range(at, at + n))
                    ids.add(str(item))
    return len(words), len(hit), sorted(ids - {"None"})


def test_contamination_matches_brute_force(spark, make_docs):
    draw = random.Random(1)
    word = lambda: draw.choice("ab") + draw.choice("xyz")
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((25, 12, 10, 9, 3, 1, 0))]
    items += [(0, items[0][1]), (None, "one item without an id but with more than ten words in it"), (50, None)]
    docs = [(i, " ".join([word() for _ in range(60)] + items[i % 3][1].upper().split()[:draw.randrange(14)])) for i in range(40)] + ODD
    found = decontaminate.contamination(make_docs(docs), spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    want = [(i, *brute_overlap(t, items)) for i, t in docs]
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in found) == sorted(map(str, want))
    assert all(r.contaminated == (r.n_hit > 0) for r in found)


def test_empty_benchmark_keeps_everything(spark, make_docs):
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert decontaminate.keep_clean(make_docs(ODD), items).count() == len(ODD)


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(2)
    for _ in range(50):
        scores, moves = draw.normal(size=(6, 2)), draw.normal(size=(2, 2))
        paths = [[n >> k & 1 for k in range(6)] for n in range(64)]
        value = lambda p: sum(scores[i, s] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
        assert line_quality.decode(scores, moves).tolist() == max(paths, key=value)


def test_line_model_tells_menus_from_prose(spark, make_docs):
    prose = "The river rose slowly in the night, and the town woke to water.\nNobody had seen it come so far before this year."
    menu = "\n".join(["Home | News | Shop | Help"] * 1 + ["### $$$ ### BUY!! NOW!!", "A | B | C | D | E"])
    docs = make_docs([(i, prose if i % 2 else menu) for i in range(60)] + [(None, prose), (80, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (50, None)], "doc_id BIGINT, quality INT")
    judged = line_quality.assess(docs, line_quality.train(docs, labels)).collect()
    assert all(r.kept == (r.text == prose) for r in judged)
    unlearnt = line_quality.assess(docs, line_quality.train(docs, labels.limit(0)))
    assert unlearnt.where("kept").count() == 61


def test_repeated_words():
    words = b"a b c d e x a b c d e f".split()
    assert line_quality.repeated_words(words, 5) == 10
    assert line_quality.repeated_words([b"a"] * 7, 5) == 7
    assert line_quality.repeated_words(words[:5], 5) == 0


def test_odd_rows_get_a_verdict(make_docs):
    model = line_quality.fit([], [])
    assert [r.kept for r in line_quality.assess(make_docs(ODD[1:5]), model).collect()] == [False] * 4
    assert line_quality.assess(make_docs(ODD), model).count() == len(ODD)
    assert line_quality.assess(make_docs([]), model).count() == 0


def test_url_rules_and_models(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "bad.org/ads/"), url_filter.Rule("block", "com/")]
    urls = ([f"https://news{i}.org/article/{i}" for i in range(60)] + [f"http://spam{i}.com/win-prize-{i}" for i in range(60)]
            + ["HTTP://Sub.BAD.org/ads/1?x", "http://bad.org", "https://news.net/article/7", "http://spam.net/win-prize-3", "nothing", "", None, None])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[120].host, got[120].path, got[120].rule, got[120].verdict) == ("sub.bad.org", "/ads/1", "bad.org/ads/", "block")
    assert (got[121].path, got[121].rule) == ("", None)
    assert got[122].verdict == "allow" and got[123].verdict == "block"
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in range(124, 128))
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_licence_notices(make_docs):
    mit = licenses.NOTICES["MIT"]
    changed = mit.replace("free of charge, ", "").replace("Software", "Program")
    docs = make_docs([(1, "Été.\nReleased under the MIT license. More text"), (2, "x " * 50 + changed), (3, "We are licensed to sell fish."), *ODD])
    got = {r.doc_id: r for r in license_scan.scan(docs, licenses.templates()).collect()}
    assert set(got) == {1, 2}
    assert (got[1].license, got[1].coverage, got[1].start, got[1].end) == ("MIT", 1.0, 5, 35)
    assert got[2].license == "MIT" and 0.8 <= got[2].coverage < 1 and got[2].start == 100


def test_licences_without_a_template_get_no_other_name(make_docs):
    gpl = licenses.NOTICES["GPL-3.0"]
    texts = ["This work is licensed under the Zlib License.", "Licensed under CC BY-NC-ND 4.0.", "Licensed under CC BY-SA 3.0.",
             "Released under the MIT No Attribution License.", "Licensed under the GNU Affero General Public License, version 3.",
             gpl.replace("GNU", "GNU Affero"), gpl.replace("version 3", "version 1"), gpl.replace("GNU", "GNU Lesser").replace("version 3", "version 2.1")]
    assert license_scan.scan(make_docs(list(enumerate(texts))), licenses.templates()).collect() == []
    known = [(1, "Licensed under the Apache License 2.0."), (2, "Licensed under a Creative Commons Attribution 4.0 License."), (3, gpl)]
    got = license_scan.scan(make_docs(known), licenses.templates()).collect()
    assert {r.doc_id: r.license for r in got} == {1: "Apache-2.0", 2: "CC-BY-4.0", 3: "GPL-3.0"}


def test_whole_notices_are_found(spark, make_docs):
    wanted = [*licenses.NOTICES.items(), *licenses.TITLES.items()]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "ISC", "MIT"} <= set(licenses.NOTICES)
    got = license_scan.scan(make_docs([(i, text) for i, (_, text) in enumerate(wanted)]), licenses.templates()).collect()
    assert sorted((r.doc_id, r.license, r.coverage, r.start) for r in got) == [(i, name, 1.0, 0) for i, (name, _) in enumerate(wanted)]
    assert all(r.end >= len(wanted[r.doc_id][1].rstrip('./>"')) for r in got)


def test_templates_from_a_table(spark, make_docs):
    table = spark.createDataFrame([("Zlib", "licensed under the Zlib License", None)], "license STRING, text STRING, phrases ARRAY<STRING>")
    got = license_scan.scan(make_docs([(1, "This work is licensed under the Zlib License.")]), table).collect()
    assert [(r.license, r.start, r.end) for r in got] == [("Zlib", 13, 44)]


def test_languages_on_held_out_rows(make_docs):
    draw = random.Random(4)
    parts = {"aa": ["the", "ing", "ow", "sh"], "bb": ["que", "eau", "é", "ment"]}
    rows = [(i, " ".join("".join(draw.choices(parts["aa" if i % 2 else "bb"], k=3)) for _ in range(12))) for i in range(200)]
    docs = make_docs([*rows, *ODD]).selectExpr("*", "if(doc_id % 2 = 1, 'aa', 'bb') AS lang")
    model = language.train(docs.where("doc_id >= 10 or doc_id is null"), docs.doc_id < 150)
    got = language.identify(docs.where("doc_id >= 150"), model).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and 0.5 < r.score <= 1 for r in got)
    odd = language.identify(make_docs([(1, None), (2, ""), (3, "123 !")]), model).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in odd] == [("und", 0.0, True)] * 3


def test_patterns_of_personal_data():
    # Made-up addresses and numbers.
    text = "a@b.com_x@y.org, @z.org 1.2.3.4.5 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-0000 +1 2"
    assert [(k, text[a:b]) for k, a, b in personal_data.patterns(text)] == [
        ("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-0000")]
    assert [k for k, _, _ in personal_data.patterns("card 4111-1111-1111-1111.")] == ["card"]
    assert personal_data.patterns("a" * 200_000 + "1" * 200_000 + "@") == []


def test_terms_that_reveal_an_entity(make_docs):
    # Made-up people: "quillfeather" only ever stands beside one address.
    rows = [(i, f"mail jo@example.org about quillfeather case {i} today") for i in range(4)]
    rows += [(10 + i, f"mail the office about case {i} today") for i in range(60)]
    docs = make_docs([*rows, *ODD])
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    revealed = {rows[i][1][s["start"]:s["end"]] for i in range(4) for s in got[i].revealing}
    assert revealed == {"quillfeather"} and not got[12].revealing
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert clean[0] == "mail [email] about  case 0 today" and clean[12] == rows[6][1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_terms_that_reveal_an_entity_seen_once(make_docs):
    # Made-up people and addresses; the two of document 0 stand nowhere else.
    rows = [(0, "mail jo@example.org or al@example.org about quillfeather today")] + [(i, "mail the office about it or call today") for i in range(1, 200)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(make_docs(rows)).collect()}
    assert {rows[0][1][s["start"]:s["end"]] for s in got[0].revealing} == {"quillfeather"} and not got[1].revealing


def test_a_page_has_lines_of_both_kinds(spark, make_docs):
    words = ["river", "stone", "garden", "window", "letter", "winter", "people", "morning"]
    prose = ["\n".join(f"The {words[(i + k) % 8]} was near the {words[(i * 3 + k) % 8]} when we came back in the evening." for k in range(12)) for i in range(40)]
    menus = ["\n".join(f"{words[(i + k) % 8].title()} | {words[(i * 5 + k) % 8].title()} >" for k in range(12)) for i in range(40)]
    docs = make_docs([*enumerate(prose), *enumerate(menus, 100)])
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(40), *range(100, 140)]], "doc_id BIGINT, quality INT")
    model = line_quality.train(docs, labels)
    page = "\n".join([*menus[0].split("\n")[:6], *prose[0].split("\n")[:6], *menus[1].split("\n")[:6]])
    lines = [x.encode() for x in page.split("\n")]
    scores = line_quality.line_features(lines) @ model.emission[:-1] + model.emission[-1]
    assert line_quality.decode(scores, model.transition).tolist() == [0] * 6 + [1] * 6 + [0] * 6
    assert 0 < line_quality.assess(make_docs([(1, page)]), model).first().content_share < 1
