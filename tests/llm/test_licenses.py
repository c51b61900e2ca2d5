import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_match_brute_force(spark):
    texts = ["Released under the MIT License.", "mit  LICENSE-mit license", "the apache, license of the General\nPublic License",
             "general public", "MİT license", "mit mit license license", "licensed under the gnu general public license, version 3"]
    docs = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for number, text in enumerate(texts):
        words = WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        want = sorted((label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert got[number].n_words == len(words)
        assert sorted((s.label, s.first_word) for s in got[number].spans if s.phrase) == want


def test_notice_with_a_changed_word_is_found(spark):
    notice = licenses.NOTICES["isc-notice"]
    docs = documents(spark, [(1, f"{prose(1)} {notice.replace('any purpose', 'any good purpose')} {prose(2)}"),
                             (2, f"{prose(3)} {' '.join(notice.split()[:8])} {prose(4)}")])
    got = {r.doc_id: [s.label for s in r.spans] for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ["isc-notice"], 2: []}


def test_near_relatives_of_a_notice_are_told_apart(spark):
    gpl = "licensed under the GNU General Public License, version 3"
    texts = {gpl: ["gpl", "gpl-3.0"], gpl.replace("License,", "License (GPL),"): ["gpl", "gpl-3.0"],
             gpl.replace("3", "2"): ["gpl"], gpl.replace("General", "Lesser General"): ["gpl"],
             "Licensed under the Apache License, Version 2.1": ["apache"],
             "all rights, all rights": [], "All rights reserved.": ["all-rights-reserved"]}
    got = {r.doc_id: sorted(s.label for s in r.spans) for r in licenses.scan_licenses(
        documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_notice_is_found_once_in_full(spark):
    docs = documents(spark, list(enumerate(f"{prose(1)} {n} {prose(2)}" for n in licenses.NOTICES.values())))
    got = {r.doc_id: [(s.label, s.cover) for s in r.spans if not s.phrase] for r in licenses.scan_licenses(docs).collect()}
    assert got == {n: [(label, 1.0)] for n, label in enumerate(licenses.NOTICES)}


def test_odd_rows_and_empty_table(spark):
    got = licenses.scan_licenses(odd_documents(spark))
    assert got.count() == 10  # the repeated row gives one result
    assert got.where(F.size("spans") > 0).count() == 0
    assert {r.n_words for r in got.where("doc_id in (1, 2, 3)").collect()} == {0}
    assert licenses.scan_licenses(documents(spark, [(1, "x")]).limit(0)).count() == 0
