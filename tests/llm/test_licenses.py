"""Licence notices against a plain search with every rule. All texts are made up for the tests."""

import random
import re

import pytest

from reviewscope.llm import licenses
from reviewscope.llm.licenses import FORMS, detections, outermost, rules, scan_licenses, split_words


@pytest.mark.parametrize("text, expected", [
    ("This work is licensed under the GNU General Public License, version 3.", [("gpl-3.0", "grant", 3, 9)]),
    ("Licensed under CC BY-NC 4.0.", [("cc-by-nc-4.0", "grant", 0, 7)]),
    ("Siehe die MIT-Lizenz; released under the terms of the Expat license!", [("mit", "grant", 4, 8)]),
    ("SPDX-License-Identifier: Apache-2.0\nApache License", [("apache-2.0", "tag", 0, 6), ("apache", "name", 6, 2)]),
    ("All rights reserved. BSD 3-Clause", [("all-rights-reserved", "notice", 0, 3), ("bsd-3-clause", "name", 3, 3)]),
    ("mit dem Apachen", []),
    ("", []),
])
def test_most_specific_reading_stays(text, expected):
    found = [(rules()[i].label, rules()[i].form, at, n) for at, n, i in detections(split_words(text.encode()))]
    assert found == expected


def test_prefilter_and_suppression_lose_nothing():
    rng = random.Random(1)
    parts = ("licensed under the|released with a|gnu|general public license|gpl|lesser|affero|version|2|3|0|1|apache|license|cc|by|nc|sa|4 0|mit|"
             "bsd|clause|or later|spdx license identifier|creative commons attribution|share alike|all rights reserved|mozilla public|artistic").split("|")
    place = {form: i for i, form in enumerate(FORMS)}
    for _ in range(400):
        words = " ".join(rng.choice(parts) for _ in range(rng.randrange(30))).encode().split()
        text = b" %s " % b" ".join(words)
        every = [(m.start(), m.end(), i) for i, rule in enumerate(rules()) for m in rule.pattern.finditer(text)]
        inside = lambda a, b: (b[0] <= a[0] and a[1] <= b[1] and place[rules()[b[2]].form] <= place[rules()[a[2]].form]
                               and (b[:2] != a[:2] or b[2] < a[2]))
        plain = sorted(a for a in every if not any(inside(a, b) for b in every))
        assert sorted(outermost(every)) == plain
        assert sorted(detections(words)) == sorted((text[1:a].count(b" "), text[a:b].count(b" ") + 1, i) for a, b, i in plain)


def test_registered_job_on_odd_texts(spark, tmp_path):
    texts = [None, "", "..", "CC BY-NC 4.0 und CC-BY 3.0, MIT License", "gnu general\npublic\x00license É cc by", "x " * 60_000 + "mit license",
             "cc by " * 30_000, "mitlicense ccby", "the GNU General Public Licenses"]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts) + 1 and got[3][1:] == got[len(texts)][1:]
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = sorted((at, label) for label, phrase in licenses.PHRASES.items() for at in range(len(words))
                      if words[at] == phrase.split()[0] and words[at:at + phrase.count(" ") + 1] == phrase.split())
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(hits))
        assert (row.first_word, row.last_word) == ((hits[0][0], hits[-1][0]) if hits else (None, None))
        base = {label for _, label in hits}
        assert row.base_labels == ",".join(sorted(base)) and base <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1 and (row.score > 0 or not hits)
    assert got[3].labels == "cc-by,cc-by-3.0,cc-by-nc-4.0,mit"


def test_empty_table(docs):
    assert scan_licenses(docs().where("false")).count() == 0
