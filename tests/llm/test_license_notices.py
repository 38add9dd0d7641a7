"""License notices in texts that the test makes up, against plain searches."""

from __future__ import annotations

import random
import re

from basketry.llm.license_notices import NOTICES, PHRASES, find_licenses, license_labels


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["Under the MIT License", "apache LICENSE, version 2", "CC-BY-NC", "cc by", "nc", "mit", "é", "version 2.0", "x9", "\x7f", "under_the"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "", ".\n", "-"]) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    rows = {r.doc_id: r for r in license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        row, starts = rows[doc], [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(row)[1:6] == want
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_every_notice_is_found_with_the_errors_it_may_have(spark):
    rng = random.Random(4)
    rows, want = [], []
    for doc in range(600):
        label, notice = NOTICES[doc % len(NOTICES)]
        letters = list(notice)
        for _ in range(rng.randint(0, len(notice) // 12)):
            # Errors made up for the test: a letter inside a word is replaced, left out or typed twice.
            at = rng.choice([i for i in range(1, len(notice) - 1) if notice[i - 1 : i + 2].isalpha() and letters[i] == notice[i]])
            letters[at] = rng.choice(["q", "", letters[at] * 2])
        before = [rng.choice(["lorem", "ipsum", "dolor"]) for _ in range(rng.randint(0, 40))]
        rows.append((doc, " ".join([*before, "".join(letters), "sit", "amet"])))
        want.append(len(before))
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, first in enumerate(want):
        notices = found[doc].notices
        assert len(notices) == 1, rows[doc]
        assert notices[0].first_word == first, rows[doc]
        assert notices[0].errors <= len(NOTICES[doc % len(NOTICES)][1]) // 12


def test_nearest_notice_wins_and_clean_texts_have_none(spark):
    rows = [
        (1, "This work is licensed under the GNU General Public License, version 3."),
        (2, "Releesed under the MIT licence"), (3, "We license nothing under any version of anything."),
        (4, None), (5, ""), (None, "CC BY NC"), (5, ""),
        (6, "word " * 200_000 + "licensed under cc by-nc 4.0"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS notices")
    got = sorted((tuple(r)[:8] for r in license_labels(docs).collect()), key=str)
    want = [
        (1, 12, 0, None, None, "", "gpl-3", 1.0), (2, 5, 0, None, None, "", "mit", 1 - 2 / 30), (3, 8, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0), (5, 0, 0, None, None, "", "", 0.0), (5, 0, 0, None, None, "", "", 0.0),
        (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0), (6, 200_007, 1, 200_002, 200_002, "cc-by-nc", "cc-by-nc", 1.0),
    ]
    for a, b in zip(got, sorted(want, key=str)):
        assert a[:7] == b[:7] and abs(a[7] - b[7]) < 1e-9
    assert license_labels(docs.limit(0)).count() == 0
