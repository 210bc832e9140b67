"""Licence scans against a plain search for phrases, and notices with edits. All texts are made up for the tests."""

import random
import re

from sharelens.llm.licences import NOTICES, PHRASES, scan_licences

SCHEMA = "doc_id bigint, text string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["under", "The", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "ünder", "0", "(CC-BY-NC)", "under the\nMIT license,",
             "Apache License, Version 2.0"]
    texts = [None, "", "cc", "cc by", "CC by-NC", "cc by nc cc by nc", "ccbync", "x " * 40_000 + "cc by nc", "CC BY NC"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "cc by nc"), (None, None)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA + ", labels string")
    found = sorted(map(tuple, scan_licences(docs, notices={}).select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels").collect()), key=repr)
    wanted = []
    for doc_id, text in rows:
        words = _words(text)
        at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        places, labels = [k for k, _ in at], ",".join(sorted({label for _, label in at}))
        wanted.append((doc_id, len(words), len(at), min(places, default=None), max(places, default=None), labels, labels))
    assert found == sorted(wanted, key=repr)


def test_edited_notices_are_found_and_their_parts_are_not(spark):
    notice = next(text for text, label in NOTICES.items() if label == "bsd").split()
    edited = notice[:6] + ["any"] + notice[6:14] + notice[15:]
    rows = [(1, "Some text. " + " ".join(edited).upper() + ". More text."), (2, " ".join(notice[:8])),
            (3, " filler words between ".join(" ".join(notice[k:k + 4]) for k in range(0, len(notice), 4))),
            (4, "This work is licensed under the GNU General Public License, version 3."), (5, "under the license of the public")]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[k].labels for k in range(1, 6)] == ["bsd", "", "", "gpl-3", ""]
    assert 0.6 <= found[1].score < 1 and found[4].score == 1 and found[4].n_phrases == 0


def test_no_rows_give_no_rows(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
