"""Fill-in-the-middle texts against a plain version that joins strings. All texts are made up for the tests."""

import datetime as dt
import hashlib
import random
import re

import numpy as np
import pytest

from sharelens.llm import infilling
from sharelens.llm.infilling import fill_in_middle, restore_texts

ODD = [(None, "no\nid\n"), (1, None), (2, ""), (3, "\n"), (4, "\n\n\n"), (5, "one line"), (6, "holds <S> itself\nand more"),
       (7, "same\ntext"), (7, "same\ntext"), (8, "日本\n語 ß\r\n\x85x\n"), (9, "<\nP>\n<P\n>\n<"), (10, "a\0b\n"), (11, "line\n" * 5000)]


def _plain(doc_id, text, seed=7, percent=100, spm_percent=50):
    """Form, output and lengths of one text."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", text, None, None
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < spm_percent:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def _random_texts(n):
    rng = random.Random(3)
    return [(100 + i, "".join(rng.choices(["a", "ü", "語", "\n", "<", "S", ">", " "], k=rng.randint(0, 40)))) for i in range(n)]


@pytest.mark.parametrize("block", [infilling.BLOCK_BYTES, 7])
def test_bytes_move_as_joined_strings_do(monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block)
    rows = ODD[:-1] + _random_texts(300)
    raw = [(text or "").encode() for _, text in rows]
    starts, data = np.cumsum([0, *map(len, raw)]), np.frombuffer(b"".join(raw), np.uint8)
    draws = np.array([np.frombuffer(hashlib.sha256(f"7:{'' if i is None else i}".encode()).digest(), ">u4")[:4] for i, _ in rows], np.int64)
    marks = [b"<P>", b"<S>", b"<M>"]
    out, out_starts, lines, form, _ = infilling.rearrange(data, starts, draws, 100, 50, marks)
    cut = lambda x, at: [x[a:b].tobytes().decode() for a, b in zip(at, at[1:])]
    wanted = [_plain(*row) for row in rows]
    assert cut(out, out_starts) == [w[2] for w in wanted] and lines.tolist() == [w[0] for w in wanted]
    assert cut(*infilling.restore(out, out_starts, form, marks)) == [text or "" for _, text in rows]


def test_rows_keep_their_other_columns_and_restore(spark):
    rows = ODD + _random_texts(200)
    when = dt.datetime(2021, 1, 1)
    docs = spark.createDataFrame([(at, i, text, "clash", when, [at]) for at, (i, text) in enumerate(rows)],
                                 "at int, doc_id bigint, text string, form string, seen timestamp_ntz, list array<int>")
    filled = fill_in_middle(docs, percent=80)
    assert filled.columns == ["at", "doc_id", "text", "seen", "list", "n_units", "form", "prefix_chars", "middle_chars"]
    found = sorted(filled.collect())
    assert [(r.n_units, r.form, r.text, r.prefix_chars, r.middle_chars) for r in found] == [_plain(*row, percent=80) for row in rows]
    assert all((r.doc_id, r.seen, r.list) == (rows[r.at][0], when, [r.at]) for r in found)
    assert {r.at: r.text for r in restore_texts(filled).collect()} == {at: text or "" for at, (_, text) in enumerate(rows)}


def test_no_rows_give_no_rows(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0


def test_markers_that_could_not_be_found_again_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    for markers in [("<P>", "<P>", "<M>"), ("ab", "ba", "c"), ("", "<S>", "<M>")]:
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
