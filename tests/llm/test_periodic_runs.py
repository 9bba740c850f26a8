"""Runs of repeated words, against a version that tries every period at every place."""

import random
import re

import pytest

from tests.llm.support import ODD, collect, docs, sentence
from veld.llm import periodic_runs as module
from veld.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(text, min_words=6, min_repeats=4):
    words, found = re.findall("[^\x20\x09-\x0D]+", text or ""), {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, min_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    runs = sorted((start, length, period) for (start, length), period in found.items())
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, " ".join(word for i, word in enumerate(words) if i not in again)


def looping_texts():
    rng = random.Random(3)
    few = [" ".join(rng.choice("ab" if i % 2 else "abc") for _ in range(rng.randrange(60))) for i in range(60)]
    line = sentence(1, 7)
    return few + [sentence(2, 40) + " " + " \n".join([line] * 5) + " " + sentence(3, 9), "na " * 500, "na " * 5, " ".join([line] * 3),
                  " ".join(f"{line} {sentence(i, 3)}" for i in range(50)), "Na na " * 9, "x " * 6 + "y " * 6, "é 漢字 " * 8, "a b a b a b a b a"]


@pytest.mark.parametrize("size", [4 << 20, 200])
def test_runs_equal_every_period_tried(spark, monkeypatch, size):
    monkeypatch.setattr(module, "BATCH_BYTES", size)  # short texts share a suffix array, or have their own
    rows = list(enumerate(looping_texts()))
    for least in ((6, 4), (3, 3), (40, 5)):
        found = periodic_runs(docs(spark, rows), *least).select("doc_id", "n_words", "runs", "collapsed_text").collect()
        got = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed_text) for r in found}
        assert got == {i: plain_runs(text, *least) for i, text in rows}


def test_digests_name_the_longest_run(spark):
    rows = [(1, "x a a a a a a y b b b b b b z"), (2, "a b " * 4), (3, "nothing here")]
    got = collect(run_digests(periodic_runs(docs(spark, rows))), "doc_id", "n_runs", "start", "length", "period", "exponent_milli")
    assert got == [(1, 2, 1, 6, 1, 6000), (2, 1, 0, 8, 2, 4000), (3, 0, None, None, None, None)]
    hashes = run_digests(periodic_runs(docs(spark, rows[:1])))
    assert hashes.where("runs_sha256 = sha2('1,6,1\n8,6,1\n', 256) AND collapsed_sha256 = sha2('x a y b z', 256)").count() == 1


def test_odd_rows_and_empty_table(spark):
    got = run_digests(periodic_runs(docs(spark, ODD)))
    assert got.count() == len(ODD) and got.where("n_runs = 0 AND runs_sha256 = sha2('', 256)").count() == len(ODD)
    assert got.where("doc_id IN (901, 902, 903) AND collapsed_sha256 = sha2('', 256)").count() == 3
    assert periodic_runs(docs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs(spark, []), min_repeats=2)
