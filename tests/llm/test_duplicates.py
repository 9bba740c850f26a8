"""Exact and near duplicates, connected components and repeated text, against plain versions."""

import hashlib
import itertools
import random
import re
import uuid

from tests.llm.support import ODD, collect, docs, lower_ascii, sentence
from veld.llm import near_duplicates as near
from veld.llm.components import connected_components
from veld.llm.exact_duplicates import DigestIndex, keep_first
from veld.llm.repeated_text import MATCH, RepeatIndex, remove_repeats
from veld.session import work_dir


def new_index(spark):
    return DigestIndex(spark, f"{work_dir(spark)}/index-{uuid.uuid4().hex}", buckets=4)


def test_longest_text_stays_then_smallest_id(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "a\tb"), (4, " ab\n "), (5, "AB"), (6, None), (7, ""), (8, " ")]
    got = collect(new_index(spark).add(docs(spark, rows)), "doc_id", "keep_id", "group_size", "kept")
    assert got == [(1, 4, 4, False), (2, 4, 4, False), (3, 4, 4, False), (4, 4, 4, True), (5, 5, 1, True),
                   (6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]


def test_later_batches_meet_the_index(spark):
    index = new_index(spark)
    index.add(docs(spark, [(5, "same text"), (6, "other")]))
    again = DigestIndex(spark, index.path, buckets=4)
    assert collect(again.add(docs(spark, [(1, "same   text"), (2, "new")])), "doc_id", "keep_id", "kept") == [(1, 5, False), (2, 2, True)]
    assert spark.table(again.table).count() == 3
    assert again.add(docs(spark, [])).count() == 0


def test_a_batch_added_again_gets_the_same_decisions(spark):
    index, batch = new_index(spark), docs(spark, [(5, "same text"), (6, "other"), (7, "same  text"), (None, "none")])
    first = collect(index.add(batch), "doc_id", "keep_id", "kept")
    assert collect(index.add(batch), "doc_id", "keep_id", "kept") == first
    assert collect(keep_first(batch, index), "doc_id") == [(None,), (6,), (7,)]


def test_an_index_keeps_its_buckets(spark):
    index = new_index(spark)
    index.add(docs(spark, [(i, f"text {i}") for i in range(50)]))
    spark.sql(f"DROP TABLE {index.table}")  # as in another session; the files stay
    again = DigestIndex(spark, index.path, buckets=7)
    assert again.buckets == 4
    assert again.add(docs(spark, [(100 + i, f"text {i}") for i in range(50)])).where("kept").count() == 0


def test_keep_first_returns_whole_rows_once(spark):
    table = docs(spark, [*ODD, (1, "one"), (2, "two")])
    kept = keep_first(table, new_index(spark))
    assert kept.columns == table.columns
    assert collect(kept, "doc_id") == [(None,), (1,), (2,), (903,), (904,), (906,)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 4)]
    found = dict(collect(connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return [(i, len(s), root[i], root[i] == i) for i, s in sorted(sets.items())]


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def near_rows():
    long, short = sentence(1, 300), sentence(2, 12)
    rows = [(10, long), (11, edited(long, 5)), (12, edited(long, 5, 100)), (13, edited(long, *range(0, 300, 9))),
            (20, short), (21, short.upper()), (22, edited(short, 11)), (30, "one"), (31, "One"), (32, "one two"), (33, None), (34, " ")]
    return rows + [(100 + i, sentence(3, 40) + " " + sentence(1000 + i, 30)) for i in range(20)]


def test_near_duplicates_equal_all_pairs(spark):
    for width, percent in ((3, 85), (5, 80)):
        got = collect(near.near_duplicates(docs(spark, near_rows()), width, percent))
        assert got == plain_components(near_rows(), width, percent)


def test_many_near_copies_are_linked_through_hubs(spark, monkeypatch):
    monkeypatch.setattr(near, "LIST_PAIRS", 8)
    base = sentence(4, 200)
    rows = [(i, edited(base, i)) for i in range(60)]
    assert {r[2] for r in collect(near.near_duplicates(docs(spark, rows), 3, 85))} == {0}


def test_texts_that_share_only_common_passages_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near, "LIST_PAIRS", 4)
    passages = [sentence(100 + i, 40) for i in range(12)]
    chosen = [random.Random(i).sample(range(12), 6) for i in range(60)]
    rows = [(i, " ".join(passages[p] for p in own)) for i, own in enumerate(chosen)]
    rows += [(100 + i, edited(text, 7, 90)) for i, text in rows]
    assert collect(near.near_duplicates(docs(spark, rows), 3, 85)) == plain_components(rows, 3, 85)


def test_near_duplicates_of_odd_and_empty_tables(spark):
    got = collect(near.near_duplicates(docs(spark, ODD)), "doc_id", "n_shingles", "component_id")
    assert (901, 0, 901) in got and (903, 0, 903) in got and got.count((905, 1, 905)) == 2 and len(got) == len(ODD)
    assert near.near_duplicates(docs(spark, [])).count() == 0
    assert collect(near.keep_one_of_each(docs(spark, near_rows()), 3, 85), "doc_id")[:2] == [(10,), (13,)]


def plain_removal(rows):
    seen, out = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - MATCH + 1):
            if data[at:at + MATCH] in seen:
                removed[at:at + MATCH] = b"x" * MATCH
            seen.add(data[at:at + MATCH])
        kept = bytes(b for b, r in zip(data, removed) if not r)
        spans = len(re.findall(b"x+", bytes(removed)))
        out.append((i, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def repeat_rows():
    passage, text = sentence(5, 40), sentence(6, 200)
    return [(1, text), (2, text), (3, edited(text, 50, 51, 120)), (4, sentence(7, 30) + passage + sentence(8, 30)),
            (5, passage[3:] + "é" + passage), (6, "z" * 400), (7, "ab" * 130), (8, passage[:99]), (9, passage[:100]), (10, None),
            (11, ""), (12, sentence(9, 50) + "漢字" * 60), (13, "漢字" * 55)]


def test_repeats_equal_a_window_by_window_scan(spark):
    assert collect(remove_repeats(docs(spark, repeat_rows()), RepeatIndex())) == plain_removal(repeat_rows())


def test_batches_against_levels_equal_one_scan(spark):
    index, got = RepeatIndex(), []
    for low, high in ((1, 3), (4, 5), (6, 9), (10, 13)):
        batch = docs(spark, [r for r in repeat_rows() if low <= r[0] <= high])
        got += collect(remove_repeats(batch, index))
        index.append(batch)
    assert got == plain_removal(repeat_rows())
    assert [level.batches for level in index.levels] == [4]


def test_repeats_of_odd_and_empty_tables(spark):
    rows = [*ODD, (None, sentence(5, 40)), (7, sentence(5, 40)), (7, sentence(5, 40))]
    got = remove_repeats(docs(spark, rows), RepeatIndex())
    assert got.count() == len(rows) and got.where("n_removed > 0").count() == 0
    assert remove_repeats(docs(spark, []), RepeatIndex()).count() == 0
