"""Lexical search, the digest index and the filter audit against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starmart.llm import lexical_search, term_matrix
from starmart.llm.digest_index import DigestIndex, duplicate_report, match_duplicates, new_documents
from starmart.llm.filter_audit import filter_report
from starmart.llm.lexical_search import build_index, open_index, search_index
from starmart.llm.term_matrix import row_totals
from starmart.session import run_dir
from tests.llm.test_corpus_operators import prose

TEXTS = [
    prose(1, 120), prose(1, 120), prose(2, 90), None, "", "  \t\n", "One two, TWO-three!", "one  two,\tTWO-three!", "Één één 漢字\u00a0x #1",
    "tick " * 300, prose(3, 3000), "x" * 100_000, "AAA BBB CCC", prose(4, 250) + " & co", prose(4, 250) + " & co", "... --- ...",
]
LANGS = ["en", "de", None, ""]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_documents(docs: list, items: list, k: int) -> set:
    found = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))) for d, t in docs}
    found = {d: c for d, c in found.items() if c}
    total, holding = sum(c.total() for c in found.values()), Counter(w for c in found.values() for w in c)
    out = set()
    for item, text in items:
        scores = Counter()
        for word in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))):
            weight = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding[word] + 1)))
            for d, c in found.items():
                m = 50 + 50 * c.total() * len(found) // total
                scores[d] += weight * (10**9 * c[word] // (1000 * c[word] + 20 * m))
        ranked = sorted(((-s, d) for d, s in scores.items() if s > 0))[:k]
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sorted_terms, shard_terms, block, k", [(4_000_000, 500_000, 5_000, 50), (400, 150, 2, 3)])
def test_search_finds_what_scoring_all_documents_finds(spark, monkeypatch, sorted_terms, shard_terms, block, k):
    monkeypatch.setattr(lexical_search, "SORTED_TERMS", sorted_terms)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    docs = [*enumerate(TEXTS), *((100 + i, prose(i, 10 + i % 7)) for i in range(60))]
    items = [(1, prose(2, 40)), (2, "TWO one ten"), (3, None), (4, "nowhere-to-be-found"), (5, "één x ka lo mi"), (6, "")]
    folder = run_dir(spark, "index")
    build_index(spark.createDataFrame(docs, "doc_id long, text string"), folder)
    found = search_index(open_index(spark, folder), spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == best_documents(docs, items, k)


def test_search_without_documents_or_items_finds_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_index(build_index(docs.limit(0), run_dir(spark, "index")), items).count() == 0
    assert search_index(build_index(docs, run_dir(spark, "index")), items.limit(0)).count() == 0


def spaced(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_duplicates_are_those_with_equal_normalised_texts(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[spaced(text)].append(i)
    expected = {
        (i, g[0], len(g), i == g[0], hashlib.sha256(spaced(t).encode()).hexdigest()) for i, t in enumerate(TEXTS) for g in [groups[spaced(t)]]
    }
    report = duplicate_report(spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string"))
    assert report.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in report.collect()} == expected


def test_later_batches_are_matched_with_the_index(spark):
    index = DigestIndex.create(spark, 4)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string, digest string, row int")
    first = batch((5, "a b", "x", 1), (7, "a  b", "x", 2), (8, "c", None, 3), (8, "c", None, 3), (None, "d", None, 4))
    for _ in range(2):  # also when it is matched again
        kept = sorted(((r.doc_id or 0, r.text, r.digest, r.row) for r in new_documents(first, index).collect()))
        assert kept == [(0, "d", None, 4), (5, "a b", "x", 1), (8, "c", None, 3)]
        assert index.read().count() == 3
    second = match_duplicates(batch((1, "a b", "", 1), (2, "e", "", 1), (3, "c", "", 1), (4, "e", "", 1)), index)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in second.collect()} == {(1, 5, 1, False), (2, 2, 2, True), (3, 8, 1, False), (4, 2, 2, False)}
    assert index.read().count() == 4
    assert match_duplicates(first.limit(0), index).count() == 0


def test_matching_the_index_moves_no_row_of_it(spark):
    index = DigestIndex.create(spark, 8)
    index.append(spark.createDataFrame([(bytes([i]), i) for i in range(50)], "digest binary, keep_id long"))
    new = spark.createDataFrame([(bytes([i]), i) for i in range(40, 60)], "digest binary, keep_id long")
    joined = new.repartition(8, "digest").join(index.read().hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def audited(docs: list, labels: dict) -> set:
    first, out = {}, set()
    for d, text, _ in docs:
        first[text or ""] = min(d, first.get(text or "", d))
    by_part = defaultdict(list)
    for d, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < d,
        }
        by_part[part or ""].append(({k for k, v in fails.items() if v}, *labels.get(d, (None, None))))
    orders = [*map("".join, permutations("ABCDE"))]
    for part, rows in by_part.items():
        gone = {(o, s): [r for r in rows if r[0] & {o[s]} and not r[0] & {*o[:s]}] for o in orders for s in range(5)}
        for o in orders:
            for s, letter in enumerate(o):
                here = gone[o, s]
                out.add((
                    part, o, s + 1, sum(not r[0] & {*o[: s + 1]} for r in rows), len(here), sum(letter in r[0] for r in rows) - len(here),
                    sum(r[0] == {letter} for r in rows), sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here),
                    sum(len(gone[x, x.index(letter)]) for x in orders),
                ))
    return out


def test_filter_audit_equals_filtering_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_WORDS", 400)
    docs = [(i, t, LANGS[i % 4]) for i, t in enumerate(TEXTS)] + [(50 + i, prose(i, 198 + i), "en") for i in range(5)]
    labels = {0: (1, 0), 1: (1, 1), 6: (0, 1), 13: (1, None), 14: (1, 1), 9: (None, 1), 99: (1, 1)}
    report = filter_report(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"),
    )
    assert report.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in report.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == audited(docs, labels)


def test_filter_audit_of_no_documents_is_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert filter_report(empty, empty).count() == 0


def test_matrix_counts_words_and_keeps_other_columns(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_WORDS", 5)
    rows = [("b a b", 1, "p"), (None, 2, "q"), ("a  c\u00a0d A", 3, None), ("b", 1, "p"), ("b", 1, "p")]
    matrix = term_matrix.term_matrix(spark.createDataFrame(rows, "text string, counts int, term string").coalesce(1))
    assert sorted(map(tuple, row_totals(matrix).collect()), key=str) == sorted([(1, "p", 3, 2), (2, "q", 0, 0), (3, None, 3, 3), (1, "p", 1, 1), (1, "p", 1, 1)], key=str)
    words = {r.term: r.word for r in matrix.dictionary.collect()}
    assert len(words) == 4 and set(words.values()) == {"a", "b", "c\u00a0d", "A"}
    cells = Counter()
    for shard in matrix.shards.collect():
        for column, count in zip(shard.columns, shard.counts):
            cells[words[shard.terms[column]]] += count
    assert cells == {"b": 4, "a": 2, "c\u00a0d": 1, "A": 1}
