"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.bpe import decode_ids, encode_texts
from starmart.llm.decontamination import ItemFinder, find_benchmark_items, shingle_counts, weighted_similarity
from starmart.llm.lattice_model import Lattice, likelihood_report
from starmart.llm.licenses import find_notices, license_report, license_words
from starmart.llm.repeats import remove_repeats
from starmart.llm.secrets import candidates, redact_secrets
from starmart.llm.sharding import deal_into_shards, document_shards
from starmart.llm.shingle_join import ShingleSets, compare_sketches, join_similar, one_of_each_group
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.llm.vector_search import top_products

SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sha", "é", "vor"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def edited(text: str, place: int) -> str:
    words = text.split()
    words[place] = "changed"
    return " ".join(words)


LONG = prose(1, 120)
ROWS = [
    (1, LONG), (2, LONG), (3, edited(LONG, 60)), (4, prose(2, 90)), (5, None), (6, ""), (7, "one two"), (7, "one two"),
    (None, prose(3, 50)), (8, "tick " * 80), (9, prose(4, 30) + "\n" + " ".join(LONG.split()[10:60])), (10, prose(5, 3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark):
    texts = [t for _, t in ROWS] + ["  two  spaces ", "it's 12²!!\n\n<|endoftext|>x", "漢字 😀\x1c\x85", "aaaaaaaaaa"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, ids string")
    found = decode_ids(encode_texts(rows, path("byte_bpe_50k.json")), path("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


@pytest.mark.parametrize("size, similarity", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_similarity_join_equals_all_pairs(docs, size, similarity):
    sets = []
    for _, text in ROWS:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(ROWS)))
    links = [0] * len(ROWS)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= similarity * len(a | b) and a & b:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((ROWS[k][0] for k in range(len(ROWS)) if group[k] == g and ROWS[k][0] is not None), default=None) for g in group}
    expected = Counter((ROWS[k][0], len(sets[k]), least[group[k]], links[k]) for k in range(len(ROWS)))
    found = join_similar(docs, size, similarity).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert Counter(map(tuple, found)) == expected


def test_sets_that_only_share_a_passage_are_not_compared_in_full():
    """Of one group, whose made-up texts all hold the same passage, only the near copies are tied, also across batches."""
    texts = [f"{prose(100 + i, 200)} {LONG}".encode() for i in range(8)]
    texts += [edited(texts[i].decode(), 20).encode() for i in (1, 6)]
    sets = ShingleSets(texts, 5)
    columns = [[7] * 10 + [9] * 2, [*range(10), 10, 11], [*sets.sizes.tolist(), *sets.sizes[[2, 2]].tolist()], [*sets.sketches(), *[sets.sketches()[2]] * 2]]
    rows = pa.table(dict(zip(["group", "set", "n_shingles", "sketch"], columns)))
    for size in (1, 5, 12):
        found = compare_sketches(iter(rows.to_batches(max_chunksize=size)), Fraction(4, 5))
        assert sorted(tuple(r.values()) for b in found for r in b.to_pylist()) == [(8, 1), (9, 6), (11, 10)]


def test_one_document_of_each_group_stays(docs):
    kept = sorted((r.doc_id or 0) for r in one_of_each_group(docs).collect())
    assert kept == [0, 1, 4, 5, 6, 7, 8, 9, 10]


def test_repeated_windows_go_and_nothing_else(docs):
    words = [(text or "").split() for _, text in ROWS]
    starts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), w in zip(ROWS, words):
        gone = {k for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(map(tuple, remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept").collect())) == expected


def test_benchmark_items_are_found_also_with_a_changed_end(spark, docs):
    item = " ".join(LONG.split()[20:50])
    items = spark.createDataFrame([(1, item), (2, edited(item.replace("ka", "KA"), 29)), (3, prose(9, 30)), (4, None), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, x.item_id) for r in find_benchmark_items(docs, items).collect() for x in r.leaks}
    assert found == {(d, i) for d in (1, 2, 3, 9) for i in (1, 2)}


@pytest.mark.parametrize("size", [18, 50, 90, 230])
def test_every_similar_copy_of_an_item_is_found(size):
    item = prose(size, size).encode()
    finder = ItemFinder([(1, item.decode())], 5, 0.8)
    rng, own, copies = random.Random(size), shingle_counts(item.split(), 5), []
    for _ in range(60):
        words = item.split()
        for _ in range(rng.randint(1, 1 + size // 40)):
            place = rng.randrange(len(words))
            words[place : place + rng.randint(0, 1)] = [b"other"] * rng.randint(0, 1)
        copies.append(prose(rng.random(), 20).encode().split() + words + prose(rng.random(), 20).encode().split())
    best = [max(weighted_similarity(own, shingle_counts(c[i : i + size], 5)) for i in range(len(c))) for c in copies]
    found = finder.find([b" ".join(c) for c in copies])
    assert [f[0][2] if f else None for f in found] == [b if b >= 0.8 else None for b in best]
    assert any(0.8 <= b < 1 for b in best)


def test_license_places(spark):
    texts = [(1, "under the MIT License. mit-license, CC BY-NC 4.0"), (2, None), (3, "GNU General Public License"), (4, "a mit licensed thing")]
    found = {r.doc_id: r for r in license_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (3, 2, 6, "cc-by,cc-by-nc,mit")
    assert (found[2].n_words, found[2].n_base, found[2].labels) == (0, 0, "")
    assert (found[3].base_labels, found[4].n_base) == ("gpl", 0)


def test_shards_differ_by_one_row(spark, docs):
    found = document_shards(docs, 5).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(ROWS) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert document_shards(docs.limit(0), 5).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    before, after = ({r.id: r.shard for r in deal_into_shards(spark.range(20_000), n, ["id"]).collect()} for n in (20, 21))
    assert len(after) == 20_000 and set(after.values()) == set(range(21))
    assert sum(before[i] != after[i] for i in after) < 2 * 20_000 / 21


def test_vector_search_equals_all_products(spark):
    rng = random.Random(3)
    vectors = {i: [rng.randint(-9, 9) for _ in range(6)] for i in range(400)}
    rows = spark.createDataFrame([*vectors.items(), (1000, None), (1001, [1, None])], "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_products(rows, rows.vec_id % 50 == 0, 7).collect()}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = {
        (q, rank + 1, i, -s) for q in range(0, 400, 50)
        for rank, (s, i) in enumerate(sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:7])
    }
    assert found == expected


def test_a_long_notice_with_changed_words_is_found(spark):
    notice = prose(8, 150)
    texts = [(1, "before " + notice), (2, edited(edited(notice, 70), 20)), (3, notice.replace(" ", " more ", 1)), (4, " ".join(notice.split()[:100]))]
    words = spark.createDataFrame(texts, "id long, text string").select("id", license_words(F.col("text")).alias("words"))
    found = {r.id: r for r in find_notices(words, "id", {}, {notice: "house"}).collect()}
    assert set(found) == {1, 2, 3} and found[1].start == 1 and found[1].share == 1.0 and 0.9 < found[2].share < 1.0


@pytest.mark.parametrize("size", [1, 2**26])
def test_vector_search_over_several_groups_with_many_ties(spark, size):
    """Few different vectors, most of them many times; large ones multiply exactly too."""
    rng = random.Random(4)
    vectors = {i: [size * rng.randint(0, 1) + (i % 7 == 0) for _ in range(3)] if i % 3 else [size] * 3 for i in range(1500)}
    found = {tuple(r) for r in top_products(spark.createDataFrame([*vectors.items()], "vec_id long, vector array<long>"), F.col("vec_id") % 100 == 0, 5).collect()}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert found == {
        (q, rank + 1, i, -s) for q in range(0, 1500, 100)
        for rank, (s, i) in enumerate(sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:5])
    }


def test_vector_search_without_rows_or_queries(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_products(none, F.col("vec_id") > 0, 5).isEmpty()
    assert top_products(spark.createDataFrame([(1, [1])], none.schema), F.col("vec_id") > 1, 5).isEmpty()


def test_lattice_sums_all_segmentations():
    import numpy as np

    pieces = {b"a": 0.3, b"b": 0.2, b"ab": 0.2, b"aba": 0.1, b"\n": 0.2}
    lattice = Lattice({p: np.log(x) for p, x in pieces.items()})
    chance = lambda w: 1.0 if not w else sum(x * chance(w[len(p) :]) for p, x in pieces.items() if w.startswith(p))
    words = [b"a", b"abab", b"bbaba"]
    assert np.allclose(np.exp(lattice.log_probabilities(words)), [chance(w + b"\n") for w in words])


def test_likelihood_counts_tokens_of_every_row(docs):
    found = likelihood_report(docs, path("piece_bpe_32k.model")).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((i, len((t or "").split()) + 1) for i, t in ROWS)
    assert all(r.score < 0 and r.base_score < 0 for r in found)


def test_toxicity_of_texts_kept_out_of_training(spark):
    insults = ["blagnorf", "blagnuff", "blagnix"]  # made up for the test
    rows = [(i, prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1, 400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(texts, texts.where("doc_id < 300"))
    held_out = score_toxicity(texts.where("doc_id >= 300"), model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in held_out) >= 0.95 * len(held_out)


def test_toxicity_sees_all_of_a_text_without_spaces(spark):
    rng, insult = random.Random(7), "傻瓜笨蛋"  # made up for the test, as are the texts of random characters
    signs = lambda n: "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(n))
    rows = [(i, signs(60) + (insult + signs(9) + insult if i % 2 else signs(17)) + signs(20), i % 2) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = score_toxicity(texts.where("doc_id >= 300"), train_toxicity(texts, texts.where("doc_id < 300"))).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in held_out) >= 0.9 * len(held_out)


def test_secrets_are_replaced_and_hashes_stay(spark):
    key, commit = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "2c26b46b68ffc68ff99b453c1d30413413422d70"  # made up for the test
    rows = [(1, f'see token = "{key}" here'), (2, f"in commit {commit} we"), (3, None), (4, "plain")]
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert key not in found[1] and found[1].startswith("see token") and found[2] == rows[1][1] and found[3] is None and found[4] == "plain"


def test_a_secret_is_judged_at_each_of_its_places(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = [(1, f'in commit {key} we had token = "{key}" here'), (2, f"x{key} and " + "far " * 20 + f"password={key}")]
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert key not in found[1] and key not in found[2]


def test_assigned_passwords_of_any_form_are_replaced(spark):
    secrets = ["qzkvhwxjbtrmpfgd", "k7!pQ@2z", "Tr0ub4dor&3", "x9$Lw2"]  # made up for the test
    rows = [(i, f'set {name}{s}{end} and go') for i, (s, (name, end)) in enumerate(zip(secrets, [("password = ", ""), ('password="', '"'), ("passwd: ", ","), ("secret='", "'")]))]
    rows += [(10, "password: required, token = request.config() and internationalization/standardization")]
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s for i, s in enumerate(secrets) if s in found[i]] == [] and found[10] == rows[-1][1]
    assert all(t.startswith("set ") and t.endswith(" and go") for i, t in found.items() if i < 10)


def test_candidates_of_a_long_text_without_spaces_do_not_overlap(spark):
    """Made-up minified code of a megabyte that assigns to credentials all along."""
    code = "".join(f"a.token=b{i % 50}.c;" for i in range(65_000))
    found = candidates(spark.createDataFrame([(1, code)], "doc_id long, text string"), ["doc_id"])
    assert 50 <= found.agg(F.count("*"), F.sum("length")).first()[0] and found.agg(F.sum("length")).first()[0] < len(code)


def test_columns_named_like_helper_columns_stay(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = spark.createDataFrame([(1, LONG, 7, "a", "b"), (2, LONG, 8, "c", "d"), (3, f'token = "{key}"', 9, "e", "f")], "doc_id long, text string, row int, _row string, secrets string")
    kept = one_of_each_group(rows)
    assert kept.columns == rows.columns and sorted(r[2:] for r in kept.collect()) == [(7, "a", "b"), (9, "e", "f")]
    clean = redact_secrets(rows)
    assert clean.columns == rows.columns and sorted(r[2:] for r in clean.collect()) == [(7, "a", "b"), (8, "c", "d"), (9, "e", "f")]
    assert key not in clean.where("doc_id = 3").first().text
