"""Near-duplicates, repeated passages, mixing and the trained models on small rows."""

from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyloom.llm import toxicity as toxic_model
from tallyloom.llm.language_model import language_scores
from tallyloom.llm.mixing import mix_plan, mixed_documents
from tallyloom.llm.near_duplicates import near_duplicates, one_of_each_group
from tallyloom.llm.repeated_passages import repeated_passages
from tallyloom.llm.sampling import smallest_hashes
from tallyloom.llm.words import word_hashes


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_word_hashes_tell_words_apart():
    hashes, first = word_hashes(pa.array(["Ab cd", None, "", "ab\tCD  e", "é É"]))
    assert list(first) == [0, 2, 2, 2, 5, 7]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes)) == 5


def test_components_match_brute_force(corpus, odd_rows):
    rng = random.Random(2)
    texts = []
    for number in range(16):
        base = prose(rng, 80)
        # Copies of every other group draw their edits from few words, and so share some of them.
        edits = 10 ** 6 if number % 2 else 2
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(edits)}"
            texts.append(" ".join(copy))
    docs = corpus(*[(100 + i, t, "a") for i, t in enumerate(texts)])
    sets = {100 + i: {tuple(t.split()[k:k + 3]) for k in range(78)} for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(docs.unionByName(odd_rows), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found if (r.doc_id or 0) >= 100} == group
    odd = collections.Counter((r.doc_id, r.component_id, r.kept) for r in found
                              if (r.doc_id or 0) < 100)
    assert odd == {(None, None, True): 1, (4, 4, True): 2, (5, 4, False): 1,
                   **{(i, i, True): 1 for i in (1, 2, 3, 6, 7)}}


def test_one_document_of_each_group_stays(odd_rows):
    left = one_of_each_group(odd_rows)
    assert left.columns == odd_rows.columns
    assert left.count() == odd_rows.count() - 1 and left.where("doc_id = 5").count() == 0


def test_passages_are_found_at_any_offset(corpus, odd_rows):
    rng = random.Random(4)
    passages = [" ".join(prose(rng, 55)) for _ in range(20)]
    rows = [(100 + 2 * i + k, " ".join([*prose(rng, rng.randrange(200)), p, *prose(rng, 90)]), "a")
            for i, p in enumerate(passages) for k in (0, 1)]
    clean = [(900 + i, " ".join(prose(rng, 300)), "a") for i in range(20)]
    found = repeated_passages(corpus(*rows, *clean).unionByName(odd_rows)).collect()
    assert {r.doc_id for r in found} == {i for i, _, _ in rows}
    texts = {i: t.encode() for i, t, _ in rows}
    for r in found:
        assert texts[r.doc_id][r.start:r.end] in texts[r.doc_id ^ 1]


def shared_words(texts, size):
    """``(doc_id, word number)`` of all words in a run of ``size`` words that another text holds."""
    holders = collections.defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - size + 1):
            holders[tuple(words[k:k + size])].add(i)
    return {(i, k + j) for i, words in texts.items() for k in range(len(words) - size + 1)
            if len(holders[tuple(words[k:k + size])]) > 1 for j in range(size)}


def test_passages_match_brute_force(corpus, odd_rows):
    rng = random.Random(12)
    texts = {}
    for number in range(100, 160):
        words = prose(rng, rng.randrange(40, 400))
        for _ in range(rng.randrange(4) if texts else 0):  # quotes, nested and side by side
            other = texts[rng.choice(list(texts))]
            start = rng.randrange(len(other))
            at = rng.randrange(len(words))
            words[at:at] = other[start:start + rng.randrange(150)]
        texts[number] = words
    for number in range(160, 180):  # copies, whole, cut short or with a few changed words
        words = list(texts[number - 50])
        for _ in range(number % 4):
            words[rng.randrange(len(words))] = "changed"
        texts[number] = words[:len(words) - number % 3 * 10]
    docs = corpus(*[(i, " ".join(words), "a") for i, words in texts.items()])
    found = set()
    for r in repeated_passages(docs.unionByName(docs).unionByName(odd_rows)).collect():
        text = " ".join(texts[r.doc_id]).encode()
        first = text[:r.start].count(b" ")
        assert text[r.start:r.end].count(b" ") + 1 == r.n_words
        found |= {(r.doc_id, first + k) for k in range(r.n_words)}
    assert shared_words(texts, 60) <= found <= shared_words(texts, 20)


def test_passages_end_at_the_exact_shared_words(corpus):
    rng = random.Random(8)
    words, passage = prose(rng, 80), " ".join(prose(rng, 60))
    # Other texts hold every phrase of the first one, but none of them holds 20 words in a row.
    phrases = [" ".join(words[i:i + 18]) for i in range(0, 64, 2)]
    rows = [(1, " ".join(words), "a")]
    rows += [(100 + i, " ".join([*prose(rng, 40), p, *prose(rng, 40)]), "a")
             for i, p in enumerate(phrases)]
    rows += [(i, " ".join(["x", *prose(rng, 30), passage, *prose(rng, 30)]), "a") for i in (20, 21)]
    found = repeated_passages(corpus(*rows)).collect()
    texts = {i: t for i, t, _ in rows}
    assert {(r.doc_id, texts[r.doc_id][r.start:r.end], r.n_words, r.first_doc_id)
            for r in found} == {(20, passage, 60, 20), (21, passage, 60, 20)}


def test_mix_meets_its_targets_and_reruns_agree(corpus, odd_rows):
    rng = random.Random(5)
    sizes = {"a": 400, "b": 300, "c": 40, None: 100}
    docs = corpus(*[(i, "x " * rng.randrange(1, 20), s) for i, s in enumerate(
        s for s, n in sizes.items() for _ in range(n))])
    plan = mix_plan(docs).collect()
    size = collections.Counter()
    taken, target = collections.Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in plan:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert target["c"] == 3 * size["c"]
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert target["b"] == 2 * target["a"] == 2 * target[None]
    assert all(abs(taken[s] - target[s]) <= 25 for s in sizes)
    assert sorted(plan) == sorted(mix_plan(docs.repartition(7)).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.passes for r in plan)
    assert mix_plan(odd_rows).count() == odd_rows.count()


def test_language_model_prefers_its_own_language(corpus, odd_rows):
    rng = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "xyz"]
    docs = corpus(*[(i, " ".join(rng.choices(kinds[i % 3], k=60)), "a") for i in range(300)])
    rows = language_scores(docs).where("held_out").collect()
    assert rows and all(r.score > r.base_score + 10 and r.n_known == r.n_tokens == 61 for r in rows)
    odd = language_scores(odd_rows).collect()
    assert len(odd) == 9 and all(np.isfinite(r.score) and r.score < 0 for r in odd)


def test_word_scores_match_a_plain_count(corpus):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(["a", "B", "b", "é", f"n{i}"]) for _ in range(rng.randrange(9)))
             for i in range(60)}
    texts[60] = None
    lists = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = collections.Counter(w for i, words in lists.items() if not held[i] for w in words)
    total = sum(counts.values())
    rows = language_scores(corpus(*[(i, t, "a") for i, t in texts.items()])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = lists[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words) and abs(r.base_score - base) < 1e-6


def test_samples_count_copies_once(spark):
    few = spark.range(20_000).selectExpr("concat('text ', id % 50) AS text")
    assert len({r.text for r in smallest_hashes(few, "text", 100).collect()}) == 50
    often = few.where("text = 'text 7'").union(spark.range(3000).selectExpr("string(id)"))
    texts = [r.text for r in smallest_hashes(often, "text", 100).collect()]
    assert len(texts) == len(set(texts)) == 100


def test_toxic_gradients_and_accuracy(corpus, odd_rows, spark):
    texts = toxic_model.Texts(pa.array(["a b c", "x y " * 40, ""]))
    weights = {k: v.astype(float) for k, v in toxic_model.new_weights().items()}
    slopes = toxic_model.gradients(weights, texts, np.ones_like)
    for name, slope in slopes.items():
        at, sums = np.unravel_index(np.abs(slope).argmax(), slope.shape), []
        for step in (0.01, -0.01):
            moved = {**weights, name: weights[name].copy()}
            moved[name][at] += step
            sums.append(toxic_model._forward(moved, texts)[-1].sum())
        assert abs((sums[0] - sums[1]) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-3

    rng = random.Random(7)
    rude = ["grumbleface", "grumblehead", "grumblefoot"]  # made up for the test
    rows = [(i, " ".join([*prose(rng, 60), *([rng.choice(rude)] if i % 2 else []), *prose(rng, 30)]),
             "a") for i in range(100, 500)]
    labels = spark.createDataFrame([(i, i % 2) for i, _, _ in rows], "doc_id long, toxic int")
    found = toxic_model.toxicity(corpus(*rows).unionByName(odd_rows), labels).collect()
    held = [r for r in found if r.held_out and (r.doc_id or 0) >= 100]
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.9
    assert len(found) == 409 and all(0 <= r.score <= 1 for r in found)


def test_empty_tables(corpus, spark):
    none = corpus((1, "x", "a")).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (near_duplicates(none), repeated_passages(none), mix_plan(none),
                   mixed_documents(none), language_scores(none),
                   toxic_model.toxicity(none, labels)):
        assert result.count() == 0
