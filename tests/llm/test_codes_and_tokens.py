"""Fingerprint groups, vector codes and token alignments, each against a brute-force version."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm import fingerprints
from tallyloom.llm.fingerprints import fingerprint_groups, fingerprint_links
from tallyloom.llm.token_alignment import aligned_texts, alignment_scores
from tallyloom.llm.vector_codes import Gnat, vector_codes, with_group_error


def one_by_one(text, size):
    """A fingerprint from single shingles and bits."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def components(values, linked):
    """The smallest id reachable from each of ``{id: value}``."""
    group = {i: i for i in values}
    for a in sorted(values):
        for b in sorted(values):
            if group[a] != group[b] and linked(values[a], values[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_fingerprint_groups_match_brute_force(corpus, odd_rows):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"W{rng.randrange(900)}" for _ in range(300)]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(300)] = f"new{rng.randrange(99)}"
            texts.append(" ".join(copy))
    docs = corpus(*[(100 + i, t, "a") for i, t in enumerate(texts)]).unionByName(odd_rows)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = fingerprint_groups(docs, 3).collect()
    assert collections.Counter((r.doc_id, r.fingerprint) for r in found) == collections.Counter(
        (i, one_by_one(t, 3)) for i, t in rows)
    prints = {i: one_by_one(t, 3) for i, t in rows if i is not None}
    expected = components(prints, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert len(set(expected.values())) < 60


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CROWDED", 20)
    rng = random.Random(6)
    # Made-up fingerprints that share most bits, so that hundreds meet under one key.
    values = {rng.getrandbits(62) & 0b1011_0010_1111 | place << 40 for place in (0, 1, 5)
              for _ in range(150)} | {0, -1, -2, -8, 2 ** 63 - 1}
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert sorted(map(tuple, found)) == sorted(
        (a, b) for a in values for b in values if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)


def test_a_tree_finds_the_first_of_the_nearest_points():
    rng = np.random.default_rng(7)
    for spread in (2, 40):
        points = rng.integers(-spread, spread, (64, 3)).astype(float)
        queries = rng.integers(-spread, spread, (3000, 3)).astype(float)
        squares = ((queries[:, None] - points) ** 2).sum(axis=2)
        place, best = Gnat.build(points).nearest(queries)
        assert (place == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_vector_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    rows = [(i, vectors[i].tolist(), i % 3 or None, 7) for i in range(300)]
    nan, inf = float("nan"), float("inf")
    rows += [(-1, None, 1, 7), (-2, [], 1, 7), (-3, [0.1] * 7 + [None], 1, 7), (-4, [nan] * 8, 1, 7),
             (-5, [inf] * 8, 1, 7), (900, [0.5] * 3, 1, 7), (901, vectors[0].tolist(), 1, 7)]
    df = spark.createDataFrame(rows, "id long, v array<float>, label int, error int").repartition(5)
    coded, books = vector_codes(df, "id", "v", parts=4, entries=16)
    found = {r.id: r for r in with_group_error(coded, "label").collect()}

    ids = [*range(300), 901]
    whole = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 256).astype(int)
    codes, error = [], 0
    for part in range(4):
        x = whole[:, 2 * part:2 * part + 2]
        book = x[:16].copy()
        for step in range(3):
            squares = ((x[:, None] - book) ** 2).sum(axis=2)
            near = squares.argmin(axis=1)
            if step < 2:
                for k in set(near):
                    book[k] = x[near == k].sum(axis=0) // (near == k).sum()
        assert (books[part] == book).all()
        codes.append(near)
        error = error + squares.min(axis=1)
    labels = {i: i % 3 or None for i in range(300)} | {901: 1}
    of_label = collections.Counter()
    for i, e in zip(ids, error):
        of_label[labels[i]] += e
    assert found.keys() == set(ids)
    for i, code, e in zip(ids, np.stack(codes, axis=1), error):
        assert (found[i].codes, found[i].error, found[i].group_error) == (code.tolist(), e, of_label[labels[i]])
    nothing, none = vector_codes(df.where("id < 0"), "id", "v")
    assert nothing.count() == 0 and none == []


@pytest.fixture(scope="module")
def vocabularies():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, a, b):
    """Groups of token ids where both tokenizers' tokens of the whole text end together."""
    if not text or "▁" in text:
        return []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    # Characters of a byte-level token stand for one byte each.
    ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a])
    ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b])
    assert ends_a[-1] == ends_b[-1]
    groups, at_a, at_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
        groups.append((ids_a[at_a:to_a], ids_b[at_b:to_b]))
        at_a, at_b = to_a, to_b
    return groups


def test_alignments_match_whole_texts_at_any_piece_size(corpus, odd_rows, vocabularies):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["Überall", "co-operate", "it's", "42,000", "\n\n", "naïve", "漢字🙂", "x" * 40,
                                  "<|endoftext|>", "</s>", "", "\t", " ", "the"]) for _ in range(n))
             for n in (1, 2, 9, 60, 200)] + ["a ▁ b"]
    docs = corpus(*[(100 + i, t, "a") for i, t in enumerate(texts)]).unionByName(odd_rows)
    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    rows = [(r.doc_id, groups_of(r.text, a, b)) for r in docs.collect()]
    links = {i: collections.Counter((x, y) for u, v in groups for x in u for y in v) for i, groups in rows}
    counts = collections.Counter(pair for _, groups in rows for pair in
                                 {(x, y) for u, v in groups for x in u for y in v})
    highest = collections.defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    expected = collections.Counter(
        (i, sum(len(u) for u, _ in groups), sum(len(v) for _, v in groups), len(groups), links[i].total(),
         sum(n for p, n in links[i].items() if counts[p] == highest[p[0]]),
         sum(n * counts[p] for p, n in links[i].items())) for i, groups in rows)
    for piece_chars in (1 << 20, 150):
        found = alignment_scores(docs.where("doc_id IS NULL OR doc_id != 6") if piece_chars == 150 else docs,
                                 *vocabularies, piece_chars=piece_chars)
        if piece_chars == 150:
            # Without the long text only the columns of single documents stay comparable.
            assert collections.Counter(tuple(r)[:5] for r in found.collect()) == collections.Counter(
                {k[:5]: n for k, n in expected.items() if k[0] != 6})
        else:
            assert collections.Counter(tuple(r)[:7] for r in found.collect()) == expected
    text = aligned_texts(docs.where("doc_id = 103"), *vocabularies, piece_chars=100).first().groups
    assert text == ";".join(f"{','.join(map(str, u))}|{','.join(map(str, v))}" for u, v in dict(rows)[103])
