"""Token files, prefix trees and ranked search on small rows, held against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashframe.llm import prefix_tree, ranked_search, token_files
from crashframe.session import scratch_path

ODD = [None, "", " ", "Hello, World. it's we'RE 'S. x", "a b\x1cc\x85d <|endoftext|>.<|ENDOFTEXT|>A a<|endoftext|>b.", "ΣΑΣ. ΟΔΟΣ İstanbul. ª. ́a é",
       "123. 12a. a12, ))., ).", "x" * 5000, "ab " * 3000, "Wort. " * 2 + "straße, Été!"]


@pytest.mark.parametrize("numbers", [
    [5], [5] * 7, [-(2**63), 2**63 - 1, 0], list(range(4096)), [*range(100), 10**15] * 3, [2**40 + i % 9 for i in range(1000)]])
def test_blocks_come_back(numbers):
    numbers = np.array(numbers, np.int64)
    assert (token_files.unpack(b"xy" + token_files.pack(numbers), 2) == numbers).all()


def test_outliers_dont_widen_a_block():
    few = np.arange(4096) % 16
    with_outliers = few.copy()
    with_outliers[::500] = 10**12
    assert len(token_files.pack(with_outliers)) < len(token_files.pack(few)) + 200


def test_token_files_hold_every_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None if i % 5 == 0 else i // 2, ODD[i % len(ODD)], "clash") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string").repartition(3)
    target = scratch_path(spark, "token-test")
    token_files.write_tokens(docs, token_files.read_word_tokenizer(path), target, end_id=1, file_bytes=20_000)
    found = token_files.read_tokens(spark, target).orderBy("start").collect()
    model = Tokenizer.from_file(path)
    expected = [(i, np.array([*model.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t, _ in rows]
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter(expected)
    assert [r.doc_id for r in found] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()
    assert len([f for f in os.listdir(target) if f.startswith("part")]) > 3, "several files"


def test_only_words_with_more_than_small_letters_are_parted(monkeypatch):
    parted = []
    part = token_files.word_parts
    monkeypatch.setattr(token_files, "word_parts", lambda word: parted.append(word) or part(word))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "one two Three four. été one"
    batch = pa.record_batch([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    [(_, counts, tokens)] = token_files._tokens(iter([batch]), token_files.read_word_tokenizer(path), 1)
    assert tokens.tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
    assert counts.tolist() == [len(tokens)]
    assert sorted(parted) == ["Three", "four."]


def test_token_files_of_an_empty_table(spark):
    tokenizer = token_files.read_word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    target = scratch_path(spark, "token-test")
    token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer, target, end_id=1)
    assert token_files.read_tokens(spark, target).count() == 0


def test_any_stretch_of_a_file_can_be_read():
    numbers = np.random.default_rng(1).integers(0, 10**6, 20_000)
    blocks = [token_files.pack(numbers[i:i + token_files.BLOCK]) for i in range(0, len(numbers), token_files.BLOCK)]
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    for a, b in [(0, 1), (4095, 4097), (5000, 20_000), (7, 7)]:
        assert (token_files.numbers_at(b"".join(blocks), starts, a, b) == numbers[a:b]).all()


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items())


def _rows_of(tree) -> list[tuple]:
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in tree.collect())


def test_prefix_tree(spark, monkeypatch):
    """Made-up turns: equal conversations, some that begin others, one that is very long, one without turns."""
    monkeypatch.setattr(prefix_tree, "PIECE", 3)
    rng = random.Random(3)
    turns = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("", "x"), ("user", "hi")]
    made = {c: [rng.choice(turns[:3]) for _ in range(rng.randrange(1, 5))] for c in range(60)}
    made |= {c: turns for c in range(100, 140)} | {200: turns * 100, 201: turns * 100 + turns[:1], 300: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, 7) for c, own in made.items() for i, (r, t) in enumerate(own)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no id", 7)], "conv_id bigint, turn bigint, role string, text string, slice int").repartition(5)
    ids = spark.createDataFrame([(300,), (None,), (1,)], "conv_id bigint")
    assert _rows_of(prefix_tree.prefix_tree(frame, ids)) == _tree(made)


def test_prefix_tree_without_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
    only = prefix_tree.prefix_tree(none, spark.createDataFrame([(4,), (10,)], "conv_id bigint"))
    assert _rows_of(only) == _tree({4: [], 10: []})


def _best(docs: list[tuple], items: set[tuple], most: int) -> list[tuple]:
    def counted(text: str | None) -> Counter[str]:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counts = [(i, counted(t)) for i, t in docs]
    total, words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 75 + 25 * sum(c.values()) * total // words
            score = sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t, n in counted(text).items())
            if score > 0:
                scores.append((-score, i is not None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=lambda r: r[:2])


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 6)
    monkeypatch.setattr(ranked_search, "CELLS", 300)
    rng = random.Random(8)
    words = ["the", "The", "été", "Été", "a1", "x", "rain", "snow", "sun", "<b>", "日本"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(150)] + [(3, "the the"), (None, "rain"), (None, None), (500, ""), (501, "rain, rain\nsnow " * 500)]
    items = {(i, " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for i in range(14)} | {(20, None), (21, "unseen"), (22, "...")}
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, score int, part int").repartition(4)
    queries = spark.createDataFrame([*items, *items], "item_id bigint, text string")
    found = sorted((tuple(r) for r in ranked_search.search(frame, queries, most=5).collect()), key=lambda r: r[:2])
    assert found == _best(docs, items, 5)
    assert ranked_search.search(frame.limit(0), queries).count() == ranked_search.search(frame, queries.limit(0)).count() == 0


def test_shared_parts_stand_once():
    queries = [Counter({1: 1, 2: 1, 3: 1, 4: 2}), Counter({1: 1, 2: 1, 3: 1}), Counter({1: 1, 2: 1, 4: 1}), Counter({4: 2, 3: 1, 9: 1})]
    graph = ranked_search.share_terms(queries)
    single = np.arange(40).reshape(10, 4)
    assert (ranked_search.query_scores(graph, single) == [sum(n * single[t] for t, n in q.items()) for q in queries]).all()
    assert [(1, 1), (2, 1)] in graph.sets and graph.rounds
