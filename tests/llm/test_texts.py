"""Text operators on small rows, held against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashframe.llm import byte_pairs, exact_dedup, licenses, sharding, simhash, winnowing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, key string, size int, block int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "déjà", "vu", "été", "the", "of", "42", "x"]
    long = " ".join(rng.choices(words, k=3000))
    some = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    odd = [None, "", " ", "a", "a\tb", "a  b", " a b", "One line\nTwo lines \n", "<|endoftext|> end <|endoftext|>", "\U0001f600 smile", long, long + " x", f" {long}"]
    return some + odd + some[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Nulls, repeated texts and columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", "src1", None, 1, "k", 2, 3) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    yield frame
    frame.unpersist()


def test_exact_groups(docs, texts):
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for digest in (exact_dedup.sha256_hex, lambda text: F.length(text).cast("string")):  # the second one clashes
        found = {r.doc_id: r for r in exact_dedup.exact_groups(docs, digest=digest).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(same):
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (same.index(t), same.count(t), same.index(t) == i)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({same.index(t) for t in same})


def test_exact_groups_of_repeated_rows_and_none(spark, docs):
    twice = docs.where("doc_id = 1").union(docs.where("doc_id = 1"))
    assert sorted(r.kept for r in exact_dedup.exact_groups(twice).collect()) == [False, True]
    assert exact_dedup.drop_copies(twice).count() == 1
    shared = docs.sparkSession.createDataFrame([(1, "a"), (2, "b"), (2, "a"), (2, "c")], "doc_id int, text string")
    assert sorted(r.text for r in exact_dedup.drop_copies(shared).collect()) == ["a", "b", "c"], "one id, several texts"
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def _simhash(text: str) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    bits = [_simhash(t or "") for t in texts]
    label = list(range(len(bits)))
    for _ in bits:
        label = [min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 2) for a in bits]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [(int(found[i].fingerprint, 16), found[i].component_id) for i in range(len(bits))] == list(zip(bits, label, strict=True))
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == sorted(set(label))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_go_and_other_texts_with_their_id_stay(spark):
    rng = random.Random(12)
    one, two, three, four, five = (" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(5))
    rows = [(7, one), (7, two), (8, two.replace(" ", "  ")), (9, three), (None, three), (None, four), (None, five), (None, five), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (7, two), (9, three), (None, four), (None, five), (None, None)], key=str)
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert sorted(groups.values(), key=str) == [7, 7, 7, 9, 9, None, None, None]


@pytest.mark.parametrize("distance", [1, 2])
def test_near_pairs_in_crowded_entries(spark, distance):
    from crashframe.operators.components import connected_components

    rng = random.Random(distance)
    bits = sorted({rng.getrandbits(9) | rng.getrandbits(3) << 61 for _ in range(120)} | {rng.getrandbits(64) for _ in range(40)})
    label = list(range(len(bits)))
    for _ in bits:
        label = [min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= distance) for a in bits]
    prints = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)], "bits bigint, name bigint")
    groups = {r.node: r.component for r in connected_components(simhash.near_pairs(prints, distance)).collect()}
    assert [groups.get(i, i) for i in range(len(bits))] == label


def test_tokens_match_the_tokenizer_and_decode(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model, content = Tokenizer.from_file(path), byte_pairs.read_tokenizer(path)
    tokens = byte_pairs.encode(docs, content, block_bytes=4000)
    found = {r.doc_id: r for r in byte_pairs.decode(tokens, content).collect()}
    for i, t in enumerate(texts):
        assert found[i].ids == model.encode(t or "", add_special_tokens=False).ids
        assert found[i].text == (t or "")
    digest = byte_pairs.digests(tokens.where("doc_id = 0"), content).first()
    assert digest.n_tokens == len(found[0].ids) and digest.decoded_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()
    assert byte_pairs.encode(docs.limit(0), content).count() == 0


def test_shards_are_even_and_gapless(spark, docs, texts):
    rows = sharding.shard_by_size(docs, shards=4).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in rows} == sizes
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'the same text', concat('text ', id)) AS text")
    loads = [r["s"] for r in sharding.shard_by_size(hot, shards=8).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 40
    assert sharding.shard_by_size(docs.limit(0)).count() == 0


def test_licences(spark):
    texts = [
        "Released under the MIT License.", "mit license, MIT  License and apache-license", None, "", "no licence here",
        "first line\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files\nlast",
        "Permission is granted to any person to read this text.", "License MIT", "x general public license",
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, words string")
    found = {r.doc_id: r for r in licenses.scan_licences(docs).collect()}
    assert licenses.scan_licences(docs).count() == 2 * len(texts)
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(found.items())] == [
        (5, 1, 3, 3, "mit", "mit"), (7, 3, 0, 5, "apache,mit", "apache,mit"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (3, 0, None, None, "", ""), (23, 0, None, None, "", "mit"), (10, 0, None, None, "", ""), (2, 0, None, None, "", ""), (4, 1, 1, 1, "gpl", "gpl"),
    ]


def test_wrapped_notices_and_creative_commons_names(spark):
    notices = [(label, text) for label, text in licenses.TEMPLATES if len(text) > 70]
    wrapped = [(label, "Some words first.\n\n# " + "\n# ".join(textwrap.wrap(text, 30)) + "\n\nand more") for label, text in notices]
    names = [
        ("cc-by-nc", "Licensed under CC BY-NC 4.0."), ("cc-by", "Licensed under CC BY 4.0"), ("cc-by-sa", "text: CC-BY-SA-3.0"), ("", "Please cc by mail"),
        ("cc-by-nc-nd", "under a Creative Commons\nAttribution-NonCommercial-NoDerivatives 4.0 International License"),
        ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
        ("cc-by-nc-sa", "see https://creativecommons.org/licenses/by-nc-sa/4.0/"),
    ]
    expected = wrapped + names
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(expected)], "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(expected))] == [label for label, _ in expected] and len(wrapped) == 4


def test_licence_blocks_match_brute_force(spark):
    rng = random.Random(8)
    words = licenses._words(" ".join(t for _, t in licenses.TEMPLATES))
    blocks = []
    for _, template in licenses.TEMPLATES * 12:
        own = [w for w in licenses._words(template) if rng.random() > 0.08] + rng.sample(words, 3)
        blocks.append(" ".join(rng.sample(own, len(own))))
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "doc_id bigint, text string")
    expected = {
        (i, label) for i, b in enumerate(blocks) for label, t in licenses.TEMPLATES
        if len({*b.split()} & {*licenses._words(t)}) / len(licenses._words(t)) >= licenses.CONTAINMENT
    }
    assert {(r.doc_id, r.label) for r in licenses.licence_blocks(docs).collect()} == expected and expected


def test_winnowing_with_the_next_document(docs, texts):
    found = {r.doc_id: r for r in winnowing.compare_with_edited(docs).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""
        half = len(t) // 2
        assert found[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest()
        assert found[i].fingerprint == found[next(j for j, u in enumerate(texts) if (u or "") == t)].fingerprint
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1


def test_winnowing_selects_the_rightmost_minimum_of_each_window(spark):
    docs = spark.createDataFrame([("a b a b a b a b c d e",), ("a b",), (" ",)], "text string")
    rows = winnowing.with_fingerprint(docs.coalesce(1), "text", "selected").select(
        "text", "selected", winnowing.positions(F.col("selected")).alias("positions")).collect()
    runs = spark.createDataFrame([(i, *"ababababcde"[i:i + 3]) for i in range(9)], "i int, a string, b string, c string")
    h = {r.i: r.h >> winnowing.POSITION_BITS for r in runs.select("i", F.xxhash64(*(F.xxhash64(x) for x in "abc")).alias("h")).collect()}
    chosen = [min(range(k, k + 4), key=lambda i: (h[i], -i)) for k in range(6)]
    assert rows[0].positions == list(dict.fromkeys(chosen))
    assert len(rows[1].selected) == 1 and rows[2].selected == []


def test_fingerprints_of_texts_without_spaces(spark):
    """One changed, added or missing character leaves most of a fingerprint as it was."""
    rng = random.Random(2)
    pairs = []
    for letters in ("abcdefghijklmnopqrstuvwxyz", "日本語中文字漢書道", "ABCDEFabcdef0123456789+/", "if(x){y=z;}"):
        text = "".join(rng.choices(letters, k=2000))
        pairs += [(text, text[:900] + change + text[900 + skip:]) for change, skip in (("#", 1), ("#", 0), ("", 1))]
        pairs.append((text, "".join(rng.choices(letters, k=2000)) if len(letters) > 20 else "quite another text"))
    rows = spark.createDataFrame(pairs, "one string, two string")
    for name in ("one", "two"):
        rows = winnowing.with_fingerprint(rows, name, f"{name}_print")
    near = [r.near for r in rows.select(winnowing.likeness(F.col("one_print"), F.col("two_print")).alias("near")).collect()]
    assert all(n > 0.9 for i, n in enumerate(near) if i % 4 < 3) and all(n < 0.2 for n in near[3::4]), near
