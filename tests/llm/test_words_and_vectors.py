"""Clustering, byte-level tokens and spelling variants against brute force and the library."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from harvestry.llm import byte_pairs, queries
from harvestry.llm.centroids import centroid_clusters
from harvestry.llm.spelling import spelling_variants, word_counts
from harvestry.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def clusters_one_by_one(vectors, clusters, rounds):
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]
    for r in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}
        if r < rounds:
            members = [[whole[i] for i, (_, k) in found.items() if k == own] for own in range(len(centroids))]
            centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    return {i: (k, d, inertia[k], sum(inertia.values()), digests[k]) for i, (d, k) in found.items()}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rng.normal(size=(80, 4)) + rng.integers(0, 3, (80, 1)) * 4)}
    vectors[5] = vectors[6] = vectors[7]
    odd = {100: None, 101: [], 102: [1.0] * 3, 103: [1.0, None, 1.0, 1.0], 104: [float("inf")] * 4, 105: [1e300] * 4}
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, cluster int, distance int")
    got = {r[0]: tuple(r)[1:] for r in centroid_clusters(table, 5, 3, 4).collect()}
    assert got == clusters_one_by_one(vectors, 5, 3)
    few = table.filter("vec_id < 3 OR vec_id > 99")
    assert {r.cluster for r in centroid_clusters(few, 5, 2, 4).collect()} == {0, 1, 2}
    assert centroid_clusters(table.filter("vec_id > 99"), 5, 2, 4).collect() == []


def made_up_texts(rng):
    """Shared passages, words of any letters, long runs without a space, special tokens."""
    parts = ["the ", "don't", "  ", "\n\n", "été", "日本語", "🙂", "x" * 40, "1234", "--", "\t", " a", "<|endoftext|>", " ", "　", " "]
    shared = ["".join(rng.choice(parts) for _ in range(200)) for _ in range(4)]
    texts = [None, "", " ", "a" * 5000, "é" * 3000, "<|endoftext|>" * 100, "<|endof", "ab " * 3000]
    for _ in range(60):
        own = "".join(rng.choice(parts) for _ in range(rng.randrange(300)))
        texts.append(own + rng.choice(shared)[rng.randrange(9) :] + rng.choice(parts) + rng.choice(shared))
    return texts


def test_tokens_equal_the_library_and_decode(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    texts = made_up_texts(random.Random(2))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    table = spark.createDataFrame([(i % 7, i, t, "x") for i, t in enumerate(texts)], "doc_id long, row long, text string, tokens string")
    encoded = byte_pairs.encode_documents(table, file, ("doc_id", "row")).cache()
    got = {r.row: r for r in encoded.collect()}
    for i, ids in enumerate(want):
        assert (np.frombuffer(got[i].tokens, "<u4").tolist(), got[i].n_tokens) == (ids, len(ids))
    assert {r.row: r.text for r in byte_pairs.decode_documents(encoded, file, ("row",)).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.encode_documents(table.filter("row < 0"), file).count() == 0

    # Cuts at nearly every place must not change the tokens either.
    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", 4)
    monkeypatch.setattr(byte_pairs, "LEAST_BYTES", 2)
    data = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    found = byte_pairs.Encoder(byte_pairs.Vocabulary(file)).texts(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    assert [f.tolist() for f in found] == want


def variants_one_by_one(count):
    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        short, long = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
        return short[i + (len(a) == len(b)) :] == long[i + 1 :]

    beside = {w: [o for o in count if near(w, o)] for w in count}
    best = {w: min(o, key=lambda x: (-count[x], x), default=None) for w, o in beside.items()}
    form = {w: b if b and count[b] >= 5 * count[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(beside[w]), count[form[w]] if form[w] else None) for w, n in count.items()}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(700)]
    count = {w: int(5 * 6 ** rng.randrange(5)) for w in words}
    got = {r[0]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(count.items(), "word string, n long")).collect()}
    assert got == variants_one_by_one(count)
    # Chains of forms occur: a form has a form itself.
    assert any(form and root != form for form, root, *_ in got.values())
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Straßen-straßen STRAßEN1straßen", "ÉCOLES écoles", "short", "naïvely" * 2, "straßen日straßen ", "Ā" + "straßen"]
    table = spark.createDataFrame([(1, t, 5) for t in texts], "doc_id long, text string, n int")
    assert {tuple(r) for r in word_counts(table, 6, 2).collect()} == {("straßen", 7)}
    assert {r.word for r in word_counts(table, 5, 1).collect()} == {"straßen", "École".replace("cole", "coles"), "écoles", "short", "naïvelynaïvely"}


def test_queries_over_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    tokens = queries.document_tokens(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and tokens.count() == documents
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    kept = {i: v for i, v in vectors.items() if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()}
    assert {r[0]: tuple(r)[1:] for r in queries.clustered_vectors(spark, folder).collect()} == clusters_one_by_one(kept, 16, 3)
