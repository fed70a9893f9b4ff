"""Token files, phrase collocations and the manifest against plain Python, on small made-up rows."""

import hashlib
import io
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayspark.llm import collocations, manifest, token_files
from stayspark.llm.storage import Workspace

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
ODD_TEXTS = [None, "", " ", "a", "  a  b \n\n c\t", "ENDE. Ende! ende", "don't  stop", "漢字 かな　空白", "<|endoftext|> x", "x\x1c y\x85z\xa0 w", "é é", "word " * 3000]


def _documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with extra columns named like those the operators add."""
    return spark.createDataFrame([(*row, 7, "x", 1, "y") for row in rows],
                                 "doc_id long, text string, lang string, source string, n_tokens int, ids string, position int, path string")


# --- token files

@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_files_give_back_the_ids_of_whole_texts(spark, tokenizer_file):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "é", "1", "'s", "'", " ", "  ", "\n", "\t", " ", "!", "漢", "\x1d"]) for _ in range(rng.randrange(40)))
                         for _ in range(300)]
    rows = [(i * 3, t, None, None) for i, t in enumerate(texts)] + [(None, "no id", None, None), (6, "again", None, None), (6, "again", None, None)]
    work = Workspace(spark, "token_files")
    path = os.path.join(work.path, "files")
    token_files.write_token_files(_documents(spark, rows).repartition(4), path, tokenizer_file, work, shard_bytes=400)
    got = token_files.read_token_files(spark, path).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, encoded(t)) for i, t, *_ in rows)
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
    at = 0
    for r in got:
        assert (r.start, 4 * r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens


def test_a_shard_gives_single_documents(spark, tokenizer_file):
    work = Workspace(spark, "token_files")
    path = os.path.join(work.path, "files")
    token_files.write_token_files(_documents(spark, [(5, "five", None, None), (None, "none", None, None), (9, "nine nine", None, None)]),
                                  path, tokenizer_file, work)
    dictionary = token_files.read_dictionary(spark, path)
    contents = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{path}/shards").where("length > 0").collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found = {}
    for content in contents:
        shard = token_files.Shard(io.BytesIO(content), dictionary)
        found |= {i: tokenizer.decode(shard.ids(k)[:-1].tolist()) for i in (5, 9, 0, 7) for k in shard.find(i)}
    assert found == {5: "five", 9: "nine nine"}
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.Shard(io.BytesIO(contents[0]), b"other")


def test_token_files_of_an_empty_table(spark, tokenizer_file):
    work = Workspace(spark, "token_files")
    path = os.path.join(work.path, "files")
    token_files.write_token_files(_documents(spark, []), path, tokenizer_file, work)
    assert token_files.read_token_files(spark, path).collect() == []


# --- phrase collocations

def _collocations(rows, least, cover, top):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, n_of in counts.items():
        candidates = {p: a for p, a in n_of.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if q in candidates and 100 * a >= cover * candidates[q]}
        ranked = []
        for p, a in candidates.items():
            score, k = min((1_000_000 * a * a // (n_of[p[:k]] * n_of[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), n_of[p[:k]], n_of[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words_of[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("burst", "held", "chunk", "bits"), [(50_000, 1_500_000, 500_000, 21), (5, 60, 7, 21), (40, 10_000, 30, 9)])
def test_collocations_match_plain_counting(spark, monkeypatch, burst, held, chunk, bits):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "İx", "a b", "\x00"]
    rows = [(i, t, "en", None) for i, t in enumerate(ODD_TEXTS)]
    for i in range(400):
        text = "".join(rng.choice(vocabulary[:rng.choice([4, 44])]) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((i % 50, text, rng.choice([None, "und", "en", "de"]), None))
    for name, value in (("BURST", burst), ("HELD", held), ("CHUNK", chunk), ("WORD_BITS", bits)):
        monkeypatch.setattr(collocations, name, value)
    # Tasks read the settings from the module on their side, so the tries are also run here.
    batches = _documents(spark, rows).select("lang", "text").na.fill("und", ["lang"]).toArrow().to_batches()
    frequent, _ = collocations.count_phrases(_documents(spark, rows), Workspace(spark, "collocations"), 1)
    for length in (1, 2, 3):
        direct = Counter()
        for run in collocations._runs(iter(batches), length):
            phrases = run["phrase"].to_pylist()
            assert phrases == sorted(phrases, key=str.encode)
            for lang, phrase, n in zip(run["lang"].to_pylist(), phrases, run["n"].to_pylist(), strict=True):
                direct[lang, phrase] += n
        assert {(r.lang, r.phrase): r.n for r in frequent.where(f"n_words = {length}").collect()} == direct
    got = collocations.mine_collocations(_documents(spark, rows), Workspace(spark, "collocations"), least=4, cover_percent=60, top=50)
    assert sorted(map(tuple, got.collect())) == _collocations(rows, 4, 60, 50)


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", 1, "a", 9_000_000_019), ("en", 1, "b", 9_000_000_011), ("en", 2, "a b", 8_999_999_999)]
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, work, least: (
        spark.createDataFrame(counts, "lang string, n_words int, phrase string, n long"), spark.createDataFrame([("en", 5)], "lang string, n long")))
    (row,) = collocations.mine_collocations(None, Workspace(spark, "collocations")).collect()
    assert row.score == 1_000_000 * 8_999_999_999 ** 2 // (9_000_000_019 * 9_000_000_011)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(_documents(spark, []), Workspace(spark, "collocations")).collect() == []


# --- manifest

def _hash(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _tree(nodes):
    """(top, per leaf the siblings on its way up), level by level."""
    siblings, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    siblings[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, under = [_hash(nodes[j] for j in run) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return nodes[0], siblings


def _records(spark, sizes):
    from pyspark.sql import functions as F
    rows = [(i, f"text {i}", None, source) for source, size in sizes.items() for i in range(size)]
    return _documents(spark, rows).repartition(5).select(
        manifest.source_key(F.col("source")).alias("tree"), "doc_id", manifest.record_digest(F.col("doc_id"), F.col("text"), F.col("lang")).alias("digest"), "ids")


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 1, "z": 300, "é": 16, "Z": 257}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_trees_built_in_python(spark, sizes):
    from pyspark.sql import functions as F
    work = Workspace(spark, "manifest")
    built = manifest.build_manifest(_records(spark, sizes), work)
    proven = manifest.prove(built, work).withColumn("siblings", F.array_join("path", "")).withColumn("root", manifest.fold(F.col("digest"), F.col("path"))).collect()
    written = lambda value: f"{len(str(value).encode())}:{value}"
    trees = {source: _tree([_hash([written(i), written(f"text {i}"), "-"]) for i in range(size)]) for source, size in sizes.items()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, above = _tree([trees[s][0] for s in order])
    assert built.root == root
    want = {(trees[s][0], _hash([written(i), written(f"text {i}"), "-"])): trees[s][1][i] + up for s, up in zip(order, above, strict=True) for i in range(sizes[s])}
    if len(sizes) < 10:
        assert {(r.top, r.digest): r.siblings for r in proven} == want
    assert len(proven) == sum(sizes.values()) and {r.root for r in proven} == {root}


def test_a_few_leaves_fetch_only_what_they_lack(spark):
    from pyspark.sql import functions as F
    work = Workspace(spark, "manifest")
    built = manifest.build_manifest(_records(spark, {"a": 5000, "b": 3}), work)
    some = built.leaves.where("tree = '=a' and position in (0, 1, 4999)")
    proven = manifest.prove(built, work, some).select("doc_id", manifest.fold(F.col("digest"), F.col("path")).alias("root"),
                                                      manifest.fold(F.lit("0" * 64), F.col("path")).alias("wrong")).collect()
    assert sorted(r.doc_id for r in proven) == [0, 1, 4999]
    assert {r.root for r in proven} == {built.root} and built.root not in {r.wrong for r in proven}


def test_manifest_of_odd_and_missing_rows(spark):
    from pyspark.sql import functions as F
    work = Workspace(spark, "manifest")
    empty = manifest.build_manifest(_records(spark, {}), work)
    assert empty.root is None and manifest.prove(empty, work).collect() == []
    rows = spark.createDataFrame([("=a", i, d, "x") for i in (None, 1) for d in ("0a", "0b", "0b")], "tree string, doc_id long, digest string, top_of string")
    built = manifest.build_manifest(rows, work)
    proven = manifest.prove(built, work).withColumn("root", manifest.fold(F.col("digest"), F.col("path"))).collect()
    assert len(proven) == 6 and {r.root for r in proven} == {_hash(["0a", "0b", "0b"] * 2)} == {built.root}
