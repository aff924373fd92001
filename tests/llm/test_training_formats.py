"""Texts cut for middle filling, token files and whitened embeddings, next to plain versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm.eigen import eigenvectors
from martforge.llm.frames import Framed, unpack
from martforge.llm.middle import digest_outputs, fill_in_middle
from martforge.llm.token_files import TokenFile, read_documents, write_token_files
from martforge.llm.whitening import whiten

LONG = "".join(f"línea {i} 😀 of a long text\n" for i in range(9000)) + "no end"
TEXTS = [None, "", "\n", "one", "one\n", "a\nb\n\nc", "has <P> in it\nand more", "é\n" * 50, LONG, "x" * 150_000 + "\né", "same\ntext\n", "same\ntext\n"]
COLUMNS = "doc_id long, text string, id string, frames int, n long, form string, path string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and columns whose names the operators use too."""
    rows = [(i * 7 - 3, t, None, None, 1, "f", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows[::-1], rows[5]], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def cut(doc_id: int, text: str | None) -> tuple:
    """The training text in plain Python."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, sha(text), sha(text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text)


def test_middle_filling_equals_the_plain_version(docs):
    columns = ["n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    found = [(r.doc_id, *(r[c] for c in columns)) for r in digest_outputs(fill_in_middle(docs)).collect()]
    rows = [(r.doc_id, *cut(r.doc_id, r.text)) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}


def test_a_cut_unpacks_only_its_own_frame(monkeypatch):
    text, opened = Framed.pack(LONG.encode(), 5000), []
    monkeypatch.setattr("martforge.llm.frames.unpack", lambda frame: opened.append(frame) or unpack(frame))
    at = text.after_line(4000)
    assert opened == [text.frames[at[0]]] and len(text.frames) > 40
    head = b"".join(map(unpack, text.between((0, b"", b"", 0), at)))
    assert head.decode() == "".join(LONG.splitlines(True)[:4000]) and len(head.decode()) == at[3]


@pytest.mark.parametrize("file_sequences", [1, 10_000])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tokenizer, file_sequences):
    plain = Tokenizer.from_file(tokenizer)
    rows, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        rows.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    files = write_token_files(docs, tokenizer, length=64, file_sequences=file_sequences).cache()
    assert sorted(map(tuple, read_documents(files).collect())) == sorted(rows)
    assert sum(r.tokens for r in files.collect()) == start

    file = TokenFile(max(files.collect(), key=lambda r: r.sequences).path)
    ids, mask = (np.concatenate(x) for x in zip(*file.batches()))
    assert ids.shape[1] == 64 and mask[:-1].all()
    for at in (0, len(ids) // 2, len(ids) - 1):
        one, held = file.sequence(at)
        assert (one == ids[at]).all() and (held == mask[at]).all() and not one.flags.owndata


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    assert fill_in_middle(none).count() == 0
    assert read_documents(write_token_files(none, tokenizer)).count() == 0
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(1, 0.1, 12) @ rng.normal(size=(12, 12))).astype(np.float32).tolist()
    odd = [(900, None, 1), (901, [None] + vectors[0][1:], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [], 1)]
    rows = [(i, v, i) for i, v in enumerate(vectors)] + odd + [(5, vectors[5], 5)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")).toPandas()

    x = np.floor(1024 * np.array([*vectors, vectors[5]], float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 8 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    for k in range(8):
        part = found[found.component == k + 1].sort_values("vec_id")
        want = (centred @ axes[:, k] / np.sqrt(values[k]))[np.argsort([*range(400), 5], kind="stable")]
        got = part.whitened.to_numpy()
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-9
        assert abs(part.explained - values[k] / values.sum()).max() < 1e-9
        exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in part.vec_id]
        assert part.deviation.tolist() == exact


def test_equal_vectors_have_no_spread(spark):
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")).collect()
    assert len(found) == 4 and all(r.whitened == r.deviation == r.identity_error == 0 for r in found)


@pytest.mark.parametrize("gap", [1e-2, 1e-7, 1e-9])
def test_close_eigenvalues_keep_their_own_vectors(gap):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to more digits than 64-bit numbers have
        q = q @ (1.5 * np.eye(40) - 0.5 * q.T @ q)
    values = np.linspace(2, 1, 40).astype(np.longdouble)
    values[1] = values[0] - gap
    _, found = eigenvectors((q * values) @ q.T)
    for k in range(3):
        assert min(abs(found[:, k] - q[:, k]).max(), abs(found[:, k] + q[:, k]).max()) < 1e-8
