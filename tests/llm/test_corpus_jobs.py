"""The corpus jobs over small tables, next to plain versions of what they return.

All texts, addresses, numbers and credentials are made up for the tests.
"""

import hashlib
import re
import tempfile
import time

import pytest
from martforge.llm import jobs
from martforge.llm.mixing import mix_report
from martforge.llm.pages import extract_main_text
from martforge.llm.privacy import find_personal_data, sanitize_documents

FILLER = "the river runs past stone houses and under a bridge where people often meet in summer"
TEXTS = [
    None, "", "plain words only, nothing else here", "é password = hunter2hunter2 and Secret: \"abc\" token=x_y-z.12345 tail",
    "key AKIA" + "ABCD1234" * 3 + " and AKIASHORT", "sum " + "0123456789abcdef" * 2 + " end deadbeef", "😀 api_key:'" + "Zz9" * 9 + "' apikey=12345",
    "mail a.b@c.example, x@y z@@w.org a@b.c.d", "ip 10.0.0.256 10.0.0.255 1.2.3.4.5 01.02.03.04", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +1 (555) 123-4567 or +12 or +4 4 4 4 4 4 4 4 4 4 4 4 4 4 4 4 4", "line\n" * 40, FILLER + ". " + FILLER,
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with null and repeated texts, and a row that occurs twice."""
    rows = [(i, t, None, ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(TEXTS + TEXTS[3:9])]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([*rows, rows[3]], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode()).hexdigest()


def found(text, patterns) -> list:
    return [
        (m.start(), rank, kind, m.end()) for rank, (kind, pattern, valid) in enumerate(patterns) for m in re.finditer(pattern, text or "", re.ASCII) if valid(m)
    ]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


digits = lambda m: re.sub("[^0-9]", "", m[0])
SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
]
PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


@pytest.mark.parametrize("job, patterns", [(jobs.secrets_in_documents, SECRETS), (jobs.personal_data_in_documents, PERSONAL)])
def test_spans_equal_those_of_plain_patterns(spark, folder, job, patterns):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    names = [kind for kind, *_ in patterns]
    want = []
    for doc_id, text in texts:
        spans = found(text, patterns)
        want.append((doc_id, *(sum(s[2] == n for s in spans) for n in names), digest(spans)))
    got = [(r.doc_id, *(r[f"n_{n}"] for n in names), r.base_sha256) for r in job(spark, folder).collect()]
    assert sorted(got) == sorted(want) and sum(sum(w[1:-1]) for w in want) > 8


@pytest.mark.parametrize("job", [
    jobs.packed_sequences, jobs.secrets_in_documents, jobs.language_model_scores, jobs.document_quality, jobs.personal_data_in_documents, jobs.toxicity_scores,
    jobs.page_texts, jobs.near_copy_groups, jobs.source_mix, jobs.middle_filling_texts, jobs.token_file_contents, jobs.whitened_embeddings,
], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def plain_targets(sizes: list[int]) -> list[float]:
    """Shares all words by weight 1, 2, 3, ...; a source beyond three times its size gets that, the others share the rest."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(3 * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        targets = [3.0 * n for n in sizes]
        for i in free:
            targets[i] = left * weights[i] / sum(weights[k] for k in free)
        over = {i for i in free if targets[i] > 3 * sizes[i]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[2000, 4000, 6000], [2000, 4000], [3000] * 6, [500, 0, 9000], [10, 20, 9000, 10], [700]])
def test_source_targets_equal_a_plain_loop(spark, sizes):
    rows = [(k * 100 + i, " ".join(["w"] * (n // 10)), f"s{k}") for k, n in enumerate(sizes) for i in range(10)]
    report = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    per = report.groupby(report.doc_id // 100).agg({"target": "first", "taken": "sum"})
    want = plain_targets(sizes)
    assert per.target.tolist() == pytest.approx(want)
    assert all(abs(taken - target) <= 300 for taken, target in zip(per.taken, want))


def test_names_disclose_and_capitalised_words_do_not(spark):
    passage = "MEET THE PEOPLE UNDER A BRIDGE IN SUMMER, WRITE TO club@meet.example AND BRING STONE "
    rows = [(i, f"{FILLER} {i}. {'Zorblatt' if i % 2 else 'ZORBLATT'} is at z{7}@q.example {'far ' * i}") for i in range(6)]
    # Its words are ordinary ones: other texts have them in small letters.
    rows += [(10 + i, passage * 4 + "X " * i) for i in range(4)] + [(20 + i, f"{FILLER} again {i}: bring and write, the club may meet") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.doc_id: r.n_term for r in find_personal_data(docs).collect()}
    assert [terms[i] for i in range(6)] == [1] * 6 and not any(n for i, n in terms.items() if i >= 20)
    clean = {r.doc_id: r.text for r in sanitize_documents(docs).collect()}
    assert "orblatt" not in clean[1] and "BRIDGE IN SUMMER" in clean[10] and "BRING STONE" in clean[10]


MAIN = "First paragraph of the article, which is long enough to read."
PAGES = {
    "no body tag": f"<html><head><title>Site name</title><meta charset=utf-8><article><p>{MAIN}</p></article>",
    "title without a head": f"<!doctype html><title>Site name</title><div class=post-content><p>{MAIN}</p></div>",
    "comment list": f"<body><article><p>{MAIN}</p></article><ul class='commentlist'><li>Great text, thanks for it all, I liked it.</li></ul></body>",
}


def test_left_out_tags_and_comment_lists(spark):
    pages = spark.createDataFrame([(name, None, html) for name, html in PAGES.items()], "page_id string, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == dict.fromkeys(PAGES, MAIN)


def test_reading_time_grows_with_the_page():
    from martforge.llm.pages import read_page

    def seconds(depth: int) -> float:
        start = time.perf_counter()
        read_page("<div><i>" * depth + "text" + "</p></div>" * depth)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.005)
