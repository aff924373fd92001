"""Line-first cleaning: judge every line, drop the failures, then judge what is left of the text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import Words, shingles, words_of

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5
#: Separators between menu entries or table cells.
SEPARATORS = ("|", "»", "›", "•", "·", " > ", " / ")
#: Phrases of page furniture, in lower case. Running text has them too, so one alone says little.
FURNITURE = (
    "all rights reserved", "cookie", "cookies", "privacy policy", "terms of use", "terms of service", "javascript",
    "click here", "read more", "sign up", "log in", "subscribe", "newsletter", "newsletters", "share this",
    "skip to content", "lorem ipsum", "back to top",
)
#: What shows, next to such a phrase, that a line speaks of the page and to its visitor.
PAGE_SIGNS = (
    "copyright", "website", "this site", "our site", "this page", "your browser", "your experience", "your account",
    "your inbox", "your email", "accept all",
)
_SENTENCE = re.compile(r"[.!?,;:…。！？،؟]")
_FURNITURE, _PAGE_SIGNS = (re.compile(rf"(?<!\w)(?:{'|'.join(x)})(?!\w)") for x in (FURNITURE, PAGE_SIGNS))
_MARKED = re.compile(r"[#*$%&|<>!?_=~^]{2,}")


def _is_furniture(line: str, n_words: int) -> bool:
    """Phrases of page furniture make up most of the line, or a second sign stands beside one.

    Half the line is enough for three words or more, which hardly meet by chance.
    """
    low = line.lower()
    phrases = _FURNITURE.findall(low)
    if not phrases:
        return False
    held = sum(len(x.split()) for x in phrases)
    second = len({x.rstrip("s") for x in phrases}) > 1 or "©" in low or _PAGE_SIGNS.search(low) or any(x in low for x in SEPARATORS)
    return bool(second) or 2 * held > n_words or held >= 3 and 2 * held == n_words


def line_fault(line: str, n_words: int) -> str | None:
    """Why a line is no running text: ``punctuation``, ``navigation``, ``boilerplate``, or None."""
    if len(_MARKED.findall(line)) * 3 > n_words:
        return "punctuation"
    if n_words >= 20 and not _SENTENCE.search(line):
        return "punctuation"
    if sum(map(line.count, SEPARATORS)) * 4 > n_words > 2:
        return "navigation"
    if n_words <= 25 and _is_furniture(line, n_words):
        return "boilerplate"
    return None


def _clean(text: str) -> tuple[str, int, int]:
    """The lines that pass, the words they hold, and the number of lines seen before in the text.

    A repeat of a line of three words or more is boilerplate and goes too.
    """
    seen, passed, words, repeats = set(), [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        repeated = n > 0 and line in seen
        repeats += repeated
        seen.add(line)
        if not n or not (repeated and n > 2 or line_fault(line, n)):
            passed.append(line)
            words += n
    return "\n".join(passed), words, repeats


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window of five words found more than once."""
    key, at = shingles(words, WINDOW)
    text = words.text[at]
    order = np.lexsort((key, text))
    same = (np.diff(key[order]) == 0) & (np.diff(text[order]) == 0)
    twice = np.zeros(len(key), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    cover = np.zeros(len(words.key) + WINDOW + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + WINDOW] -= 1
    held = np.concatenate([[0], np.cumsum(np.cumsum(cover)[: len(words.key)] > 0)])
    return np.diff(held[words.first])


def _judge(most_lost: float, with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                texts = [x or "" for x in batch.column("text")[words.rows].to_pylist()]
                n_words, repeated = words.counts, _repeated_words(words)
                cleaned = [_clean(x) for x in texts]
                left = np.array([x[1] for x in cleaned], np.int64)
                failed = (n_words < 10) | (100 * repeated > 20 * n_words)
                made = {
                    "n_words": n_words,
                    "word_chars": [len(x) - sum(map(x.count, BLANKS)) for x in texts],
                    "n_symbols": [sum(map(x.count, SYMBOLS)) for x in texts],
                    "n_dup_lines": [x[2] for x in cleaned],
                    "n_repeat_words": repeated,
                    "base_failed": failed,
                    "kept": ~failed & (n_words - left <= most_lost * n_words),
                    "n_words_left": left,
                }
                if with_text:
                    made["clean_text"] = [x[0] for x in cleaned]
                own = {n: batch.column(n)[words.rows] for n in batch.schema.names if n != "text"}
                yield pa.RecordBatch.from_pydict(own | made)

    return run


_COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_words_left long"
)


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.5, with_text: bool = True
) -> DataFrame:
    """One row per document: counts, ``kept``, and with ``with_text`` the text's passing lines.

    Lines with faulty punctuation, menus, page furniture and repeated lines are dropped. A document
    is rejected when that takes more than ``most_lost`` of its words, when it has fewer than ten
    words, or when over a fifth of them lie in repeated five-word runs. A null text counts as empty
    and is rejected.
    """
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {_COUNTS}" + ", clean_text string" * with_text
    return picked.mapInArrow(_judge(most_lost, with_text), schema).withColumnRenamed("id", id_column)


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows and failing lines; the columns stay as they are.

    ``docs`` has the columns ``text`` and ``n_chars``, and any others.
    """
    whole = F.struct(*(F.col(c) for c in docs.columns))
    judged = judge_documents(docs.select(whole.alias("row"), "text"), "row").where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
