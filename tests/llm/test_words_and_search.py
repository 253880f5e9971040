"""Repeated words, lexical search and fill-in-the-middle against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import lexical_search
from ridelake.llm.fill_in_middle import ChunkCache, TokenCount, chunk_ends, fill_in_middle, restored
from ridelake.llm.lexical_search import best_documents
from ridelake.llm.queries import documents_like_benchmark_items, documents_without_repeated_words, fill_in_middle_examples
from ridelake.llm.repeated_words import anchored_runs, cut_repeated_words, rolling_hashes

# Made-up texts that are missing, empty, very uniform or full of rare characters.
ODD = [None, "", " \t\n", "one", "two  words ", "Ünï çødé ▁ <s> 😀\r\n", "a " * 300, "x" * 5000, " wide space\x1c ", "one <P> mark"]


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 60, n))


def documents(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # Columns of the caller that operators must not trip over.
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n long")


def kept_words(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple] = set()
    out = {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[a : a + length]) for a in range(len(words) - length + 1)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + length)}
        kept = " ".join(w for b, w in enumerate(words) if b not in gone)
        out[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
        seen.update(windows)
    return out


def test_rolling_hashes_tell_windows_apart():
    words = np.random.default_rng(1).integers(0, 2**63, 400).astype(np.uint64)
    words[200:260] = words[100:160]
    found = rolling_hashes(words, 50)
    assert len(found) == 351 and (found[200:211] == found[100:111]).all() and len(set(found.tolist())) == 351 - 11
    swapped = words.copy()
    swapped[[3, 4]] = swapped[[4, 3]]
    assert rolling_hashes(swapped, 50)[0] != found[0]
    assert not len(rolling_hashes(words[:49], 50)) and not len(anchored_runs(words[:49], 50)[0])


@pytest.mark.parametrize("length", [1, 2, 7, 50])
def test_repeated_words_equal_brute_force(spark, length):
    shared = prose(99, 70)
    texts = [prose(i, 90) for i in range(8)] + [f"{prose(20 + i, 30)}\n{shared}  {prose(40 + i, 30)}" for i in range(6)]
    texts += [texts[2], texts[3].replace("w1 ", "w2 "), shared, " ".join(shared.split()[:50]), " ".join(shared.split()[:49]), *ODD, *ODD]
    rows = cut_repeated_words(documents(spark, texts), length).withColumn("sha", F.sha2("kept", 256)).collect()
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans or ()), r.sha) for r in rows}
    assert found == kept_words(dict(enumerate(texts)), length)
    assert all(a.end < b.start for r in rows for a, b in zip(r.spans or (), (r.spans or ())[1:]))


def test_repeated_words_of_stored_documents(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in documents_without_repeated_words(spark, folder).collect()}
    assert found == kept_words(texts, 50)


def ranked(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple]:
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = {i: Counter(found) for i, t in texts.items() if (found := terms(t))}
    total, df = sum(sum(c.values()) for c in held.values()), Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, counts in held.items():
            m = 100 - 75 + 75 * counts.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if counts[t]
            )
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_best_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK_CHARS", 300)  # several blocks of queries
    texts = dict(enumerate([prose(i, 5 + 7 * i) for i in range(60)] + [prose(3, 26)] * 15 + ODD))
    items = {1: prose(3, 12), 2: "W1 w1,w2. unseen", 3: "unseen", 4: None, 5: "", 6: "ÜNÏ one x", 7: " ".join(f"w{i}" for i in range(60)) + " " + prose(7, 80)}
    items |= {10 + i: f"{' '.join(f'rare{j}' for j in range(70))} w{i}" for i in range(4)}  # masks of over 64 terms
    asked = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    found = sorted(tuple(r) for r in best_documents(documents(spark, texts.values()), asked, 10).collect())
    assert found == ranked(texts, items, 10)
    assert best_documents(documents(spark, texts.values()).limit(0), asked).count() == 0
    assert best_documents(documents(spark, texts.values()), asked.limit(0)).count() == 0


def test_best_documents_of_stored_items(spark, data_root):
    folder = str(data_root / "odd")
    texts, items = (
        {r[0]: r[1] for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()}
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(tuple(r) for r in documents_like_benchmark_items(spark, folder).collect()) == ranked(texts, items, 10)


TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    tokens, digest = TOKEN.findall(text), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= 50 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(tokens), "plain", None, None, text, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_examples_equal_brute_force_and_restore_the_text(spark):
    texts = [f"{prose(i, 40 * i)}\n{'é' * i} " for i in range(40)] + ODD * 12 + [" " * 3000, ("long word " + "é" * 4000) * 3] * 4
    made = fill_in_middle(documents(spark, texts))
    rows = made.select("*", restored(F.col("form"), F.col("output")).alias("back")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: example(i, t) for i, t in enumerate(texts)}
    assert fill_in_middle(documents(spark, texts).limit(0)).count() == 0


def test_token_places_do_not_depend_on_chunks():
    text = (" é\tà  " + prose(5, 3000) + "ñ" * 3000 + " end \n").encode()
    tokens, count = TOKEN.findall(text.decode()), TokenCount(text, ChunkCache(limit=5000))
    assert len(count.ends) > 5 and count.tokens == len(tokens)
    for k in range(0, len(tokens) + 1, 7):
        part = "".join(tokens[:k])
        assert count.place(k) == (len(part.encode()), len(part))
    # A passage is cut alike wherever it stands.
    moved = {e + 10 for e in chunk_ends(text)[:-1]}
    assert moved <= set(chunk_ends(b"0123456789" + text))


def test_examples_of_stored_documents(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    expected = {i: (*e[:4], *(hashlib.sha256(t.encode()).hexdigest() for t in e[4:])) for i, t in texts.items() for e in [example(i, t)]}
    assert {r.doc_id: tuple(r)[1:] for r in fill_in_middle_examples(spark, folder).collect()} == expected
