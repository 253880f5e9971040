"""Text operators against brute-force versions, on small invented texts."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import piece_sampling, repeated_text
from ridelake.llm.boilerplate import drop_boilerplate_lines
from ridelake.llm.decontamination import SeedIndex, drop_leaking_documents, find_leaks
from ridelake.llm.piece_sampling import PieceLattice, decode_pieces, load_pieces, sample_and_decode, sample_pieces
from ridelake.llm.queries import documents_without_repeats
from ridelake.llm.repeated_text import cut_repeats
from ridelake.llm.simhash import near_duplicate_groups, simhash

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made-up documents: copies, near copies, shared passages, and texts that are missing, empty or odd.
ODD = [None, "", " \t\n", "one", "two words", "Ünï çødé ▁ <s> 😀\r\n", "a" * 300]


def documents(spark, texts):
    rows = [(i, t, f"site{i % 2}", "x") for i, t in enumerate(texts)]
    # ``fingerprint`` and ``spans`` are columns of the caller that operators must not trip over.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string").withColumn("spans", F.lit(1))


def test_boilerplate_lines_follow_their_site(spark):
    texts = [f"menu\n{prose(i, 5)}\n\n menu " if i % 2 else f"{prose(i, 5)}\nrare" for i in range(40)] + ODD
    docs = documents(spark, texts)
    out = {r.doc_id: r for r in drop_boilerplate_lines(docs, max_ratio=0.6, dropped="n").collect()}
    assert out[1].text == f"{prose(1, 5)}\n" and out[1].n == 2
    assert out[0].text == f"{prose(0, 5)}" and out[0].n == 1
    assert out[40].text is None and [out[40 + i].text for i in range(1, 7)] == ODD[1:]
    assert drop_boilerplate_lines(docs).columns == docs.columns
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_copies_of_a_page_do_not_make_boilerplate(spark):
    docs = documents(spark, [prose(1, 30)] * 30 + [prose(i, 30) for i in range(2, 12)])
    assert drop_boilerplate_lines(docs, dropped="n").where("n > 0").count() == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    base = prose(7, 300).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 300, 6)]
    texts = [prose(i, 60) for i in range(60)] + near + [prose(3, 60)] * 5 + ODD
    prints = [simhash(t.encode() if t else None) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))


@pytest.mark.parametrize("max_bits", [1, 5, 7])
def test_other_distances_lose_no_link(spark, max_bits):
    from ridelake.llm.simhash import near_duplicate_links

    rng = np.random.default_rng(max_bits)
    centres = rng.integers(-(2**62), 2**62, 20)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 6), False)) for c in centres for _ in range(6)})
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, id long")

    def groups(links):
        group = list(range(len(values)))
        for a, b in links:
            if group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        return group

    close = [
        (a, b)
        for a, b in itertools.combinations(range(len(values)), 2)
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= max_bits
    ]
    assert groups([(r.a, r.b) for r in near_duplicate_links(nodes, max_bits).collect()]) == groups(close)


def test_leaks_are_found_despite_changed_words(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(5)] + [(9, None), (10, ""), (11, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = prose(1002, 40).split()
    changed[4::9] = ["other"] * len(changed[4::9])
    texts = [prose(i, 80) for i in range(20)] + [
        f"{prose(50, 30)} {prose(1001, 40).upper()}, {prose(51, 9)}",
        f"{prose(52, 30)} {' '.join(changed)}",
        " ".join(prose(1003, 40).split()[10:25]),
        *ODD,
    ]
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(20, 1), (21, 2), (22, 3)}
    kept = drop_leaking_documents(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3
    assert drop_leaking_documents(docs, benchmark.limit(0)).count() == len(texts)
    # A one-word item matches nearly every text, and drops none.
    common = spark.createDataFrame([(1, texts[0].split()[0])], "item_id long, text string")
    assert find_leaks(docs, common).count() and drop_leaking_documents(docs, common).count() == len(texts)


@pytest.mark.parametrize("size", range(1, 14))
def test_no_allowed_change_hides_an_item(size):
    item = [f"w{i}" for i in range(size)]
    index = SeedIndex([(7, " ".join(item))])
    most = max(k for k in range(size) if size - k >= 0.8 * size)
    for changed in itertools.combinations(range(size), most):
        text = " ".join(["before", *("new" if i in changed else w for i, w in enumerate(item)), "after"])
        assert [(f["item_id"], f["first_word"], f["n_words"]) for f in index.overlaps(text)] == [(7, 1, size)], changed
    for changed in itertools.combinations(range(size), most + 1):
        assert not index.overlaps(" ".join("new" if i in changed else w for i, w in enumerate(item)))


def test_pieces_decode_to_the_text_and_repeat(spark):
    pieces = load_pieces()
    docs = documents(spark, [prose(i, 50) + "\n  indented" for i in range(30)] + ODD)
    cut = docs.select("doc_id", "text", sample_pieces(F.col("doc_id"), F.col("text"), pieces).alias("p"))
    rows = cut.select("*", decode_pieces(F.col("p"), pieces).alias("back")).collect()
    assert all(r.back == r.text for r in rows)
    once = docs.select("doc_id", "text", sample_and_decode(F.col("doc_id"), F.col("text"), pieces).alias("b")).collect()
    assert {r.doc_id: (r.b.pieces, r.b.decoded) for r in once} == {r.doc_id: (r.p, r.text) for r in rows}
    again = {r.doc_id: r.p for r in cut.repartition(7).collect()}
    assert all(again[r.doc_id] == r.p for r in rows)


def test_segmentations_are_drawn_by_their_probability():
    pieces, text, draws = load_pieces(), " thonrely", 20_000
    known = {t: (i, p * 0.3) for i, (t, p) in enumerate(pieces) if t and p is not None}

    def ways(at):
        if at == len(text):
            yield (), 0.0
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in known:
                i, p = known[text[at:end]]
                yield from (((i, *rest), p + q) for rest, q in ways(end))

    chance = {ids: np.exp(p) for ids, p in ways(0)}
    total = sum(chance.values())
    ids, sizes = PieceLattice(pieces, 0.3).sample(np.arange(draws), [text[1:]] * draws)
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1]))
    assert drawn.keys() <= chance.keys() and len(drawn) > 20
    for way, n in drawn.most_common(20):
        expected = draws * chance[way] / total
        assert abs(n - expected) < 5 * expected**0.5


def test_long_runs_without_spaces_keep_their_probabilities():
    lattice = PieceLattice((("a", np.log(0.5)), ("aa", np.log(0.5))), 1.0)
    size = 2**19 + 100
    lattice.add(["a" * size])
    # Far from the start, every character has the same chance of being a piece of its own.
    chance = lattice.chance.rows[lattice.first.rows[100:size]]
    assert np.ptp(chance) < 1e-6 and 0.4 < chance[0] < 0.6


def kept_bytes(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, str]]:
    """Bytes, removed bytes, removed runs and checksum of the rest, for strings of 50 bytes."""
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {b for a, s in enumerate(strings) if s in seen for b in range(a, a + 50)}
        rest = bytes(c for b, c in enumerate(data) if b not in gone)
        out[i] = len(data), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(rest).hexdigest()
        seen.update(strings)
    return out


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "_CROWDED", crowded)
    shared = prose(77, 30)
    texts = [prose(i, 40) for i in range(12)] + [f"{prose(30 + i, 10)} {shared} {prose(60 + i, 10)}" for i in range(6)]
    texts += [texts[3], texts[4][10:70], "a" * 120, *ODD, shared[:50], shared[:49], "b" * 3000, "c" + "b" * 2000, texts[3], "short"]
    rows = cut_repeats(documents(spark, texts)).withColumn("sha", F.sha2("kept", 256)).collect()
    found = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.spans or ()), r.sha) for r in rows}
    assert found == kept_bytes(dict(enumerate(texts)))
    assert cut_repeats(documents(spark, texts).limit(0)).count() == 0


def test_equal_pieces_of_a_block_are_filed_once(spark):
    shared = prose(5, 60)
    texts = documents(spark, [f"{i} {shared}" for i in range(20)]).coalesce(1).select("doc_id", F.col("text").cast("binary").alias("bytes"))
    rows = repeated_text._filed(texts, 50, np.full(1 << 12, 255, np.uint8), []).collect()
    pieces = [r.piece for r in rows if r.piece is not None]
    assert len(pieces) == len(set(pieces))
    assert {r.doc_id for r in rows if r.piece is None and r.size > len(shared) - 100} == set(range(1, 20))


def test_repeated_bytes_of_stored_documents(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, folder).collect()} == kept_bytes(texts)


def test_long_texts_are_sampled_in_parts(monkeypatch):
    text = "\n".join(f"{prose(i, 40)}  {'x' * i}" for i in range(30)) + "   "
    lattice, keys = PieceLattice(load_pieces(), 1.0), np.array([7, 8])
    whole = lattice.sample(keys, [text, None])
    monkeypatch.setattr(piece_sampling, "_CHUNK_CHARS", 100)
    parts = lattice.sample(keys, [text, None])
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all() and parts[1][1] == 0


def test_branches_are_found_in_a_crowded_table(monkeypatch):
    pieces, text = load_pieces(), "Crowded slots, naïve 日本 words  and more of them"
    ids, sizes = PieceLattice(pieces, 1.0).sample(np.arange(9), [text] * 9)
    monkeypatch.setattr(piece_sampling, "_SLOT_BITS", 4)
    crowded = PieceLattice(pieces, 1.0)
    assert len(crowded.slot) == 16 and crowded.crowded.all()
    found, counts = crowded.sample(np.arange(9), [text] * 9)
    assert found.tolist() == ids.tolist() and counts.tolist() == sizes.tolist()


def test_a_large_batch_is_cut_and_spelt_in_slices(monkeypatch):
    pieces, handed, sampled = load_pieces(), [], piece_sampling._sampled
    texts = pa.array(["a few words " * 20_000, None, "", "naïve 日本 " * 200_000, *["more words"] * 90_000])
    keys = pa.array(range(len(texts)), pa.int64())

    def spy(k, t, *rest):
        handed.append((len(t), t.nbytes))
        return sampled(k, t, *rest)

    monkeypatch.setattr(piece_sampling, "_sampled", spy)
    found = piece_sampling._sampled_and_decoded(keys, texts, pieces, 1.0)
    assert found.field("decoded").equals(texts)
    assert found.field("pieces").equals(sampled(keys, texts, pieces, 1.0))
    assert len(handed) > 2 and all(rows == 1 or size < 2 << 20 for rows, size in handed)
