"""Packing by source shares, token links and vector codes against plain versions on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import mixture_packing, token_links, vector_codes
from ledgerloom.llm.tokenizer_files import byte_level_encoder, byte_level_tokens, tokenizer_file

TEXTS = [None, "", " ", "\n", "one", "It's a made-up text.", "two  spaces \n\n and lines ", "日本語 テキスト 😀😀", "x" * 3000, "<|endoftext|> and <s> are text",
         "already ▁ marked", "nul \x00 inside", "the cat and the dog and the cat " * 40, "the cat and the dog and the cat " * 40, "naïve café ½"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", "7") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n string, offset string").repartition(3)


@pytest.fixture(scope="module")
def encoded():
    """Ids by the ``tokenizers`` library itself."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_gives_the_ids_of_the_tokenizers_library(encoded):
    encode = byte_level_encoder(byte_level_tokens(tokenizer_file("byte_bpe_50k.json")))
    for text in TEXTS:
        assert encode(text or "").tolist() == encoded(text or "")


@pytest.mark.parametrize("shares", [None, {"s0": 0.5, "s1": 0.1}, {"absent": 0.2}])
@pytest.mark.parametrize("partition", [mixture_packing.PARTITION, 500])
def test_each_token_is_packed_once(docs, encoded, shares, partition, monkeypatch):
    monkeypatch.setattr(mixture_packing, "PARTITION", partition)
    rows = mixture_packing.pack_mixture(docs, shares=shares, length=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*encoded(text or ""), 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sizes = []
    for number in range(len(sequences)):
        at = 0
        for r in sorted(sequences[number], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        sizes.append(at)
    short = [n for n in sizes if n < 128]
    assert max(sizes) == 128 and sizes[len(sizes) - len(short):] == short
    assert all(n & (n - 1) == 0 for n in short), "sequences that are not full need no padding either"


def test_each_sequence_has_the_target_shares():
    queues = np.array([50_000, 30_000, 19_000, 1_000])
    turns = mixture_packing.schedule(queues, np.full(100, 1000), np.zeros(4))
    served = np.zeros((100, 4))
    np.add.at(served, (turns[:, 0], turns[:, 1]), turns[:, 2])
    assert (served.sum(axis=0) == queues).all() and (served.sum(axis=1) == 1000).all()
    debts = np.cumsum(served - queues / 100, axis=0)
    assert np.abs(debts).max() <= 2 * mixture_packing.TURN


def test_shares_must_leave_room(docs):
    with pytest.raises(ValueError):
        mixture_packing.pack_mixture(docs, shares={"s0": 0.7, "s1": 0.3})


def _plain_links(encoded, spelled):
    """Links of all ``TEXTS``, group by group."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows, links_of = {}, {}
    for number, text in enumerate(TEXTS):
        a, b = (encoded(" " + text), model.encode(text)) if text else ([], [])
        a_ends, b_ends = ([len(b"".join(parts[:i + 1])) for i in range(len(parts))] for parts in ([spelled[i] for i in a], [piece(i) for i in b]))
        if not text or b"".join(spelled[i] for i in a) != b"".join(map(piece, b)) or a_ends[-1] != len((" " + text).encode()):
            rows[number], links_of[number] = (0, 0, 0, 0, ""), Counter()
            continue
        groups, low, links = [], 0, Counter()
        for high in sorted(set(a_ends) & set(b_ends)):
            own = [[i for i, end in zip(ids, ends) if low < end <= high] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.update((x, y) for x in own[0] for y in own[1])
            low = high
        rows[number] = (len(a), len(b), len(groups), links.total(), hashlib.sha256(";".join(groups).encode()).hexdigest())
        links_of[number] = links
    return rows, links_of


@pytest.mark.parametrize("block", [token_links.BLOCK_ENTRIES, 50])
def test_token_links_equal_plain_counts(docs, encoded, block, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_ENTRIES", block)
    rows, links_of = _plain_links(encoded, {i: t for t, i in byte_level_tokens(tokenizer_file("byte_bpe_50k.json")).items()})
    documents = Counter(pair for links in links_of.values() for pair in links)
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    want = {i: (*rows[i], sum(n for p, n in links.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links.items()))
            for i, links in links_of.items()}
    found, pairs = token_links.link_tokens(docs)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found.collect()} == want
    totals = sum(links_of.values(), Counter())
    assert {(r.a, r.b): (r.n_documents, r.n_links, r.best) for r in pairs.collect()} == {
        p: (n, totals[p], n == most[p[0]]) for p, n in documents.items()}


def test_bitmaps_round_trip(monkeypatch):
    keys = np.repeat([3, 5, 9], [4, 40_000, 1])
    places = np.concatenate([[0, 7, 8, 65_535], np.arange(40_000), [12]])
    found, n, maps = token_links.bitmaps(keys, places)
    assert found.tolist() == [3, 5, 9] and n.tolist() == [4, 40_000, 1]
    assert max(map(len, maps.to_pylist())) == token_links.BITMAP
    back, sizes = token_links.places(maps.to_pylist())
    assert sizes.tolist() == n.tolist() and back.tolist() == places.tolist()


def test_entry_tree_finds_the_lowest_of_the_nearest():
    draw = np.random.default_rng(4)
    entries = draw.integers(-9, 9, (256, 4))
    entries[200:] = entries[:56]
    queries = np.concatenate([draw.integers(-12, 12, (2000, 4)), entries])
    for scale in (1, 1 << 26):
        between = ((queries[:, None] - entries) ** 2).sum(axis=2)
        number, least = vector_codes.EntryTree(entries * scale).nearest(queries * scale)
        assert (number == between.argmin(axis=1)).all() and (least == between.min(axis=1) * scale ** 2).all()


def test_vector_codes_equal_plain_clustering(spark):
    draw = np.random.default_rng(8)
    vectors = [draw.normal(size=8).round(2).tolist() for _ in range(300)]
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8
    vectors[10:20] = vectors[20:30]
    rows = [(i, v, i % 3 or None, 1.0) for i, v in enumerate(vectors)]
    codes, codebooks = vector_codes.compress(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error double").repartition(3), 2, 16, 3)
    kept = [i for i in range(300) if i not in (3, 4, 5, 6)]
    whole = np.floor(1024 * np.array([vectors[i] for i in kept])).astype(int).reshape(-1, 2, 4)
    want, nearest = whole[:16].transpose(1, 0, 2).copy(), lambda p: ((whole[:, p, None] - want[p]) ** 2).sum(axis=2)
    for _ in range(3):
        for p in range(2):
            at = nearest(p).argmin(axis=1)
            for entry in set(at.tolist()):
                want[p, entry] = whole[at == entry, p].sum(axis=0) // (at == entry).sum()
    assert (codebooks == want).all()
    ends = [nearest(p) for p in range(2)]
    assert {r.vec_id: (r.label, r.code, r.error) for r in codes.collect()} == {
        i: (i % 3 or None, "".join(f"{e[k].argmin():02x}" for e in ends), sum(int(e[k].min()) for e in ends)) for k, i in enumerate(kept)}


def test_empty_tables(spark, docs):
    assert mixture_packing.pack_mixture(docs.limit(0)).count() == 0
    assert [df.count() for df in token_links.link_tokens(docs.limit(0))] == [0, 0]
    codes, codebooks = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and codebooks.shape[:2] == (4, 0)
