"""Each operator against a plain version on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sondeo.llm import (
    chunks,
    contamination,
    huffman,
    line_dedup,
    near_copies,
    passage_dedup,
    pieces,
    quality_model,
    quality_rules,
    repeats,
    shingle_links,
    span_dedup,
    texts,
    token_files,
    warc,
)

SPACED = r"[^\x20\x09-\x0D]+"


def sha(value) -> str:
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows(df, n=None) -> Counter:
    return Counter(tuple(r)[:n] for r in df.collect())


@pytest.fixture()
def documents(odd_texts):
    docs = [(i, x) for i, x in enumerate(odd_texts)]
    return [*docs, docs[10], (10, "another text with the same id"), (None, odd_texts[10])]


def test_contamination_marks_words_in_item_windows(spark, tables, documents):
    passage = " ".join(documents[10][1].split()[40:60])
    items = [(1, passage), (1, passage), (2, "X w1"), (3, None), (4, ""), (None, "naïve w2")]
    base = tables(documents=documents, benchmark=items)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, lower(text or ""))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    want = Counter()
    for doc_id, text in documents:
        words, hit, found = re.findall(pattern, lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])] - {None}
        want[(doc_id, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), 0 < len(hit) and 20 * len(hit) >= len(words))] += 1
    assert rows(contamination.contamination_report(spark, base)) == want
    docs, known = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    blocks = contamination.find_contamination(docs, known, ["doc_id"], most_windows=3)
    assert Counter((r.row.doc_id, r.n_words, r.n_hit) for r in blocks.collect()) == Counter(k[:3] for k in want.elements())


@pytest.mark.parametrize("hot_runs", [10_000, 1])
def test_passages_stay_in_their_first_document(spark, tables, documents, monkeypatch, hot_runs):
    monkeypatch.setattr(repeats.marked_windows, "__defaults__", (hot_runs,))
    first, last = {}, 1 << 63
    split = [(last if d is None else d, re.findall(SPACED, x or "")) for d, x in documents]
    for rank, words in split:
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, last), rank)
    want = Counter()
    for (rank, words), (doc_id, _) in zip(split, documents, strict=True):
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < rank for j in range(i, i + 50)}
        want[(doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))] += 1
    assert rows(passage_dedup.passage_report(spark, tables(documents=documents))) == want


@pytest.mark.parametrize("hot_runs", [10_000, 1])
def test_repeated_byte_spans_go_everywhere(spark, tables, documents, monkeypatch, hot_runs):
    monkeypatch.setattr(repeats.marked_windows, "__defaults__", (hot_runs,))
    data = [(d, (x or "").encode()) for d, x in documents]
    seen = Counter(x[i : i + 200] for _, x in data for i in range(len(x) - 199))
    want = Counter()
    for doc_id, x in data:
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        want[(doc_id, len(x), int(gone.sum()), spans, sha(bytes(b for b, g in zip(x, gone, strict=False) if not g)))] += 1
    assert rows(span_dedup.span_report(spark, tables(documents=documents))) == want


def test_lines_of_ten_documents_go(spark, tables, documents):
    def key(line):
        return lower(line.strip(" \t\n\x0b\f\r"))

    seen = Counter(k for _, x in documents for k in {key(line) for line in (x or "").split("\n")})
    want = Counter()
    for doc_id, x in documents:
        lines = (x or "").split("\n")
        left = [line for line in lines if not key(line) or seen[key(line)] < 10]
        want[(doc_id, len(lines), len(lines) - len(left), sha("\n".join(left)))] += 1
    assert seen["licence line"] == 12
    assert rows(line_dedup.line_report(spark, tables(documents=documents))) == want


def test_near_copies_share_a_class(spark, tables, documents):
    found = near_copies.near_copy_report(spark, tables(documents=documents)).collect()
    assert len(found) == len(documents)
    of = {r.doc_id: r.class_id for r in found if r.doc_id != 10}
    assert {of[i] for i in range(11, 16)} == {10}
    assert of[0] == of[0] and len({of[i] for i in range(19, 32)}) == 13


def test_classes_without_an_id_of_their_own_stay_apart(spark, tables):
    story = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    documents = [(None, story[0]), (None, story[1]), (None, story[1] + " end"), (7, story[2]), (7, story[3]), (8, story[3]), (9, story[4]), (None, story[4])]
    base = tables(documents=documents)
    left = near_copies.one_of_each(spark.read.parquet(f"{base}/documents.parquet")).collect()
    assert Counter((r.doc_id, r.text[0]) for r in left) == Counter([(None, "a"), (None, "b"), (7, "c"), (7, "d"), (9, "e")])
    found = near_copies.near_copy_report(spark, base).collect()
    assert sorted(Counter(r.class_id for r in found).values()) == [1, 1, 2, 2, 2]
    assert {r.class_id for r in found if r.doc_id == 9} == {9}


@pytest.mark.parametrize("hot", [near_copies.HOT, 40])
def test_no_link_near_the_threshold_is_lost(spark, tables, monkeypatch, hot):
    """Texts drift away from each other word by word, so that many pairs lie close to the threshold."""
    monkeypatch.setattr(near_copies, "HOT", hot)
    draw = np.random.default_rng(3)
    texts = []
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(150)]
        for i in range(25):
            copy = list(words)
            for at in draw.integers(0, 150, 4):
                copy[at] = f"new{family}x{i}x{at}"
            texts.append(copy)
            words = copy if i % 3 else words
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    assert 6 < len(set(want)) < len(texts)
    found = near_copies.near_copy_report(spark, tables(documents=[(i, " ".join(x)) for i, x in enumerate(texts)]))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(want))


@pytest.mark.parametrize("large", [{}, {"HOT": 100, "HUBS": 4}])
def test_texts_just_below_the_similarity_hide_no_link(spark, tables, monkeypatch, large):
    """Most texts resemble each other too little to be copies, but enough to meet. Each has a real partner."""
    for name, value in large.items():
        monkeypatch.setattr(near_copies, name, value)
    draw = np.random.default_rng(8)
    texts = []
    for i in range(220):
        one = [f"w{at}" for at in range(400)]
        for at in draw.choice(80, 6, replace=False) * 5:
            one[at] = f"x{i}at{at}"
        other = list(one)
        for at in draw.choice(80, 8, replace=False) * 5:
            other[at] = f"y{i}at{at}"
        texts += [one, other]
    sets = [{hash(tuple(x[i : i + 5])) for i in range(len(x) - 4)} for x in texts]
    want = np.arange(len(texts))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
                want[want == max(want[a], want[b])] = min(want[a], want[b])
    assert len(set(want)) > 100
    found = near_copies.near_copy_report(spark, tables(documents=[(i, " ".join(x)) for i, x in enumerate(texts)]))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(want))


@pytest.mark.parametrize("block", [shingle_links.BLOCK, 7])
def test_all_links_of_a_class_count(spark, tables, monkeypatch, block):
    monkeypatch.setattr(shingle_links, "BLOCK", block)
    texts = [[f"new{at}" if at < 3 * i else f"w{at}" for at in range(150)] for i in range(30)]
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert min(want) < max(want)
    found = near_copies.near_copy_report(spark, tables(documents=[(i, " ".join(x)) for i, x in enumerate([*texts, texts[0]])])).collect()
    want = [n + (i in (0, 30)) for i, n in enumerate([*want, want[0]])]
    assert {r.doc_id: r.n_links for r in found} == dict(enumerate(want))


def test_posterior_limit_keeps_pairs_at_the_threshold():
    draws = np.random.default_rng(1).binomial(48, 0.8, 100_000)
    assert (draws >= near_copies.least_agreement(48)).mean() > 0.995
    assert near_copies.least_agreement(120) > 60


def test_pieces_equal_whole_text_encoding(spark, tables, documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    want = Counter()
    for doc_id, x in documents:
        ids = model.encode(x or "")
        want[(doc_id, len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids) if ids else ""))] += 1
    assert rows(pieces.piece_report(spark, tables(documents=documents))) == want


def test_long_chunks_are_not_kept():
    """Texts without spaces are one chunk each; the table holds short chunks up to its bound."""
    table = chunks.ChunkTable(lambda new: [[len(c), ord(c[0])] for c in new], most_bytes=5_000)
    texts = [[*"abc", "x" * 5_000, "a", f"word{i}", "y" * (100 + i)] for i in range(60)]
    for at in range(0, 60, 7):
        ids, sizes = table.look_up(texts[at : at + 7])
        want = [n for text in texts[at : at + 7] for c in text for n in (len(c), ord(c[0]))]
        assert ids.tolist() == want and sizes.tolist() == [14] * len(texts[at : at + 7])
        assert max(map(len, table.row)) < 100 and len(table.row) < 60 and len(table.ids) == 2 * len(table.row)


def test_long_patterned_spans_have_hashes_of_their_own():
    """Sequences whose weighted sums agree modulo 2**64 for any odd base."""
    signs = [0]
    for _ in range(11):
        signs += [1 - x for x in signs]
    one = np.array(signs, np.uint8) + 97
    data = np.concatenate([one, 195 - one])
    first, end = np.array([0, len(one), 0]), np.array([len(one), 2 * len(one), len(one)])
    hashes = texts.Rolling.of_bytes(data).spans(first, end)
    assert hashes[0] == hashes[2] != hashes[1]


def test_base_counts_match_a_plain_version(spark, tables, documents):
    made_up = [(90, "one two three\none two three\n#a $b\n \n" * 3), (91, " ".join(f"w{i}" for i in range(60)) + "\nsame line\nsame line")]
    every = [*documents, *made_up]
    want = Counter()
    for doc_id, x in every:
        words = re.findall(SPACED, x or "")
        lines = [line for line in (x or "").split("\n") if re.search(SPACED, line)]
        threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(threes)
        again = {i + k for i, w in enumerate(threes) if seen[w] > 1 for k in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", x or "")), len(lines) - len(set(lines)), len(again))
        want[(doc_id, *counts, len(words) < 50 or 100 * len(again) > 50 * len(words))] += 1
    found = quality_rules.judge_documents(spark, tables(documents=every, labels=[(1, 1, 0)]))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(found.select(*columns)) == want


def test_pseudo_labels_come_from_all_documents(spark, tables):
    """Made-up documents: those of one source are bad, but no labelled one is from there. Their words tell."""
    draw = np.random.default_rng(6)
    good, bad = ([f"{kind}{i}" for i in range(60)] for kind in ("fine", "poor"))
    documents = []
    for i in range(900):
        is_bad = i % 3 == 0
        text = " ".join(draw.choice(bad if is_bad else good, 80))
        source = "common" if not is_bad else "rare" if i >= 600 else "shady" if i % 2 else "common"
        documents.append((i, text, "en", source, len(text)))
    base = tables(documents=documents, labels=[(i, int(i % 3 > 0), 0) for i in range(600)])
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    views, known = quality_model.labelled_views(docs, labels)
    for view in views:
        view.learn(np.arange(len(known)), known, None)
    told = quality_model.pseudo_labels(docs, views, 0.9)
    assert told[1].all.tolist() == [300, 600]
    rare = docs.where("source = 'rare'")
    before = quality_model.score(rare, views, (1.0, 1.0, 0.0), ["doc_id"]).agg({"page_score": "avg"}).first()[0]
    views[1].learn(np.arange(len(known)), known, told[1])
    assert quality_model.score(rare, views, (1.0, 1.0, 0.0), ["doc_id"]).agg({"page_score": "avg"}).first()[0] < before - 0.5


def test_token_files_give_back_all_ids_in_order(spark, tables, documents):
    import tokenizers

    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    unique = [(d, x) for d, x in documents[: -3]]
    want, start = Counter(), 0
    for doc_id, x in unique:
        ids = [*model.encode(x or "", add_special_tokens=False).ids, 0]
        want[(doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))] += 1
        start += len(ids)
    assert rows(token_files.token_report(spark, tables(documents=unique[::-1]))) == want


@pytest.mark.parametrize("size", [1, 255, 256, 5000])
def test_huffman_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.2, size), 999).astype(np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1000), 12)
    assert lengths.max() <= 12 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    packed, checkpoints = huffman.pack(ids, lengths, huffman.codes(lengths))
    assert (huffman.unpack(packed, size, checkpoints, huffman.decoding_table(lengths)) == ids).all()


def test_archive_stores_equal_pages_once(spark, tables):
    pages = [(1, "http://a/", "<p>é"), (2, None, "<p>é"), (3, "http://b/\nX: y", None), (4, "u", ""), (5, "u", "x\r\n\r\n" * 9)]
    newest = {(h or ""): i for i, _, h in pages}
    want = Counter()
    for i, _, html in pages:
        holder, data = newest[html or ""], (html or "").encode()
        kind = ("response", None) if holder == i else ("revisit", holder)
        want[(i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind)] += 1
    assert rows(warc.archive_report(spark, tables(pages=pages)), 5) == want


def test_rules_catch_what_labels_show_and_spare_the_rest(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null and toxic is not null")
    # So few labels prove cutoffs in the largest language only, so the rules catch less here.
    for found, most in ((quality_rules.judge_documents(spark, base), 0.3), (quality_model.quality_scores(spark, base), 0.1)):
        table = found.join(labels, "doc_id").toPandas()
        good = (table.quality == 1) & (table.toxic == 0)
        passed = table.kept | table.get("base_failed", False)
        assert passed[good].mean() > 0.95
        assert table.kept[table.quality == 0].mean() < most


def test_smaller_languages_have_a_proven_cutoff(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    table = quality_rules.judge_documents(spark, base).join(docs.select("doc_id", "lang"), "doc_id").join(labels.where("toxic = 1"), "doc_id").toPandas()
    assert table.lang.nunique() == 4
    assert (table.groupby("lang").kept.mean() < 0.7).all()


@pytest.mark.parametrize("report", [
    contamination.contamination_report, passage_dedup.passage_report, span_dedup.span_report, line_dedup.line_report,
    near_copies.near_copy_report, pieces.piece_report, token_files.token_report, warc.archive_report,
    quality_rules.judge_documents, quality_model.quality_scores,
])
def test_empty_tables_give_empty_results(spark, tables, report):
    assert report(spark, tables(documents=[], benchmark=[], pages=[], labels=[])).count() == 0
