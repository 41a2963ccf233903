"""Corpus operators on small made-up rows, against plain versions of the same question."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from unlockstats.llm import decontamination, language, lines, neardup, packing, quality, topk, toxicity, warc, wavelet
from unlockstats.llm.components import connected_components
from unlockstats.llm.tokens import BpeEncoder

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, items string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark, texts):
    """Rows with these texts, whose other columns share names with what operators add."""
    return spark.createDataFrame([(k, t, None, "a", None if t is None else len(t), "x", "y") for k, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences: near copies, exact copies, repeated lines, odd white space, null and empty texts."""
    pick = random.Random(3)
    words = [f"{a}{b}" for a in "ka lo mi ne pu ra".split() for b in "ber dal fon gis".split()]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base = line(120)
    near = [" ".join(w if k != at else "changed" for k, w in enumerate(base.split())) for at in (7, 60, 90)]
    common = line(12)
    many = [f"{line(9)}\n{common}\n{line(pick.randint(1, 300))}" for _ in range(25)]
    edited = common.replace(common.split()[4], "other", 1)
    odd = [None, "", " ", "\n\n", "one", "a  b <|endoftext|>  c", "x" * 3000, "日本 語 Ünï", edited, common + " more", "\0 a\tb \r\n c"]
    return [base, *near, *many, base, *odd]


def test_pieces_encode_like_whole_texts(texts):
    own, whole = BpeEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    part = pa.array(texts)[3:]  # a slice, as tasks get them
    ids, counts = own.encode(part)
    for text, mine in zip(part.to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
        assert mine.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_windows_hold_every_id_once(spark, texts):
    rows = packing.pack_documents(documents(spark, texts), TOKENIZER, capacity=64).collect()
    whole, seen = Tokenizer.from_file(TOKENIZER), {}
    for row in rows:
        ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        assert len(ids) == row.n_tokens <= 64
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            seen.setdefault(piece.doc_id, {})[piece.start] = ids[piece.offset : offset]
        assert offset == len(ids)
    for k, text in enumerate(texts):
        assert sum((seen[k][s] for s in sorted(seen[k])), []) == whole.encode(text or "", add_special_tokens=False).ids + [0]
    assert sum(r.n_tokens for r in rows) > 0.95 * 64 * len(rows)
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0


def test_token_files_answer_like_the_sequence(spark, texts, tmp_path):
    ids = np.random.default_rng(1).integers(0, 900, 150_000).astype(np.uint32)
    file = wavelet.WaveletFile(wavelet.pack(np.array([4, 9]), np.array([70_000, 80_000]), ids))
    assert (file.all_ids() == ids).all()
    assert [file.access(k) for k in (0, 65_536, 149_999)] == ids[[0, 65_536, 149_999]].tolist()
    assert file.count(17, 500, 140_000) == (ids[500:140_000] == 17).sum()
    assert list(file.occurrences(17)) == np.flatnonzero(ids == 17).tolist()
    assert file.count(5000) == 0

    wavelet.write_token_files(documents(spark, texts), TOKENIZER, str(tmp_path / "ids"), file_ids=2000)
    start, whole = 0, Tokenizer.from_file(TOKENIZER)
    for row in wavelet.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        own = np.array(whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(own.tobytes()))
        start += len(own)


def test_archives_give_back_every_page(spark, tmp_path):
    html = [None, "", "<p>ü", "<p>ü", "x\r\n\r\ny" * 50, "", "<p>ü"] + [f"<html><body>{k}" * 30 for k in range(40)]
    pages = spark.createDataFrame([(k - 3, f"http://a.example/{k}" if k % 2 else None, h) for k, h in enumerate(html)],
                                  "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == len(html)
    for k, payload in enumerate(h or "" for h in html):
        last = max(j for j, h in enumerate(html) if (h or "") == payload) - 3
        row = rows[k - 3]
        assert row.refers_to == (None if last == k - 3 else last)
        assert row.html == (payload if last == k - 3 else None)
        assert row.payload_bytes == len(payload.encode())
    assert warc.page_id(warc.record_id(-(2**63))) == -(2**63)


def test_passages_match_a_plain_search(spark):
    benchmark = ["a b c d e f g", "Q: was it red? yes", "zz", None, "..."]
    docs = ["x A b, c d e y", "b c d e f", "Was it red. YES", "zz-top zz", None, "", "nothing", "a b c"]
    found = decontamination.find_passages(
        documents(spark, docs), spark.createDataFrame(list(enumerate(benchmark)), "item_id bigint, text string"), window=4)
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[k].n_hit for k in range(8)] == [5, 5, 4, 2, 0, 0, 0, 0]
    assert [rows[k]["items"] for k in (0, 2, 3)] == [["0"], ["1"], ["2"]]
    assert [docs[0][s.start : s.end] for s in rows[0].spans] == ["A b, c d e"]


def test_documents_with_short_benchmark_items_go(spark, tmp_path):
    # Questions and texts are made up for the test.
    questions = ["Which river runs through the old town?", "Who wrote Hamlet?"]
    spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = ["Quiz: which river runs through the old town? The Ber.", "Quiz\n2. \nWho wrote Hamlet?\nAn author.",
            "We know who wrote Hamlet, and why.", "The old town\nwho wrote\nHamlet too", None]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, docs), str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 4]


def test_repeated_lines_match_every_pair(spark, texts):
    rows = {r.doc_id: r for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    earlier = []
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.encode().lower().split()
            near = len(words) >= 5 and any(len(e) >= 5 and lines.within_one_edit(words, e) for e in earlier)
            if not words or not (near or words in earlier):
                kept.append(line)
            earlier.append(words)
        assert rows[k].text == (None if text is None else "\n".join(kept))
    assert lines.remove_repeated_lines(documents(spark, [])).count() == 0


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "one line of it\nsame"), (1, "only here\nsame"), (2, "same\nlast")], "doc_id bigint, text string")
    kept = "\n".join(r.text for r in lines.remove_repeated_lines(docs).collect()).split("\n")
    assert sorted(kept) == ["last", "one line of it", "only here", "same"]


def test_short_lines_go_only_if_equal(spark):
    long = "これは空白のない長い一行です。"
    found = lines.remove_repeated_lines(documents(spark, [
        f"All rights reserved.\n\n{long}\n\u00a0\nMenu", f"menu\n\n{long}\n\u00a0\nall  Rights reserved.\nNo rights reserved."]))
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[0].n_removed, rows[1].n_removed) == (0, 3)
    assert rows[1].text == "\n\u00a0\nNo rights reserved."


def test_classes_match_every_pair(spark, texts):
    rows = {r.doc_id: r for r in neardup.near_duplicates(documents(spark, texts), width=3, percent=85).collect()}
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    assert [rows[k].component_id for k in range(len(texts))] == least
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_sets_at_the_least_similarity_share_a_key():
    shared, first, second = (np.random.default_rng(6).integers(1, 2**63, (50_000, 100), np.uint64)[:, part]
                             for part in (slice(0, 80), slice(80, 90), slice(90, 100)))
    keys = [neardup.chunk_keys(neardup.signatures(np.hstack([shared, own]).reshape(-1), np.full(50_000, 90))) for own in (first, second)]
    missed = 50_000 - np.count_nonzero((keys[0] == keys[1]).any(axis=1))
    assert missed <= 5


def test_tasks_compare_a_bounded_number_of_short_copies(spark, monkeypatch):
    compare = neardup.group_links

    def bounded(ids, sets, percent):
        assert len(ids) < 4500
        return compare(ids, sets, percent)

    monkeypatch.setattr(neardup, "group_links", bounded)
    notice = " ".join(f"word{k}" for k in range(30))
    found = neardup.near_duplicates(documents(spark, [f"{notice} {k}" for k in range(5000)]), width=3, percent=85)
    assert [r.component_id for r in found.select("component_id").distinct().collect()] == [0]


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(90, 95), (95, 91), (95, 95), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90, 95: 90}


def test_top_k_matches_all_products(spark):
    vectors = np.random.default_rng(5).integers(-9, 9, (300, 7))
    vectors[50:120] = vectors[4]  # ties
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.astype(float).tolist())] + [(999, None)], "vec_id bigint, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=4).collect()}
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)).tolist() if k != q][:4]
        assert [found[q, n + 1] for n in range(4)] == [(k, scores[k]) for k in best]
    assert topk.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    words = {"en": "the house and with water thing".split(), "de": "das haus und mit wasser nicht".split()}
    rows = [(k, " ".join(pick.choices(words[lang], k=12)), lang) for k in range(60) for lang in words]
    learned = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), PIECES)
    odd = ["The water and the house", "nicht das Haus", None, "", "12 !?", "wasser" * 40]
    found = {r.doc_id: r for r in language.identify_language(documents(spark, odd), *learned, PIECES).collect()}
    assert [found[k].lang_pred for k in range(6)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_word_score_sums_over_all_segmentations():
    pieces = language._pieces(PIECES)
    chances = np.full((pieces.count + 1, 1), 1e-3)
    model = language.sentencepiece.SentencePieceProcessor(model_file=PIECES)
    known = {model.id_to_piece(k) for k in range(model.get_piece_size())}
    total = lambda rest: sum(1e-3 * total(rest[n:]) for n in range(1, len(rest) + 1) if n == 1 or rest[:n] in known) if rest else 1
    assert np.allclose(language.word_scores(["other", "a"], pieces, chances)[:, 0], np.log([total("▁other"), total("▁a")]))


def test_long_words_are_scored_like_short_ones(monkeypatch):
    pieces, pick = language._pieces(PIECES), np.random.default_rng(8)
    chances = pick.random((pieces.count + 1, 2)) / 500
    words = ["".join(pick.choice(list("theringsandowü日"), n)) for n in (9, 10, 33, 40, 63)]
    whole = language.word_scores(words, pieces, chances)
    monkeypatch.setattr(language, "LONGEST", 10)
    assert np.allclose(language.word_scores(words, pieces, chances), whole)


def test_toxic_words_are_found(spark):
    # Invented insults stand for toxic words.
    pick = random.Random(2)
    calm = [" ".join(pick.choices("we saw some green hills near town today".split(), k=30)) for _ in range(120)]
    rude = [t.replace("green", pick.choice(["blorkish", "snarfface"]), 2) for t in calm]
    rows = [(k, t, int(k >= 120)) for k, t in enumerate(calm + rude)]
    field = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    odd = ["we saw a snarfface today", "green hills", None, "", "?!"]
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, odd), field).collect()}
    assert found[0].score > 0.5 > max(found[k].score for k in range(1, 5))
    assert [odd[0][s.start : s.end] for s in found[0].spans] == ["snarfface"]


def test_without_toxic_labels_nothing_is_toxic(spark):
    rows = [(k, "some green hills", label) for k, label in enumerate([None, 0, 0, 0])]
    for count in (1, 4):
        field = toxicity.learn_toxicity(spark.createDataFrame(rows[:count], "doc_id bigint, text string, toxic int"))
        assert all(r.score < 0.5 for r in toxicity.score_toxicity(documents(spark, ["green hills", None, ""]), field).collect())


def test_forward_and_backward_passes_match_all_taggings():
    scores, changes = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.7], [-0.4, 0.9]])
    before, after = toxicity.passes(scores, np.array([3, 0, 1]), changes)
    weight = np.zeros((3, 2))
    for tags in np.ndindex(2, 2, 2):
        value = np.exp(sum(scores[k] * t for k, t in enumerate(tags)) + changes[tags[0], tags[1]] + changes[tags[1], tags[2]])
        weight[range(3), tags] += value
    assert np.allclose((before + after)[:3], np.log(weight[:, 1] / weight[:, 0]))


def test_views_teach_each_other():
    # Made-up features: each view alone learns little from 60 labels.
    pick = np.random.default_rng(0)
    good = pick.integers(0, 2, 4000)
    views = tuple(pick.normal(size=(4000, 40)) + 0.35 * (2 * good[:, None] - 1) * (pick.random(40) < 0.5) for _ in range(2))
    labels = np.where(np.arange(4000) < 60, good, -1)

    def right(rounds):
        judges = quality.co_train(views, labels, rounds)
        scores = np.column_stack([quality.logistic.logit(v, w) for v, w in zip(views, (judges.text, judges.page))])
        both = quality.logistic.logit(scores, judges.both)
        return [((s > 0) == good)[60:].mean() for s in (*scores.T, both)]

    alone, taught = right(0), right(5)
    assert all(after > before + 0.02 for before, after in zip(alone, taught))


def test_quality_of_held_out_documents(spark):
    pick = random.Random(4)
    words = "a river runs through quiet fields towards some distant town".split()
    good = [" ".join(pick.choices(words, k=40)) + "." for _ in range(150)]
    bad = [" ".join(w + "###" for w in t.split()) for t in good]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, "", " "])
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)] + [(3, None), (777, 1)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert len(scored) == 303
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 0) for r in scored if 200 <= r.doc_id < 300)


def test_a_text_longer_than_a_slice_is_read_whole(spark):
    body = " ".join(f"word{k}" for k in range(700_000))  # over 7 MB
    docs = documents(spark, [body + "\nthe very last line of it", "the very last line of it", body + "\nother end"])
    cut = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert (cut[1], cut[2]) == ("", "other end")
    assert [r.component_id for r in neardup.near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1, 0]
    windows = packing.pack_documents(docs.where("doc_id = 0"), TOKENIZER).selectExpr("sum(n_tokens)", "max(pieces[0].doc_tokens)").first()
    assert windows[0] == windows[1] > 700_000


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = documents(spark, [])
    wavelet.write_token_files(none, TOKENIZER, str(tmp_path / "ids"))
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    judges = quality.learn_quality(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    for result in (wavelet.read_token_files(spark, str(tmp_path / "ids")), warc.read_archives(spark, str(tmp_path / "warc")),
                   quality.score_quality(none, judges), neardup.near_duplicates(none)):
        assert result.count() == 0
    assert [r.quality_score for r in quality.score_quality(documents(spark, ["some text", None]), judges).collect()] == [0.5, 0.5]
