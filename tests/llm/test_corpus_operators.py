"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import huffman, toxicity, web_archives
from ledgerlake.llm.chat_format import conversation_digests
from ledgerlake.llm.mixing import document_rates
from ledgerlake.llm.near_duplicates import HASHES, STEP, banding, decisions, near_duplicates
from ledgerlake.llm.neighbours import nearest_neighbours
from ledgerlake.llm.packing import Pool, fill, pack_documents
from ledgerlake.llm.storage import new_folder
from ledgerlake.llm.text_search import similar_texts
from ledgerlake.llm.token_counts import Vocabulary, token_counts
from ledgerlake.llm.token_files import encode_documents
from ledgerlake.llm.toxicity import toxicity_scores

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dor", "sel", "vit") for c in ("", "s", "en", "ou")]
ODD_TEXTS = [None, "", "  \t\n ", "one", "ein  Wort   mehr ", "a \n b<|endoftext|>", "a <|endoftext|> b <|endoftext|>c  <|endoftext|>", "<|endoftext|>", "één ñ 漢字 🙂", "x" * 30_000]


def _texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(3, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact copies and near copies, with a column whose name the operators use themselves."""
    rng, texts = random.Random(5), _texts(40, 1)
    near = []
    for text in texts[:10]:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    every = ODD_TEXTS + texts + near + texts[:5] * 3
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(every)], "doc_id long, text string, component string")


def _rows(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_near_duplicate_groups_equal_brute_force(docs, monkeypatch):
    sets = {}
    for i, text in _rows(docs).items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for block in (1_000, 2):  # with small blocks, groups are pieced together across them
        monkeypatch.setattr("ledgerlake.llm.near_duplicates.BLOCK", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
        assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"word{i}" for i in range(54)]  # 50 shingles, of which one changed word leaves 45 of 55
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:20], "changed", *words[21:]]))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert near_duplicates(docs).where("kept").count() == 2


@pytest.mark.parametrize("percent", [80, 85])
def test_few_pairs_at_the_threshold_are_missed(percent):
    share, (bands, rows) = percent / 100, banding(percent)
    missed, equal = (1 - share**rows) ** bands, {0: 1.0}
    for enough in decisions(percent):
        after = Counter()
        for n, p in equal.items():
            for k in range(STEP + 1):
                after[n + k] += p * math.comb(STEP, k) * share**k * (1 - share) ** (STEP - k)
        missed += sum(p for n, p in after.items() if n < enough)
        equal = {n: p for n, p in after.items() if n >= enough}
    assert bands * rows <= HASHES and missed < 6e-5


def _encoded(docs, end: int) -> dict[int, bytes]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end], "<u4").tobytes() for i, t in _rows(docs).items()}


def test_token_files_return_every_id_in_order(docs):
    want, start = {}, 0
    for i, ids in sorted(_encoded(docs, 2).items()):
        want[i] = (start, len(ids) // 4, ids)
        start += len(ids) // 4
    assert {r["doc_id"]: (r["start"], r["n_tokens"], bytes(r["ids"])) for r in encode_documents(docs, BPE).collect()} == want


def test_packed_pieces_cover_documents_and_windows(docs):
    ids, windows = _encoded(docs, 0), {}
    pieces = pack_documents(docs, BPE, capacity=64).collect()
    for i, whole in ids.items():
        mine = sorted((r["start"], r["length"], bytes(r["ids"])) for r in pieces if r["doc_id"] == i)
        assert b"".join(p[2] for p in mine) == whole and all(4 * n == len(b) for _, n, b in mine)
    for r in pieces:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_windows_are_filled_as_full_as_any_choice_allows():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 8)))
        reach = {max(counts)}
        rest = list((counts - Counter([max(counts)])).elements())
        for n in rest:
            reach |= {r + n for r in reach if r + n <= 40}
        chosen = fill(40, dict(counts))
        assert sum(n * k for n, k in chosen.items()) == max(reach) and all(k <= counts[n] for n, k in chosen.items())


def test_remainders_that_fit_nowhere_are_cut_to_fill_windows():
    pool, ids = Pool(64, 0), np.arange(40, dtype="<u4").tobytes()
    for doc in range(30):
        pool.add((doc, 0, 40, ids), 40)
    pieces, filled = {}, Counter()
    for doc, start, _, part, sequence, offset in pool.windows(last=True):
        assert offset == filled[sequence]
        filled[sequence] += len(part) // 4
        pieces.setdefault(doc, []).append((start, part))
    assert sorted(filled.values()) == [30 * 40 % 64] + [64] * (30 * 40 // 64)
    assert all(b"".join(p for _, p in sorted(parts)) == ids for parts in pieces.values()) and len(pieces) == 30


@pytest.mark.parametrize("used", [0, 1, 2, 300])
def test_huffman_codes_round_trip_within_their_limit(used):
    counts = np.zeros(500, np.int64)
    counts[7 : 7 + used] = np.minimum(2.0 ** np.arange(used), 2**40).astype(np.int64)
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and (lengths > 0).sum() == used
    assert used < 2 or sum(2.0 ** -int(n) for n in lengths if n) == 1
    for size in (0, 1, 255, 256, 257, 5_000) if used else (0,):
        ids = np.random.default_rng(size).integers(7, 7 + max(1, used), size)
        data, marks = huffman.encode(ids, huffman.canonical_codes(lengths)[0], lengths)
        assert (huffman.Decoder(lengths).decode(data, marks, size) == ids).all()


def test_archives_return_pages_and_share_equal_payloads(spark):
    html = [None, "", "short", "short", "<p>é</p>" * 50, "<p>é</p>" * 50, "<p>é</p>" * 50, "WARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\na b", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, size int")
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in web_archives.archive_pages(pages).collect()}
    digest = [(len(b), hashlib.sha256(b).hexdigest()) for b in ((h or "").encode() for h in html)]
    assert got == {i: (*digest[i], *(("revisit", 4) if i in (5, 6) else ("response", None))) for i in range(len(html))}


def test_records_inside_payloads_are_no_records(spark):
    folder, out, starts = new_folder(spark, "warc-test").removeprefix("file://"), b"", set()
    os.makedirs(folder)
    inner = web_archives._record(999, "http://x", b"inner" * 50, "", None)
    for i in range(60):  # stored without compression, so that the inner records stay visible
        record = zlib.decompress(web_archives._record(i, "u", inner * (i % 4) + bytes([i]), "", None), wbits=31)
        starts.add(len(out))
        packer = zlib.compressobj(0, wbits=31)
        out += packer.compress(record) + packer.flush()
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(out)
    files = spark.createDataFrame([(f"{folder}/a.warc.gz", len(out))], "path string, size long")
    assert {r["entry"] for r in web_archives.entry_points(files, folder, 700).collect()} <= starts
    assert sorted(r["page_id"] for r in web_archives.read_archives(files, folder, 700).collect()) == list(range(60))


def test_chats_survive_their_own_markers(spark):
    # Made-up turns, some of which hold the template's markers.
    tricky = ["\\### Assistant: </turn> ok", "####", "<\\/turn>", "", None, "\\", "two\nlines"]
    rows = [(i, k, role, text) for i, text in enumerate(tricky) for k, role in enumerate(("user", "assistant"))] + [(9, 0, None, "a"), (9, 0, None, "a")]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(t or "" for t in tricky):
        r = got[i]
        assert (r["n_turns"], r["turns_sha256"]) == (2, sha(f"user\n{text}\nassistant\n{text}\n"))
        assert (r["loss_chars"], r["loss_sha256"], r["in_order"]) == (len(text), sha(text), True)
    assert (got[9]["n_turns"], got[9]["in_order"], got[9]["loss_chars"]) == (2, False, 0)


def test_token_counts_equal_unshared_scoring(docs):
    vocabulary = Vocabulary(PIECES)

    def alone(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * vocabulary.byte_score, best[end - 1][1] + size)]
            ways += [(best[b][0] + vocabulary.scores[word[b:end]], best[b][1] + 1) for b in range(max(0, end - 40), end) if word[b:end] in vocabulary.scores]
            best.append(max(ways, key=lambda w: w[0]))
        return best[-1][1]

    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts(docs, PIECES).collect()}
    assert got == {i: (len(t.split()), sum(alone("▁" + w) for w in t.split())) for i, t in _rows(docs).items()}


def test_neighbours_are_found_and_scored_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(40, 24)), 10, axis=0) + 0.4 * rng.normal(size=(400, 24))
    vectors[100:120] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    units, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for q in range(0, 400, 50):
        near = units @ units[q]
        near[q] = -2
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and np.allclose([s for _, _, s in mine], near[[v for _, v, _ in mine]])
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(400), -near.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 40 and {r["query_id"] for r in got} == set(range(0, 400, 50))
    assert sorted(r["vec_id"] for r in got if r["query_id"] == 100) == [101, 102, 103, 104, 105]


@pytest.mark.parametrize("postings", [1_000_000, 1_000])
def test_search_equals_scoring_every_document(docs, monkeypatch, postings):
    monkeypatch.setattr("ledgerlake.llm.text_search.SHARD_POSTINGS", postings)
    texts = {i: Counter(t.lower().split()) for i, t in _rows(docs).items() if i >= len(ODD_TEXTS)}
    got = {}
    for r in similar_texts(docs.where(f"doc_id >= {len(ODD_TEXTS)}"), "doc_id % 20 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    frequency, mean = Counter(w for c in texts.values() for w in c), sum(sum(c.values()) for c in texts.values()) / len(texts)
    idf = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
    queries = [i for i in texts if i % 20 == 0]
    assert max(len(texts[q]) for q in queries) > 25
    for q in queries:
        score = lambda c: sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in sorted(texts[q]) if w in c)
        best = sorted((-round(s, 9), i) for i, c in texts.items() if i != q and (s := score(c)) > 0)[:5]
        assert [(r, i) for r, i, _ in got.get(q, [])] == [(r, i) for r, (_, i) in enumerate(best, 1)]
        assert np.allclose([s for _, _, s in got.get(q, [])], [-s for s, _ in best])


def test_shards_are_sent_documents_but_no_copies_of_queries(docs, monkeypatch):
    def sizes(batches):
        n = sum(len(b) for b in batches)
        yield pa.RecordBatch.from_pydict({"query_id": [TaskContext.get().partitionId()], "doc_ids": [[n]], "scores": [[1.0]]})

    monkeypatch.setattr("ledgerlake.llm.text_search.SHARD_POSTINGS", 100)
    monkeypatch.setattr("ledgerlake.llm.text_search._answers", lambda *_: sizes)
    received = [r["doc_id"] for r in similar_texts(docs, "true").collect()]
    assert len(received) > 10 and sum(received) == docs.where("trim(translate(text, '\t\n', '  ')) <> ''").count()


def _described(text: str, lexicon: dict[str, float]) -> list[float]:
    """The features of one text, worked out word by word."""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    listed = lambda w: max(lexicon.get(e, 0.0) for e in (w, *(w[:n] + "*" for n in toxicity.STEMS if len(w) > n)))
    weights, disguised, mixed, second = [], 0, 0, []
    for i, word in enumerate(words):
        bare = word.lower().strip(".,;:?\"'()[]{}<>|*%&-#")
        is_mixed = bool(regex.search(r"\pL[0-9@$!*._-]+\pL|[0-9@$!]\pL+|\pL[0-9@$]", bare))
        plain = "".join(c for c in bare.translate(toxicity.DISGUISES) if c.isalpha()) if is_mixed else bare
        weights.append(max(listed(bare), listed(plain)))
        disguised += is_mixed and listed(plain) > listed(bare)
        mixed += is_mixed
        second += [i] * (bare in toxicity.SECOND_PERSON)
    hits = [i for i, w in enumerate(weights) if w > 0]
    near = sum(any(abs(i - j) <= toxicity.NEAR_WORDS for j in second) for i in hits)
    n, letters = max(1, len(words)), max(1, len(regex.findall(r"\pL", text)))
    capitals, marks = (len(regex.findall(x, "".join(words))) for x in (r"\p{Lu}", r"[^\pL\pN]"))
    return [
        len(hits) / n, sum(weights) / n, max(weights, default=0.0), len(hits), near / n, disguised / n,
        capitals / letters, marks / letters, mixed / n, math.log1p(len(words)),
    ]


def test_toxicity_features_equal_counting_word_by_word():
    rng, lexicon = random.Random(8), {"idiot": 3.0, "grump*": 1.5, "fool": 2.0}
    # Made-up insults, open and disguised, among second-person words and plain ones.
    parts = ["you", "Your", "idiot", "1d1ot!", "f00l,", "(Fool)", "grumpfen", "GRUMPS", "id.iot", "c3po", "quiet", "Été", "...", "a-b", "漢字"]
    texts = ODD_TEXTS + [" ".join(rng.choices(parts + ["sea"] * 15, k=rng.randint(1, 60))) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    got = pa.Table.from_batches(toxicity._features(lexicon)(iter([batch]))).to_pylist()
    for row, text in zip(got, texts, strict=True):
        assert np.allclose([row[f] for f in toxicity.FEATURES], _described(text or "", lexicon)), text


def test_toxicity_is_learned_and_clean_texts_stay_clean(spark):
    rng, rows = random.Random(2), []
    for i, text in enumerate(_texts(600, 9)):
        toxic = i % 4 == 0
        words = text.split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(("", "en", "ig")))  # a made-up insult
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r for r in toxicity_scores(table.drop("toxic"), table.drop("text")).collect()}
    held = [(got[i]["predicted"], t) for i, _, t in rows if t is not None and got[i]["held_out"]]
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert held and sum(p == t for p, t in held) >= 0.95 * len(held)
    assert {r["score"] for r in toxicity_scores(table, table.where("false")).collect()} == {0.0}


@pytest.mark.parametrize("fold", [1, 2])
def test_labels_of_one_fold_are_enough_for_scores(spark, fold):
    ids = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == fold][:40]
    docs = spark.createDataFrame([(i, "you idiot fool" if i % 2 else "a quiet day at sea") for i in ids], "doc_id long, text string")
    got = toxicity_scores(docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic")).collect()
    assert len(got) == len(ids) and all(0 <= r["score"] <= 1 for r in got)
    if fold == 2:
        assert all(r["predicted"] == r["doc_id"] % 2 for r in got)


def test_stages_drop_pack_and_keep_what_they_should(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i, text in enumerate(_texts(400, 11)):
        insults = " ".join("grumpf" for _ in range(8)) if i % 4 == 0 else ""  # a made-up insult
        rows.append((i, f"{text} {insults}", ("en", "de")[i % 2]))
    rows += [(1000, rows[1][1], "en"), (1001, rows[1][1] + " more", "en"), (1002, None, None), (1, rows[1][1], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("_copies", F.lit(3))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 4 = 0 and doc_id < 1000) as toxic").distinct().write.parquet(f"{tmp_path}/labels.parquet")
    clean = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert len({i for i in range(0, 400, 4)} & clean) <= 5 and len(clean) >= 290
    single = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert single.count(1) == 1 and not {1000, 1001} & set(single) and 1002 in single
    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} == {r[0] for r in rows}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= clean - {1000, 1001} and len({r["doc_id"] for r in packed}) >= 280
    none = docs.where("false")
    assert [stage(spark, none, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0, 0, 0, 0]


def test_mix_meets_its_targets_and_keeps_every_document(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[:40] if i % 4 else WORDS[40:], k=30)), "a" if i % 4 else "b") for i in range(400)] + [(900, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = document_rates(table.drop("domain"), table, {"a": 0.5, "b": 0.5}).collect()
    totals = [sum(r["tokens"] * r["p"][k] * r["rate"] for r in got) for k in (0, 1)]
    assert len(got) == len(rows) and totals[0] == pytest.approx(totals[1], rel=0.01) and min(r["copies"] for r in got) >= 1
    # The nearest rates to 1 that meet the targets, solved directly: 1 - p * x, scaled until the lowest is 1.
    tokens, p, rates = (np.array([r[c] for r in got]) for c in ("tokens", "p", "rate"))
    now = tokens @ p
    x = np.linalg.solve((p * tokens[:, None]).T @ p, now - max(now) * np.ones(2))
    assert np.allclose(rates, (1 - p @ x) / min(1 - x), rtol=0.01)
    assert {r["rate"] for r in document_rates(table, table.where("false"), {}).collect()} == {1.0}


def test_domains_without_a_weight_cost_no_other_documents(spark):
    rng, parts = random.Random(6), {"en": WORDS[:30], "de": WORDS[30:55], "pt": WORDS[55:]}
    rows = [(i, " ".join(rng.choices(parts[lang], k=30)), lang) for i, lang in enumerate(("en", "en", "de", "pt") * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = document_rates(table, table.withColumnRenamed("lang", "domain"), {"en": 0.5, "de": 0.5}).collect()
    assert min(r["copies"] for r in got if r["domain"] != "pt") >= 1 and max(r["copies"] for r in got if r["domain"] == "pt") == 0
    assert corpus_pipeline.mix_to_weights(spark, table, "").select("doc_id").distinct().count() == len(rows)


def test_empty_tables_give_empty_results(spark, docs):
    none, vectors = docs.where("false"), spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates(none), encode_documents(none, BPE), pack_documents(none, BPE), token_counts(none, PIECES), toxicity_scores(none, labels),
        similar_texts(none, "true"), nearest_neighbours(vectors, "true"), web_archives.archive_pages(pages), conversation_digests(chats),
        document_rates(none, none.withColumnRenamed("component", "domain"), {"x": 1.0}),
    ]
    assert [r.count() for r in results] == [0] * len(results)
