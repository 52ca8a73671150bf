"""Operators on documents against plain definitions, on small rows that are made up for these tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetload.llm import language_model
from fleetload.llm.byte_bpe import ByteBpe, encode_documents, ranks_of_lines, text_parts
from fleetload.llm.jaccard import near_duplicate_groups
from fleetload.llm.language import identify_languages
from fleetload.llm.language_model import score_documents
from fleetload.llm.packing import SPLIT_PATTERN, fast_encoder, pack_documents, packing_plan
from fleetload.llm.passages import chain_matches, repeated_passages, without_passages
from fleetload.llm.queries import tokenizer_file
from fleetload.llm.shards import interleaved_shards
from fleetload.llm.sketches import edited_fingerprints
from fleetload.llm.tables import staged
from fleetload.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars int, `row` int, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def make(spark, texts: list, ids: list | None = None):
    """Documents with extra columns whose names operators might use themselves."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame(
        [(i, t, "en", None if i == 1 else f"s{(i or 0) % 3}", len(t or ""), 7, "x") for i, t in zip(ids, texts, strict=True)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated texts and rows, and a very long text."""
    base = " ".join(words(80, 1))
    texts = [base, None, "", "  \n", "One.", base, base + " end", "Ünï <|endoftext|> 日本  x", " ".join(words(30_000, 2)), base]
    return make(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 8, 0]), texts


def plain(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_split_only_at_ascii_blanks():
    assert len(word_hashes("a b\tC\x0bd\x1ce")) == len(plain("a b\tC\x0bd\x1ce")) == 3
    assert list(word_hashes("Ab ab")) == [word_hashes("ab")[0]] * 2


def test_byte_bpe_equals_library_on_random_texts():
    ranks = ranks_of_lines(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    own, other = ByteBpe(ranks), tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    signs = [" ", "  ", "\n", "\t", "'s", "'re", "'ll", "'", "a", "Bc", "é", "日本", "12", "½", "!?", "　", "\xa0", "😀"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(5000)] + ["x" * 3000]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    long = " ".join(words(120_000, 5))
    assert np.concatenate([own.encode(p)[0] for _, p in text_parts([long])]).tolist() == other.encode_ordinary(long)


def test_encoding_of_odd_documents(spark, odd):
    docs, texts = odd
    rows = encode_documents(docs, ranks_of_lines(tokenizer_file("byte_bpe_multi_50k.tiktoken"))).collect()
    assert len(rows) == len(texts)
    assert sorted(r.decoded_sha256 for r in rows) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for t in texts)
    assert all((r.n_tokens == 0) == (r.doc_id in (1, 2)) for r in rows)


def test_packing_plan_wastes_little_and_never_overfills():
    draw = random.Random(6)
    counts = Counter(min(1024, int(draw.expovariate(1 / 300)) + 1) for _ in range(20_000))
    filled = Counter()
    for r in packing_plan(dict(counts), 1024).itertuples():
        for i in range(r.count):
            assert filled[r.sequence + i // r.each] == r.offset + i % r.each * r.length
            filled[r.sequence + i // r.each] += r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= 1.01 * sum(k * v for k, v in counts.items()) / 1024 + 1


def test_packed_pieces_cover_all_documents(spark, odd):
    docs, texts = odd
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    exact = Tokenizer.from_str(definition)
    exact.encode_special_tokens = True
    assert all(fast_encoder(definition).encode_ordinary(t or "") == exact.encode(t or "", add_special_tokens=False).ids for t in texts)
    rows = pack_documents(docs, definition).toPandas()
    assert rows["length"].sum() == sum(len(exact.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024
    long = rows[rows.doc_id == 8].sort_values("piece")
    assert (long["length"][1:] == 1024).all() and long["start"].tolist() == [0, *long["length"].cumsum()[:-1]]
    assert rows[rows.doc_id == 1].ids_crc32.tolist() == [zlib.crc32(b"\x02\0\0\0")]


def test_near_duplicates_equal_brute_force(spark, odd):
    draw, texts = random.Random(7), []
    for family in range(12):
        base = words(60 + 10 * family, 100 + family)
        for _ in range(12):  # edits on either side of the threshold
            own = list(base)
            for _ in range(draw.randint(0, 5)):
                own[draw.randrange(len(own))] = "edit" + str(draw.random())
            texts.append(" ".join(own).title())
    texts += odd[1]
    sets = []
    for text in texts:
        w = plain(text)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(make(spark, texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_large_regions_split_into_rings_find_the_same_groups(spark, monkeypatch):
    base, draw = words(60, 9), random.Random(9)
    texts = []
    for _ in range(60):
        own = list(base)
        for _ in range(draw.randint(0, 4)):
            own[draw.randrange(60)] = "edit" + str(draw.random())
        texts.append(" ".join(own))
    whole = sorted(near_duplicate_groups(make(spark, texts)).collect())
    monkeypatch.setattr("fleetload.llm.jaccard.REGION_LIMIT", 7)
    assert sorted(near_duplicate_groups(make(spark, texts)).collect()) == whole


def test_rows_without_id_link_others(spark, monkeypatch):
    base = words(64, 70)
    chain = [" ".join(base[i : i + 50]) for i in (0, 4, 8)]  # each links to the next only
    ids = [1, None, 3]
    for limit in (512, 2):
        monkeypatch.setattr("fleetload.llm.jaccard.REGION_LIMIT", limit)
        found = near_duplicate_groups(make(spark, chain, ids)).collect()
        assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (3, 1)]


def test_short_texts_link_through_their_only_common_part(spark):
    text = words(9, 366)  # the four common runs fall into one part
    found = near_duplicate_groups(make(spark, [" ".join(text), " ".join(text[:8])])).collect()
    assert [r.component_id for r in found] == [0, 0]


def test_repeated_passages_are_found_and_cut(spark):
    shared, own = words(70, 20), [words(90, s) for s in (21, 22, 23, 24)]
    edited = list(shared)
    edited[35] = "other"
    texts = [" ".join(own[0] + shared), " ".join(own[1][:40] + shared + own[1][40:]), " ".join(own[2]),
             " ".join(edited + own[3]), None, ""]
    docs = make(spark, texts)
    spans = {r.doc_id: (r.start_word, r.end_word, r.first_doc_id) for r in repeated_passages(docs).collect()}
    assert spans == {1: (40, 110, 0), 3: (0, 70, 0)}
    left = without_passages(docs, repeated_passages(docs))
    assert left.columns == docs.columns
    text = {r.doc_id: r.text for r in left.collect()}
    assert [text[i] for i in (0, 2, 4, 5)] == [texts[i] for i in (0, 2, 4, 5)]
    assert plain(text[1]) == own[1] and plain(text[3]) == own[3]


def test_passages_are_cut_once_for_all_uses_of_a_text(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7)], "doc_id long, text string, n_chars int")
    spans = spark.createDataFrame([(1, 1, 3)], "doc_id long, start_word long, end_word long")
    found = without_passages(docs, spans).where(F.col("text").rlike(r"\S"))
    assert [tuple(x) for x in found.collect()] == [(1, "a  d", 4)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("BatchEvalPython") == 1


def test_chains_keep_order_in_both_texts():
    chains = chain_matches([0, 10, 20, 30], [100, 110, 5, 130], 6, 0.05)
    assert sorted(map(tuple, chains)) == [(0, 1, 3), (2,)]


def test_fingerprints_compare_edited_and_next_text(spark, odd):
    docs, texts = odd
    rows = edited_fingerprints(docs).collect()
    order = sorted((i, t or "") for i, t in zip([0, 1, 2, 3, 4, 5, 6, 7, 8, 0], texts, strict=True))
    edited = sorted(hashlib.sha256((a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()).hexdigest()
                    for (_, a), (_, b) in zip(order, order[1:] + order[:1], strict=True))
    assert sorted(r.edited_sha256 for r in rows) == edited
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[0] == prints[5] != prints[6]
    near = {r.doc_id: r.near_next for r in rows}
    assert near[5] > 0.8 and near[7] == 0 and near[1] == 1  # one word more; nothing shared; both empty


def test_shards_match_the_mixture(spark):
    docs = make(spark, ["t"] * 203)
    rows = interleaved_shards(docs, 8).toPandas()
    counts = rows.groupby("shard").slot.agg(["count", "min", "max"])
    assert counts["count"].max() - counts["count"].min() <= 1 and len(rows) == 203
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    mixture = rows[rows.source.notna()].groupby(["source", "shard"]).size()
    assert mixture.groupby("source").agg(lambda x: x.max() - x.min()).max() <= 2


def test_scores_follow_the_definition_and_beat_word_frequencies(spark):
    draw = random.Random(30)
    texts = [" ".join(f"{a} of" for a in draw.choices(["Left", "right", "x" + str(i)], k=40)) for i in range(80)] + [None, ""]
    rows = score_documents(make(spark, texts), F.col("doc_id") % 4 == 2).collect()
    tokens = {i: [*plain(t), None] for i, t in enumerate(texts)}
    seen = Counter(w for i, t in tokens.items() if i % 4 != 2 for w in t)
    total = sum(seen.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 4 == 2, len(own), total)
        assert r.n_known == sum(seen[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10


def test_rare_pairs_and_triples_count(spark):
    texts = [" ".join(words(3000, 60 + i)) for i in range(40)]
    phrases = [words(8, 200 + i) for i in range(400)]
    for i in range(40):  # each phrase is in two or three of the training texts
        texts[i] += " " + " ".join(" ".join(phrases[(10 * i + j) % 400]) for j in range(25))
    texts += [" ".join(w for p in phrases for w in p), " ".join(p[i] for i in range(8) for p in phrases)]
    ordered, mixed = (r for r in score_documents(make(spark, texts), F.col("doc_id") >= 40).orderBy("doc_id").collect() if r.held_out)
    assert ordered.base_score == pytest.approx(mixed.base_score)
    assert ordered.score > ordered.base_score + 1000 and ordered.score > mixed.score + 1000


def test_counts_of_tokens_stay_small(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(language_model, "staged", lambda *x, **y: tables.append(staged(*x, **y)) or tables[-1])
    texts = ["one two three four " * 5000, "five six " * 5000]
    assert [r.n_tokens for r in score_documents(make(spark, texts), F.lit(False)).orderBy("n_tokens").collect()] == [10001, 20001]
    assert tables[0].toArrow().nbytes < 3 * 30002


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "uvwxy", "cc": "klmno"}
    draw = random.Random(40)
    text = lambda code, n: " ".join("".join(draw.choices(letters[code], k=4)) for _ in range(n))
    labelled = spark.createDataFrame([(text(c, 50), c) for c in letters for _ in range(40)], "text string, language string")
    cases = [(text("aa", 20), "bb", "aa"), (text("bb", 20), None, "bb"), ("q", "cc", "cc"), ("123 !!", "aa", None), (None, "aa", None)]
    rows = [(i, t, d, None, "h.example") for i, (t, d, _) in enumerate(cases)] + [
        (100 + i, text(c, 20), c, c, f"{c}.example") for i in range(30) for c in letters]
    rows = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: r for r in identify_languages(rows, labelled).collect() if r.doc_id < 100}
    assert [found[i].language for i in range(5)] == [x[2] for x in cases]
    assert [found[i].accepted for i in range(5)] == [True, True, True, False, False]


def test_empty_tables(spark):
    docs = make(spark, [])
    definition, lines = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    results = [encode_documents(docs, ranks_of_lines(lines)), pack_documents(docs, definition), near_duplicate_groups(docs),
               repeated_passages(docs), edited_fingerprints(docs), interleaved_shards(docs), score_documents(docs, F.lit(False))]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    import corpus_pipeline

    assert "TOKENIZER_DIR" in os.environ
    base = words(90, 50)
    texts = [" ".join(base), " ".join([*base, "more"]), " ".join(words(90, 51)), None, "123", " ".join(words(60, 52))]
    docs = make(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept
    assert sorted(r.doc_id for r in docs.collect()) == [0, 2, 5]


def test_column_of_blanks_has_no_words():
    assert len(word_hashes(None)) == len(word_hashes(" \n")) == 0 and pa.array([None]).null_count == 1


def test_pipeline_judges_rows_not_ids(spark, tmp_path):
    """Ids that recur with another text, repeated rows, rows without id, and extra columns with clashing names."""
    import corpus_pipeline

    a, b, c = (words(90, s) for s in (60, 61, 62))
    rows = [(1, a), (1, b), (1, [*b, "more"]), (2, c), (2, c), (3, [*a, "end"]), (None, [*c, "end"]), (None, words(70, 63)), (4, [])]
    docs = spark.createDataFrame([(i, " ".join(t), "EN", "s", len(t), "own", "x", 5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, language string, digest string, row_key int")
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert known.columns == docs.columns
    assert sorted(r.text for r in known.collect()) == sorted(" ".join(t) for _, t in rows if t)
    assert {(r.lang, r.language, r.digest, r.row_key) for r in known.collect()} == {("en", "own", "x", 5)}
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert [x for x in texts if x[0] != 1] == [(0, " ".join(words(70, 63))), (2, " ".join(c)), (4, "")]
    assert len(texts) == 5 and (1, " ".join(a)) in texts  # one of both near copies under id 1 stays as well
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, docs.limit(0), str(tmp_path)).collect()


def test_staged_steps_hand_over_few_rows_at_a_time(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = spark.range(5_000, numPartitions=1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [x.num_rows]}) for x in batches), "n long")
    sizes = [x.n for x in staged(sizes, "batch-sizes").collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 1_000
    assert spark.conf.get(setting) == before


def test_keys_of_a_chunk_take_little_memory():
    draw = random.Random(5)
    texts = [" ".join(str(draw.randrange(50_000)) for _ in range(2_000)) for _ in range(200)]
    packed = pa.table({"packed": pa.array([zstandard.compress(x.encode()) for x in texts], pa.binary())})
    tracemalloc.start()
    words, grams, number, at = language_model._grams(packed, 40)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert number.shape == (3, 200 * 2_001) and len(words) + len(grams) == number.max() + 1
    assert peak < 110 * at[-1]
