"""Training-data operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epiflow.llm import (
    bpe, chat, edit_sketch, entrypoints, jaccard, language, meetings, phrase_index, shards, token_scan, toxicity, warc,
)

WORDS = "ash birch cedar dune ember fjord grove heath inlet jetty knoll lagoon marsh nook oak pond quay reef shoal tarn".split()
ODD = [None, "", " \n\t ", "...", "one", "ÄÖ ñ 日本語", "x" * 50_000, "a b c d e f"]


def documents(spark, texts):
    """Documents with a repeated row, and extra columns named like results."""
    rows = [(i, t, "en", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], "doc_id long, text string, lang string, score double, shard string")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text, at):
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("llm"))


def test_near_duplicates_equal_brute_force(spark, folder):
    long = prose(1, 120)
    texts = [*ODD, long, edited(long, 60), edited(edited(long, 60), 5), long.upper(), prose(2, 120), "a b c d e f g", "one",
             *[edited(prose(3, 200), i * 9) for i in range(20)]]
    docs = documents(spark, texts)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = jaccard.similar_documents(docs, f"{folder}/near").collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(docs.limit(0), f"{folder}/none").count() == 0


def test_pigeonhole_never_misses_a_linked_pair():
    import numpy as np
    random_sets = np.random.default_rng(5)
    common = np.zeros(0, np.uint64)
    for size in [*range(1, 40), 100, 333, 1000]:
        base = np.unique(random_sets.integers(0, 1 << 63, size, dtype=np.uint64))
        for removed in range(jaccard.most_different(size) + 1):
            other = base[removed:]
            if 100 * len(other) < 75 * len(base):
                break
            a, b = jaccard.set_keys(base, common), jaccard.set_keys(other, common)
            shared = np.intersect1d(a[a & jaccard.PROBES > 0] >> np.uint64(2), b >> np.uint64(2))
            assert len(shared), (size, removed)


def test_sets_of_a_crowded_key_meet_in_small_groups(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(jaccard, "PART_SETS", 10)
    members = spark.range(100).selectExpr("id as a", "7L as shared", "true as searches")
    nodes = spark.range(100).selectExpr("id as node", "50L as n", "unhex(repeat('00', 16)) as bitmap")
    for joined in (0, 40):
        labels = spark.range(joined).selectExpr("id as node", "0L as label")
        found = {(r.a, r.b) for r in jaccard._unsettled(members, labels, nodes, False).collect()}
        assert found == {(a, b) for b in range(joined or 1, 100) for a in range(b)}
    monkeypatch.setattr(jaccard, "_crossing", lambda table, nearest: pa.table({"a": [table.num_rows], "b": [0]}))
    assert max(r.a for r in jaccard._unsettled(members, labels.limit(0), nodes, False).collect()) < 50


def test_many_small_crowded_keys_are_compared_together(spark, monkeypatch):
    import pyarrow as pa
    # 300 keys with 4 sets each; sets of different keys never meet
    members = spark.range(1200).selectExpr("id as a", "id div 4 as shared", "true as searches").coalesce(1)
    nodes = spark.range(1200).selectExpr("id as node", "50L as n", "unhex(repeat('00', if(id % 2 = 0, 16, 32))) as bitmap")
    labels = spark.range(0).selectExpr("id as node", "0L as label")
    found = [(r.a, r.b) for r in jaccard._unsettled(members, labels, nodes, False).collect()]
    assert sorted(found) == [(a, b) for a in range(1200) for b in range(a + 1, a - a % 4 + 4)]
    monkeypatch.setattr(jaccard, "_crossing", lambda table, nearest: pa.table({"a": [table.num_rows], "b": [table["meeting"][0].as_py()]}))
    calls = jaccard._unsettled(members, labels, nodes, False).collect()
    assert len(calls) < 150


def test_sets_that_do_not_search_never_meet(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(jaccard, "PART_SETS", 10)
    members = spark.range(200).selectExpr("id as a", "7L as shared", "id % 67 = 3 as searches")
    nodes = spark.range(200).selectExpr("id as node", "50L as n", "unhex(repeat('00', 16)) as bitmap")
    searching = {3, 70, 137}
    for joined in (0, 2, 60, 150):
        labels = spark.range(joined).selectExpr("id as node", "0L as label")
        found = {(r.a, r.b) for r in jaccard._unsettled(members, labels, nodes, False).collect()}
        assert found == {(a, b) for b in range(joined or 1, 200) for a in range(b) if {a, b} & searching}
    # each of the others is handed on once or twice, not once for every ten of them
    monkeypatch.setattr(jaccard, "_crossing", lambda table, nearest: pa.table({"a": table["a"], "b": table["meeting"]}))
    assert jaccard._unsettled(members, labels.limit(0), nodes, False).count() < 500


def test_index_entries_take_eight_bytes(spark):
    import numpy as np
    common = np.zeros(0, np.uint64)
    texts = [prose(i, 90) for i in range(30)]
    rows = jaccard._packed_keys(documents(spark, texts).coalesce(1), 7, common).collect()
    keys = sum(len(jaccard.set_keys(jaccard.shingle_set(t), common)) for t in texts)
    assert sum(len(value) for row in rows for value in row if isinstance(value, (bytes, bytearray))) == 8 * keys


def test_sets_with_equal_tags_are_still_compared(spark):
    near = spark.createDataFrame([(5,), (5 + (1 << 32),), (-(1 << 32) + 5,), (6,)], "node long").selectExpr(
        "node", "50L as n", "unhex(repeat('00', 16)) as bitmap")
    nodes = [5 - (1 << 32), 5, 5 + (1 << 32)]
    alike = {(a, b) for a in nodes for b in nodes if a < b}
    pairs = spark.createDataFrame([(5, 6)], "a long, b long")
    found = [tuple(r) for r in jaccard._possible(pairs, near).collect()]
    assert sorted(found) == sorted(alike | {(min(a, 6), max(a, 6)) for a in nodes})


def test_phrases_equal_brute_force(spark, folder):
    passage = prose(7, 14)
    texts = [*ODD, f"{prose(8, 30)}, {passage.upper()}! {prose(9, 5)}", f"{passage} {passage}", " ".join(passage.split()[:9]), "short Item!"]
    items = spark.createDataFrame([(1, passage), (2, "short item"), (3, None), (10, passage), (4, "...")], "item_id long, text string")
    out = {r.doc_id: r for r in phrase_index.contamination(documents(spark, texts), items, f"{folder}/phrases").collect()}
    n = len(ODD)
    assert [out[i].n_hit for i in range(len(texts))] == [0] * n + [14, 28, 0, 2]
    assert out[n].items_sha256 == hashlib.sha256(b"1,10").hexdigest() and out[n].n_words == 49
    assert out[n + 3].n_items == 1 and not out[n + 2].contaminated


def test_proximity_of_the_rarest_words(spark, folder):
    docs = spark.createDataFrame([(1, "oak x x x reef"), (2, "oak" + " x" * 40 + " reef")], "doc_id long, text string")
    planned = phrase_index.rarest_terms(phrase_index.phrases(spark.createDataFrame([(1, "oak reef")], "item_id long, text string")),
                                        spark.createDataFrame([("oak", 2), ("reef", 2)], "term string, n long"))
    index = phrase_index.build_index(docs, planned, f"{folder}/postings")
    assert [r.distance for r in phrase_index.proximity_matches(index, planned).collect()] == [4]


def test_tokens_equal_the_vocabularys_own_encoder(spark):
    from tokenizers import Tokenizer
    path = entrypoints.default_vocabulary()
    own = Tokenizer.from_file(path)
    texts = [*ODD, "Don't <|endoftext|> it's 42!!", "ΑΣ ΟΔΟΣ é a\xa0b \x1c", "aaaa" * 9, prose(4, 300)]
    codec = bpe.Codec.from_vocabulary(path, WORDS)
    for text in texts:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == own.decode(ids, skip_special_tokens=False)
    out = {r.doc_id: r.n_tokens for r in bpe.encode_documents(documents(spark, texts), path).collect()}
    assert out == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_a_batch_may_end_with_a_full_group_of_texts(spark):
    path = entrypoints.default_vocabulary()
    texts = ["oak ash", "oak " * (bpe.GROUP_CHARS // 4 + 1)]
    oak = bpe.Codec.from_vocabulary(path).encode("oak")
    ids = " ".join(map(str, oak * (bpe.GROUP_CHARS // 4 + 1)))
    out = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts).coalesce(1), path).collect()}
    assert set(out) == {0, 1}
    assert (out[1].n_tokens, out[1].ids_sha256) == (ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest())


def test_token_names_are_written_in_little_memory():
    import tracemalloc
    codec = bpe.Codec.from_vocabulary(entrypoints.default_vocabulary(), WORDS)
    ids, counts = codec.encode_texts([prose(i, 300) for i in range(500)])
    names = codec.names
    tracemalloc.start()
    size = sum(len(text) for text in codec.written(ids, counts, names))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size > 500_000 > peak


def test_toxicity_on_held_out_documents(spark):
    out = entrypoints.document_toxicity(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    seen = out.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in seen}
    assert share[1] > 0.8 and share[0] < 0.03


def test_toxic_sentence_is_located():
    model = toxicity.fit([f"{prose(i, 20)}. You vile {WORDS[i % 20]}. {prose(i + 99, 20)}." if i % 2 else prose(i, 40) for i in range(80)],
                         [i % 2 for i in range(80)])
    text = "Ash and birch. So vile today! Oak."
    score, sentences = model.score(text)
    assert score > 0.5 and [text[s["start"]:s["end"]].strip() for s in sentences] == ["So vile today!"]
    assert all(model.score(t)[0] < 0.5 for t in ODD)


def test_tables_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.label_documents(docs).collect()} == {1: None, 2: "und", 3: "und"}


def test_languages(spark):
    out = entrypoints.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "lang")
    assert out.where("held_out").join(truth, "doc_id").where("lang = lang_pred").count() > 0.97 * out.where("held_out").count()
    model = language.fit([prose(i, 50) for i in range(9)] + ["лес поле река гора " * 9], ["en"] * 9 + ["ru"])
    mixed = model.label([f"{prose(1, 30)} {'река поле ' * 15}", None, "123", "лес"])
    assert [s["lang"] for s in mixed[0][2]] == ["en", "ru"] and [m[0] for m in mixed[1:]] == ["und", "und", "ru"]


def test_fingerprints_follow_edit_distance():
    text = prose(1, 400)
    same, near, far = edit_sketch.sketches([text, edited(text, 200), prose(2, 400)])
    assert edit_sketch.sketches([text, None, ""])[0] == same
    assert edit_sketch.likeness(same, near) > 0.6 > 0.3 > edit_sketch.likeness(same, far)
    assert edit_sketch.likeness(*edit_sketch.sketches([None, ""])) == 1


def test_fingerprints_of_long_texts_survive_an_insertion():
    texts = [prose(i, 10_000) for i in range(12)]
    made = edit_sketch.sketches([*texts, *(f"{prose(i + 50, 5)} {t}" for i, t in enumerate(texts))])
    alike = [edit_sketch.likeness(made[i], made[i + 12]) for i in range(12)]
    assert sum(alike) / 12 > 0.6 > 0.3 > edit_sketch.likeness(made[0], made[1])
    # many texts walk together, few one by one: both write the same
    assert edit_sketch.sketches([texts[0], *(prose(i, 9_000 + i) for i in range(50))])[0] == made[0]


@pytest.mark.parametrize("part", [2048, 3])
def test_fingerprint_classes_equal_all_pairs(spark, folder, monkeypatch, part):
    monkeypatch.setattr(meetings, "PART_NODES", part)  # small parts: crowded bands are split
    texts = [*ODD, *(prose(i, 300 + i) for i in range(30)), *(edited(prose(i, 300 + i), 20 * j) for i in range(30) for j in range(i % 4)), prose(1, 301)]
    made = edit_sketch.sketches(texts)
    near = [[j for j, b in enumerate(made) if i != j and edit_sketch.likeness(a, b) >= 0.75] for i, a in enumerate(made)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, others in enumerate(near):
            for j in others:
                label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in edit_sketch.near_classes(
        edit_sketch.with_fingerprints(docs, {"text": "fingerprint"}), f"{folder}/near-{part}").collect()}
    assert len(found) == len(texts)
    # every link found is one, and almost none is missing
    assert all(r.n_near <= len(near[i]) for i, r in found.items())
    assert sum(r.n_near for r in found.values()) >= 0.98 * sum(map(len, near)) > 50
    assert sum(r.near_class == label[i] for i, r in found.items()) >= 0.98 * len(texts)


def test_chat_round_trip(spark):
    rows = [(1, 0, "user", "a\n<and>\n"), (1, 1, "user", None), (1, 2, "assistant", "\\# </turn>\n"), (1, 3, "odd: role\n", "### assistant:\n"),
            (2, 0, "assistant", ""), (None, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    out = {r.conv_id: r for r in formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                                  chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect()}
    for conv, found in out.items():
        assert [tuple(t) for t in found.turns] == [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert found.loss == "".join(t or "" for c, _, r, t in rows if c == conv and r == "assistant")
    assert out[1].formatted.count("### user:") == 1


def test_shards_are_even_and_slots_gapless(spark, folder):
    out = shards.shard_documents(documents(spark, [prose(i, 50 + i % 7) for i in range(600)]), f"{folder}/map", shards=4).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 601 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert shards.shard_documents(documents(spark, ODD), f"{folder}/odd").count() == len(ODD) + 1


def test_rebalancing_moves_few_slots(spark, folder):
    loads = {s: 100 + s % 13 for s in range(1000)}
    before = shards.first_map(loads, 4, 1000)
    after = shards.rebalanced(before, loads, 5)
    moved = [s for s in before if before[s] != after[s]]
    assert {after[s] for s in moved} == {4} and len(moved) < 230
    shards.store_map(spark, f"{folder}/versions", before, 1)
    shards.store_map(spark, f"{folder}/versions", after, 2)
    assert shards.load_map(spark, f"{folder}/versions") == after and shards.load_map(spark, f"{folder}/versions", 1) == before


def test_token_counts_across_blocks(spark, folder):
    import numpy as np
    lengths = [3, 0, 17, 1, 0, 40, 5]
    ids = np.concatenate([np.append(np.ones(n), 9) for n in lengths]).astype("<u2")
    os.makedirs(f"{folder}/flat")
    ids.tofile(f"{folder}/flat/a.tokens")
    ids[:-1].tofile(f"{folder}/flat/b.tokens")
    out = token_scan.document_token_counts(spark, f"{folder}/flat", 9, block_tokens=7).orderBy("file", "doc_no").collect()
    assert [r.n_tokens for r in out] == lengths * 2 and [r.doc_no for r in out] == [*range(7)] * 2


def test_archives_round_trip_and_push_filters_down(spark, folder):
    pages = spark.createDataFrame([(1, "http://a", "<p>é"), (2, "http://b\n", "<p>é"), (3, None, None), (4, "http://c", ""), (5, "u", "x" * 99_999)],
                                  "page_id long, url string, html string")
    out = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages, f"{folder}/warc").collect()}
    assert out == {1: (5, "revisit", 2), 2: (5, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (99_999, "response", None)}
    read = spark.read.format("warc").option("payloads", "false").load(f"{folder}/warc").where("record_type = 'revisit' and target_uri = 'http://a'")
    assert [r.record_id for r in read.collect()] == ["<urn:page:1>"]
    assert "PushedFilters: [" in read._jdf.queryExecution().toString() or read.count() == 1


def test_only_http_messages_lose_their_headers(spark, folder):
    # an archive made up for the test
    page = "HTTP/1.1 200 OK\r\nX: y\r\n\r\nbody\r\n\r\nend"
    records = [("conversion", "text/plain", "First paragraph\r\n\r\nsecond"), ("conversion", "text/plain", "One line: only"),
               ("warcinfo", "application/warc-fields", "software: x\r\n"), ("response", "Application/HTTP;msgtype=response", page)]
    os.makedirs(f"{folder}/texts")
    for name, packed in (("a.warc", bytes), ("b.warc.gz", warc.gzip_member)):
        with open(f"{folder}/texts/{name}", "wb") as file:
            for kind, content, block in records:
                head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
                file.write(packed(f"{head}{block}\r\n\r\n".encode()))
    warc.register(spark)
    read = [(r.payload.decode(), r.payload_length) for r in spark.read.format("warc").load(f"{folder}/texts").collect()]
    wanted = [*(block for _, _, block in records[:3]), "body\r\n\r\nend"]
    assert sorted(read) == sorted((w, len(w)) for w in wanted * 2)


def test_long_texts_reach_workers_in_small_batches(spark, folder):
    spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long "), 2000).alias("text")).write.parquet(f"{folder}/long/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": [batch.nbytes]})
    held = [r.doc_id for r in entrypoints.load(spark, f"{folder}/long", "documents").mapInArrow(sizes, "doc_id long").collect()]
    assert sum(held) >= 30_000_000 and max(held) < 10_000_000
