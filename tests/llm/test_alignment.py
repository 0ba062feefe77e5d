"""Token alignment against a plain version that encodes whole texts and counts in memory.

All texts are made up for the tests."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from epiflow.llm import alignment, words

TEXTS = [None, "", " ", "one", "a  b", " a", "a ", "\na b\t c", "x ▁y z", "<|endoftext|> a<s> b", "it 's  it's 5 6 7 ..  !! é ß", "　a b",
         "\x85 q \x1c r", "a\x00b c", "é x 🎉", "a " * 50 + "b", "日本 語 ", "one two three", "one two three", "three two " * 3000, "x" * 20_000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(text, first, second, aligner):
    """Groups and links of one text, from two encodings of the whole text."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    cuts = []
    for ids, names in ((a, aligner.first_bytes), (b, aligner.second_bytes)):
        if b"".join(names[i] for i in ids) != (" " + text).encode():
            return 0, 0, [], []
        at, ends = 0, {}
        for place, i in enumerate(ids, 1):
            at += len(names[i])
            ends[at] = place
        cuts.append(ends)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(cuts[0].keys() & cuts[1].keys()):
        n, m = cuts[0][end], cuts[1][end]
        groups.append(",".join(map(str, a[i:n])) + "|" + ",".join(map(str, b[j:m])))
        links.append((b[m - 1], a[n - 1]))
        i, j = n, m
    return len(a), len(b), groups, links


def test_alignment_equals_plain_counting(spark, tmp_path, files, monkeypatch):
    # small runs and merges, so that several are needed
    monkeypatch.setattr(alignment, "RUN_LINKS", 50)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(words, "GROUP_CHARS", 40)
    aligner = alignment.load_aligner(*files)
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows = [(i if i else None, t, 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[-2]], "doc_id long, text string, n_links int")
    texts = [*TEXTS, TEXTS[-2]]
    made = [plain(t, first, second, aligner) if t else (0, 0, [], []) for t in texts]
    counts = Counter(link for *_, links in made for link in links)
    highest = defaultdict(int)
    for (b, _), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = sorted((n, m, len(g), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
                       sha256(";".join(g).encode()).hexdigest() if g else "") for n, m, g, links in made)
    found = alignment.align_documents(docs, aligner, str(tmp_path / "a")).collect()
    assert sorted(tuple(r)[1:] for r in found) == expected
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in [*rows, rows[-2]])
    groups = alignment.with_groups(docs.coalesce(1), aligner).collect()
    assert sorted(r.token_groups for r in groups) == sorted(";".join(g) for _, _, g, _ in made)
    assert made[8] == (0, 0, [], []), "a text with the blank mark of the pieces is not kept"


def test_pair_counts(spark, tmp_path, files):
    aligner = alignment.load_aligner(*files)
    docs = spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string")
    written = alignment.write_runs(docs, aligner, str(tmp_path / "runs"))
    pairs = alignment.pair_counts(alignment.merged_counts(written, str(tmp_path))).collect()
    by_text = {aligner.second_bytes[r.b_id]: (aligner.first_bytes[r.a_id], r.links, r.is_best) for r in pairs}
    assert by_text == {b" one": (b" one", 1, True), b" two": (b" two", 2, True)}


def test_alignment_of_an_empty_table(spark, tmp_path, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, alignment.load_aligner(*files), str(tmp_path / "a")).collect() == []
