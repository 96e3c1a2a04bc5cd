"""Token counts, packing, languages, toxicity, repeated passages and test passages, on made-up rows."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import edited, prose, sentence
from velostar.llm import decontamination, jobs, language, packing, repeated_spans, token_counts, toxicity

RNG = random.Random(12)


def test_token_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    texts = [None, "", " \n", "It's 42!!", "ΟΔΟΣ Σ.", "a<|startoftext|>b<|endoftext|>", "İstanbul ﬁ é", "漢字 かな 👩‍👧", "x\x85y\x1cz\x00", prose(RNG, 900), "ab" * 5000]
    texts += ["".join(chr(RNG.choice([RNG.randrange(127), RNG.randrange(0x2FF), RNG.randrange(0x300, 0xD7FF)])) for _ in range(25)) for _ in range(200)]
    docs = spark.createDataFrame([(t, i, 5) for i, t in enumerate(texts)], "text string, doc_id long, n_tokens long")
    got = {r.doc_id: r for r in token_counts.token_counts(docs, vocabulary, limit=50).collect()}
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 50), t


def test_packing_keeps_every_token_once(spark):
    lengths = [None, 0, 1, 64, 65, 1000] + [RNG.randrange(1, 90) for _ in range(400)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)] + [(None, 7), (3, 64)], "doc_id long, n long")
    bins = packing.pack_documents(docs, F.col("n"), capacities=(16, 32, 64), fixed=2, attention=512).collect()
    held = sorted((p.id if p.id is not None else -1, p.start + k) for b in bins for p in b.pieces for k in range(p.length))
    want = sorted([(i, k) for i, n in enumerate(lengths) for k in range(n or 0)] + [(-1, k) for k in range(7)] + [(3, k) for k in range(64)])
    assert held == want
    for b in bins:
        assert b.used == sum(p.length for p in b.pieces) and b.capacity == min(c for c in (16, 32, 64) if c >= b.used)
    assert sum(b.used for b in bins) > 0.9 * sum(b.capacity for b in bins)
    assert len({b.bin_id for b in bins}) == len(bins)
    assert packing.pack_documents(docs.limit(0), F.col("n")).count() == 0


def test_documents_are_packed_by_their_tokens(spark, scratch):
    # The long text has more bytes than the longest sequence has room for, but fewer tokens.
    texts = ["the house " * 2000, "It's 42!!", "漢字 かな", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [(i, 0, len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts) if t]
    packed = jobs.packed_sequences(spark, scratch)
    assert sorted((p.id, p.start, p.length) for b in packed.collect() for p in b.pieces) == want
    # A task needs one Python worker for both steps.
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_languages_are_told_apart(spark):
    def text(letters):
        return " ".join("".join(RNG.choice(letters) for _ in range(RNG.randint(2, 6))) for _ in range(60))

    rows = [(i, text("aeioubdk" if i % 2 else "aeiourst"), "xx" if i % 2 else "yy") for i in range(60)]
    rows += [(90, None, "xx"), (91, "42 !", None), (92, "", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.filter("doc_id < 30 or doc_id >= 90"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, profiles, F.col("text")).collect()}
    assert all(got[i][0] == lang and 0 < got[i][1] <= 1 for i, _, lang in rows[:60])
    assert [got[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3
    nothing = language.learn_profiles(docs.limit(0))
    assert language.identify(docs, nothing, F.col("text")).select("lang_pred").distinct().collect() == [("und",)]


def test_toxic_words_are_learned(spark):
    # "zzfoo" and "zzbar" stand for insults.
    rows = [(i, edited(RNG, prose(RNG, 80), 3) + (RNG.choice([" zzfoo.", " ZZBAR!"]) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.filter("doc_id < 200"), F.col("toxic"), F.col("doc_id"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(y) for i, _, y in rows[200:])
    assert 0 <= got[900] == got[901] < 0.7
    nothing = toxicity.fit(docs.limit(0), F.col("toxic"), F.col("doc_id"))
    assert {r.score for r in toxicity.score(docs.limit(3), nothing).collect()} == {0.5}


def test_passages_shared_by_texts_stay_once(spark):
    passage = " ".join(sentence(RNG, n) for n in (12, 18, 9, 15))
    own = [prose(RNG, 120) for _ in range(6)]
    texts = [own[0] + "\n" + passage, own[1] + " " + passage + " " + own[2], passage.replace(" ", " \t"), own[3], None, "", own[4] + " " + passage + " " + passage, own[5][:-1] + " " + passage]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, passage, 1)], "doc_id long, text string, n_removed int")
    got = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs).collect()}
    assert [got[i].text for i in (0, 3, 4, 5, None)] == [texts[0], own[3], None, "", passage]
    assert got[1].text == own[1] + " " + own[2] and got[2].text == "" and got[6].text == own[4] + " "
    assert got[1].n_removed == len(passage) + 1 == sum(s.stop - s.start for s in got[1].removed)
    # Pasted into the middle of a sentence: that one isn't the passage's own and stays whole.
    assert got[7].text == own[5][:-1] + " " + passage[: passage.index(".") + 2]
    assert repeated_spans.without_repeated_spans(docs.limit(0)).count() == 0


def _without_repeats(texts):
    """Sentences, as tuples of words, that stay when every run of at least two sentences and eight words is compared."""
    split = [[tuple(re.findall("[a-z0-9]+", s.lower())) for s in re.split(r"(?<=[.!?])[\"')\]]{0,2}\s+|\n", t)] for t in texts]
    split = [[s for s in t if s] for t in split]
    seen, left = set(), []
    for t in split:
        runs = [(a, b) for a in range(len(t)) for b in range(a + 2, len(t) + 1) if sum(map(len, t[a:b])) >= 8]
        gone, own = set(), set()
        for a, b in runs:
            key = tuple(w for s in t[a:b] for w in s)
            if key in seen or key in own:
                gone |= set(range(a, b))
            own.add(key)
        seen |= own
        left.append([w for i, s in enumerate(t) if i not in gone for w in s])
    return left


def test_repeated_sentences_match_brute_force(spark):
    # Few different sentences, with names and quotes inside, so that runs of all lengths repeat.
    pool = [sentence(RNG, n) for n in (1, 2, 3, 3, 4, 5, 7, 9, 12)] + ["He met Mary in Paris on Monday with Doctor Smith.", 'They said "go (now!)" twice.', "No end"]
    # An unfinished sentence ends with its line, so equal words are always divided alike.
    texts = ["".join((x := RNG.choice(pool)) + ("\n" if x == "No end" else RNG.choice([" ", "\n", "  "])) for _ in range(RNG.randint(1, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs).collect()}
    for i, want in enumerate(_without_repeats(texts)):
        assert re.findall("[a-z0-9]+", got[i].text.lower()) == want, (i, texts[i])
        for span in got[i].removed:
            assert re.search(r"(^|\n|[.!?][\"')\]]{0,2}\s)[^a-zA-Z0-9]*$", texts[i][: span.start]), (texts[i], span)


def test_reordered_test_passages_are_found(spark):
    parts = [sentence(RNG, n) for n in (9, 7, 11, 8)]
    tests = [(1, " ".join(parts)), (2, prose(RNG, 40)), (3, "a b c"), (4, None), (None, prose(RNG, 30))]
    texts = [prose(RNG, 200) + " " + " ".join(reversed(parts)) + " " + prose(RNG, 50), " ".join(parts[:1]) + prose(RNG, 90), "a b c", None, "", tests[1][1].upper(), tests[4][1]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(tests, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(got) == {(0, 1), (5, 2), (6, None)}
    assert got[0, 1].coverage == 1 and sorted(t.n_words for t in got[0, 1].tiles) == [7, 8, 9, 11]
    assert [(t.test_word, t.doc_word, t.n_words) for t in got[5, 2].tiles] == [(0, 0, 40)]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0 == decontamination.contaminated(docs.limit(0), items).count()


def test_usual_numbers_are_found_range_by_range():
    rng = np.random.default_rng(3)
    parts = [np.append(rng.integers(0, 2**31, 500), rng.integers(0, 40, 300)).astype(np.int32) for _ in range(3)] + [np.array([2**31 - 1] * 5, np.int32)]
    numbers, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert toxicity._usual(parts, 5).tolist() == numbers[counts >= 5].tolist()
