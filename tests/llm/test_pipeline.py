import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import edited, prose, sentence


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    # "zzfoo" stands for an insult.
    test = prose(rng, 40)
    near = prose(rng, 200)
    line = sentence(rng, 12)
    texts = {i: prose(rng, 60) + (" zzfoo." if i % 4 == 0 else "") for i in range(120)}
    texts |= {200: near, 201: edited(rng, near, 3), 202: prose(rng, 50) + " " + test, 203: line + "\n" + prose(rng, 50), 204: prose(rng, 50) + "\n" + line, 205: line, 206: None}
    rows = [(i, t, "xx", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    gone = [{i for i in range(0, 120, 4)}, {205}, {201}, {202}]
    for (name, stage), out in zip(corpus_pipeline.STAGES, gone, strict=False):
        left = stage(spark, docs, scratch).checkpoint()
        assert left.columns == docs.columns, name
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()} == out, name
        docs = left
    bins = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert sum(b.used for b in bins) == sum(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
