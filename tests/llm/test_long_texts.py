"""Texts that a crawl may hold and a pattern may choke on, all made up."""

from __future__ import annotations

import os

import numpy as np

from cadence.llm.packing import load_encoder, pack_documents


def test_a_million_spaces_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_200_000 + "b"
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in pieces])
    assert ids[-1] == 0 and len(ids) == pieces[0].doc_tokens and (ids[:-1] == load_encoder(path)(text)).all()
