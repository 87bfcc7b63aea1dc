"""Token ids of texts that contain the vocabulary's added tokens."""

from __future__ import annotations

import os
import zlib

from tokenizers import Tokenizer

from tidewatch.llm import packing


def test_added_tokens_inside_texts(spark):
    # Made up for the test, like a dump that kept its separators.
    texts = ["a b<|endoftext|>c d", "<|endoftext|>", "one  <|endoftext|> <|endoftext|>\n two", "<|endoftext", "a <|endoftext|><|endoftext|>b"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in rows}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert found[i] == (len(ids), zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids))), text
