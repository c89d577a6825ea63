import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from stockroom.llm import jobs, token_counts

TEXTS = ["", "a", " a", "a  b ", "The quick brown fox", "naïve Ünïcode 日本語 🙂🙂 x", "tab\tand\nline", "word " * 5000, "aaaaaaaaaaaaaa" * 30, "▁▁ a▁b"]


def reference(vocabulary):
    """Splits texts that begin with a space: a first word always has one in front."""
    tokenizer = Tokenizer(Unigram(vocabulary, 0, False))
    tokenizer.pre_tokenizer = Metaspace(prepend_scheme="never", split=True)
    return tokenizer


def test_counts_equal_the_tokenizers(documents, prose):
    model = token_counts.learn_vocabulary(documents([(i, f"The quick {prose(i)}") for i in range(50)]))
    tokenizer = SentencePieceProcessor(model_proto=model)
    found = documents(list(enumerate([*TEXTS, None]))).select("doc_id", token_counts.count_tokens(F.col("text"), model).alias("n")).collect()
    assert [r["n"] for r in sorted(found)] == [len(tokenizer.encode(t)) for t in TEXTS] + [0]


def test_documents_are_counted_as_by_a_trained_tokenizer(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, folder, "documents").collect()}
    tokenizer = SentencePieceProcessor(model_proto=token_counts.learn_vocabulary(jobs.read(spark, folder, "documents")))
    found = {r["doc_id"]: r["n_tokens"] for r in jobs.document_tokens(spark, folder).collect()}
    assert found == {i: len(tokenizer.encode(t or "")) for i, t in texts.items()}


def test_special_entries_are_plain_text(documents):
    model = token_counts.learn_vocabulary(documents([(1, "a <s>b</s> c"), (2, None)]))
    counter, text = token_counts.UnigramCounter(token_counts.read_vocabulary(model)), "a <s>b</s> <0x41> <unk>"
    assert counter.count(text) == len(SentencePieceProcessor(model_proto=model).encode(text))


def test_merge_ranks_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file, pytest.raises(ValueError):
        token_counts.count_tokens(F.lit("a"), file.read())


def test_corpus_without_words(documents):
    assert token_counts.read_vocabulary(token_counts.learn_vocabulary(documents([(1, None), (2, "")])))


@pytest.mark.parametrize("seed", range(5))
def test_ties_and_unknown_runs(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("ab▁c", k=rng.randint(1, 4))) for _ in range(25)}
    pieces = [p for p in pieces if "▁" not in p[1:]]
    vocabulary = [("<unk>", 0.0)] + [(p, -float(rng.randint(1, 3))) for p in sorted(pieces)]
    counter, tokenizer = token_counts.UnigramCounter(vocabulary), reference(vocabulary)
    for _ in range(200):
        text = "".join(rng.choices("abcd ", k=rng.randint(0, 12)))
        assert counter.count(text) == (len(tokenizer.encode(" " + text).ids) if text else 0), text
