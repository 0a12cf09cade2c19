"""Tests that Python workers release large objects when a task finishes."""

import weakref

from balcao.llm import bpe, queries, tasks


def test_vocabulary_is_freed_when_task_releases_it(spark):
    get_encoder = bpe.broadcast_vocabulary(
        spark, bpe.get_tokenizer_path(queries.BPE_FILE)
    )
    encoder = get_encoder()
    assert encoder.encode("word " * 30_000)
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_cache_per_task_reuses_instance():
    get_cached = tasks.cache_per_task(object)
    assert get_cached() is get_cached()
