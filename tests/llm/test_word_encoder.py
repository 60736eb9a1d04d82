"""Test that creating a new encoder for each task does not leak worker memory."""

import mmap
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest

from vaultloom.llm.queries import PACKING_TOKENIZER, tokenizer_file
from vaultloom.llm.running import work_and_release
from vaultloom.llm.word_encoder import WordEncoder

PROC_STATM_PATH = Path("/proc/self/statm")


@pytest.mark.skipif(
    not PROC_STATM_PATH.exists(), reason="needs Linux's process figures"
)
def test_worker_memory_does_not_grow_across_tasks():
    tokenizer_json = tokenizer_file(PACKING_TOKENIZER).read_text("utf-8")
    rng = random.Random(0)
    words = pa.array(
        "".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(10_000)
    )

    def run_task_and_measure_rss():
        list(work_and_release(WordEncoder(tokenizer_json).encode, words))
        return int(PROC_STATM_PATH.read_text().split()[1]) * mmap.PAGESIZE

    rss_bytes = [run_task_and_measure_rss() for _ in range(11)]
    assert rss_bytes[-1] - rss_bytes[2] < 15_000_000
