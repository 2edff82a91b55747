import base64
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers

from barloom.llm.bpe import SPLIT_PATTERN, Tokenizer
from barloom.llm.queries import RANKS_FILE, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_VECTORS, generate_prose

TEXT_TABLES = [
    "documents",
    "labels",
    "benchmark",
    "pages",
    "conversations",
    "embeddings",
]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset's text tables plus synthetic edge-case rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(0, 9000)]
    extra_rows = {
        "documents": [
            {"doc_id": 9000 + index, "text": text} for index, text in enumerate(texts)
        ],
        "labels": [{"doc_id": 9000}, {"doc_id": 99999, "quality": 0, "toxic": 1}],
        "benchmark": [
            {"item_id": 100, "text": "two, words"},
            {"item_id": 101},
            {"item_id": 9, "text": "a a"},
        ],
        "pages": [
            {"page_id": 9000 + index, "html": text} for index, text in enumerate(texts)
        ],
        "conversations": [
            {"conv_id": 9000 + index // 4, "turn": index, "text": text}
            for index, text in enumerate(texts)
        ],
        "embeddings": [
            {"vec_id": 9000 + index, "embedding": vector}
            for index, vector in enumerate(EDGE_CASE_VECTORS)
        ],
    }
    for name in TEXT_TABLES:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, corpus_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TEXT_TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def ranks_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE


@pytest.fixture(scope="session")
def tokenizer(ranks_path) -> Tokenizer:
    return Tokenizer.read(str(ranks_path))


@pytest.fixture(scope="session")
def public_encoder(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_encoder() -> Callable[..., Callable[[str], list[int]]]:
    """Provide a function that loads the SentencePiece or Hugging Face full-text encoder for a vocabulary file."""

    @cache
    def load_encoder(
        name: str, parse_special_tokens: bool = True
    ) -> Callable[[str], list[int]]:
        if name.endswith(".model"):
            return sentencepiece.SentencePieceProcessor(
                model_file=tokenizer_path(name)
            ).encode
        hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
        hf_tokenizer.encode_special_tokens = not parse_special_tokens
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids

    return load_encoder
