"""Count tokens using a pretrained tokenizer file."""

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelcast.llm.words import chunk_texts

# Pre-tokenization pattern for byte-level BPE vocabularies; rank files do not include one.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The file is shipped to every executor, so its size is capped.
MAX_FILE_BYTES = 64 * 2**20

_SUFFIXES = (".tiktoken", ".json", ".model")

# Equivalent whitespace patterns. The first, used in pre-tokenization patterns, overflows tiktoken's stack at a
# million characters. The second uses one stack entry per block.
_SPACE_RUN = r"\s+(?!\S)"
_SPACE_RUN_IN_BLOCKS = r"(?:\s{4096})*\s+(?!\S)"


@dataclass(frozen=True)
class Tokenizer:
    """A tiktoken rank file, a ``tokenizers`` JSON file or a SentencePiece model, identified by file extension.

    The file is read on the driver, so executors need only the corresponding library.
    """

    name: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = BYTE_BPE_PATTERN) -> "Tokenizer":
        path = Path(path)
        if path.suffix not in _SUFFIXES or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"a tokenizer file ends in one of {_SUFFIXES} and has at most {MAX_FILE_BYTES} bytes"
            )
        return cls(path.name, path.read_bytes(), pattern)

    @property
    def version(self) -> str:
        """The name and a digest, so that counts from a changed file are never added to older ones."""
        return f"{self.name}@{hashlib.sha256(self.content + self.pattern.encode()).hexdigest()[:12]}"

    def count(self, text: Column) -> Column:
        """Return each text's untruncated token count, or 0 for null. Special tokens are not added or recognized."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoder()
            for texts in batches:
                strings = (
                    value
                    for chunk in chunk_texts(texts)
                    for value in texts[chunk].to_pylist()
                )
                yield pa.array(
                    [len(encode(value)) if value else 0 for value in strings],
                    pa.int64(),
                )

        return count_tokens(text)

    def _encoder(self) -> Callable[[str], list[int]]:
        if self.name.endswith(".tiktoken"):
            import tiktoken

            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self.content.splitlines())
            }
            pattern = self.pattern.replace(_SPACE_RUN, _SPACE_RUN_IN_BLOCKS)
            encoding = tiktoken.Encoding(
                self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            return encoding.encode_ordinary
        if self.name.endswith(".json"):
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
