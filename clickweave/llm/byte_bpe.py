"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The merge rules come from a rank file (one base64 token and its rank per
line).  Texts are cut by the split pattern and every piece is encoded on its
own by the ``tokenizers`` library, in which each byte stands for one printable
character; decoding reverses that byte table.  A character of several bytes
may be split over tokens: its bytes come together again when the ids of a whole
text are decoded, and both tokens carry the character's offset.

Distinct pieces are encoded once per task and remembered up to a fixed number,
as natural text repeats its words.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from clickweave.llm.storage import stored
from clickweave.llm.texts import pieces, strings

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level BPE vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encoder of one vocabulary, with a bounded memory of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        character = byte_characters()
        spell = {token: "".join(character[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            cuts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
            merges += [(spell[a], spell[b]) for a, b in sorted(cuts, key=lambda cut: (ranks[cut[0]], ranks[cut[1]]))]
        self.model = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(SPLIT)
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split.findall(x) for x in texts]
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        new = [x for x in {x for text in cut for x in text} if x not in self.ids]
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            for piece, found in zip(some, self.model.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.ids[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.ids.__getitem__, x)) for x in cut]

    def offsets(self, texts: list[str]) -> list[bytes]:
        """Per token of each text, the position of the character in which it begins."""
        out = []
        for text in texts:
            cut = [(m.group(), m.start()) for m in self.split.finditer(text)]
            found = self.model.encode_batch([piece for piece, _ in cut], add_special_tokens=False)
            starts = [at + start for (_, at), x in zip(cut, found, strict=True) for start, _ in x.offsets]
            out.append(np.array(starts, "<u4").tobytes())
        return out


def byte_tokens(ranks: dict[bytes, int]) -> dict[int, bytes]:
    """The bytes of each id, read back from the characters that spell its token."""
    character = byte_characters()
    values = {c: b for b, c in enumerate(character)}
    return {rank: bytes(values[character[b]] for b in token) for token, rank in ranks.items()}


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    return byte_tokens(read_ranks(path))


def _id_type(frame: DataFrame) -> str:
    return frame.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, path: str, offsets: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, and the tokens' character ``offsets`` if asked for.

    Both are packed little-endian unsigned 32-bit integers, the form in which
    training jobs map token files.  ``path`` is the rank file, present on every
    machine.
    """
    names = ["doc_id", "ids", "offsets"][:2 + offsets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for piece in pieces(batch):
                texts = strings(piece.column("text"))
                found = [encoder.encode(texts), *([encoder.offsets(texts)] if offsets else [])]
                yield pa.record_batch([piece.column("doc_id"), *(pa.array(x, pa.binary()) for x in found)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_id_type(docs)}, " + ", ".join(f"{x} binary" for x in names[1:]))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes; ``cast('string')`` gives the text.

    An id outside the vocabulary is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path)
        for batch in batches:
            for piece in pieces(batch, "ids"):
                data = [b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in piece.column("ids").to_pylist()]
                yield pa.record_batch([piece.column("doc_id"), piece.column("ids"), pa.array(data, pa.binary())],
                                      ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {_id_type(encoded)}, ids binary, decoded binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode all documents; report token counts with digests of the ids and of the decoded bytes."""
    return digests(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path(folder))


def digests(docs: DataFrame, path: str) -> DataFrame:
    """Token count and SHA-256 of ids and decoded bytes per document, to verify a copy of the token files."""
    return decode(stored(encode(docs, path), "tokens"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
