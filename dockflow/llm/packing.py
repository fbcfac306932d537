"""Fixed-length token sequences of neighbouring documents along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm.tables import saved

#: Token ids are hashed into a vector of this length, which is projected to a point of the curve's space.
VECTOR, AXES, BITS = 256, 3, 10
#: Encoded words kept by each worker.
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, encoding each distinct word once.

    Words are cut at spaces, tabs and line ends only.  The tokenizer must drop
    white space and never join what it separates, ignore case, and part a letter
    from a full stop or comma after it, as the word-level BPE files do; the
    result then equals encoding each text whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text; each token's offset tells its word."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        places = np.array([start for start, _ in encoded.offsets], np.int64)
        ends = 4 * np.searchsorted(places, np.cumsum([len(word) + 1 for word in words]))
        begin = 0
        for word, end in zip(words, ends.tolist()):
            self.ids[word] = ids[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        # Only ASCII is lowered, as other alphabets have rules of their own; "<|" may begin a special token.
        lowered = [text if "<|" in text else text.encode().lower().decode() for text in texts]
        cut = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in lowered]
        if len(self.ids) > CACHED_WORDS:
            self.ids = {}
        # Unlike ``- self.ids.keys()``, this looks at the new words only, not at all that are kept.
        new = set().union(*cut).difference(self.ids)
        ended = [word for word in new if word[-1:] in (".", ",") and "a" <= word[-2:-1] <= "z"]
        parts = {".", ","}.union(word[:-1] for word in ended)
        unknown = list(new.difference(ended).union(parts).difference(self.ids))
        for low in range(0, len(unknown), 500):
            self._learn(unknown[low : low + 500])
        for word in ended:
            self.ids[word] = self.ids[word[:-1]] + self.ids[word[-1]]
        return [b"".join(map(self.ids.__getitem__, words)) for words in cut]


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each point, given as rows of integers below 2 ** ``bits``."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of each level
        for i in range(axes):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, axes):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_keys(tokens: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents, given by their token ids; documents of similar tokens lie close together."""
    vectors = np.stack([np.bincount(ids % VECTOR, minlength=VECTOR) for ids in tokens]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.random.default_rng(0).standard_normal((VECTOR, AXES))
    places = 1 / (1 + np.exp(-2 * (vectors @ axes)))
    return hilbert_key(np.minimum(places * (1 << BITS), (1 << BITS) - 1))


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row for each piece of a document.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids (of the piece's tokens, as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset (place of the piece in its sequence).

    Each document is its token ids and then ``end_id``; NULL counts as an empty
    text.  Documents are range-sorted by their key on a Hilbert curve and follow
    one another without a gap, cut where a sequence is full.  Only the last
    sequence of each range is short.

    Equal keys are ordered by doc_id, so a large group of copies spreads over
    many ranges.  Repeated rows are packed each for itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        ending = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = [x + ending for x in encoder.encode(part["text"].fill_null("").to_pylist())]
                keys = curve_keys([np.frombuffer(x, "<u4") for x in ids])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(keys), pa.array(ids, pa.binary())], ["doc_id", "key", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = 0  # tokens of this range so far
        for batch in batches:
            partition = batch["partition"].to_numpy()
            for low in range(0, len(batch), 500):
                pieces, owners, ids = [], [], []
                for i in range(low, min(low + 500, len(batch))):
                    data = batch["ids"][i].as_py()
                    tokens = len(data) // 4
                    start = 0
                    while start < tokens:
                        offset = filled % length
                        size = min(tokens - start, length - offset)
                        owners.append(i)
                        ids.append(data[4 * start : 4 * (start + size)])
                        pieces.append((start, size, tokens, (int(partition[i]) << 40) + filled // length, offset))
                        start += size
                        filled += size
                numbers = [pa.array(column) for column in np.array(pieces).T]
                columns = [batch["doc_id"].take(pa.array(owners)), *numbers, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    encoded = documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, key long, ids binary")
    ordered = saved(encoded, "packing_tokens").repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "ids")
    return ordered.select("doc_id", "ids", F.spark_partition_id().alias("partition")).mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
