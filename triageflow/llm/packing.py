"""Sequence packing along a space-filling curve.

Every document gets a hashed token-count vector, projected to three dimensions and turned into its
place on a Hilbert curve, so that documents about similar things lie close together. The table is
sorted by that place over range slices, and each slice is poured into sequences in this order:
neighbours share a sequence, and a document that does not fit goes on in the next one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS, CURVE_BITS, HASHED = 3, 14, 256
TIE_BITS = 20
PIECES = ("doc_id long, sequence_id long, offset long, start long, length long, doc_tokens long, ids binary")


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits a coordinate.

    Works from the highest bit down: wherever a coordinate has the bit set, the lower bits of the
    first one are inverted, else exchanged; the Gray code of the result is then undone.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):
        high, low = 1 << b, (1 << b) - 1
        for d in range(dims):
            inverted = (x[d] & high) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            place = (place << 1) | ((x[d] >> b) & 1)
    return place


def project(documents: list[np.ndarray]) -> np.ndarray:
    """Three coordinates of each document's hashed, length-free token counts."""
    counts = np.array([np.sqrt(np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24), minlength=HASHED))
                       for ids in documents]).reshape(-1, HASHED)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    return counts @ np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))


#: Letters that lower-casing and composition leave as one letter each, then ASCII marks but no apostrophe.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _lower(text: str) -> str:
    """Lower-case a Latin-1 text, so that fewer words differ; others are left to the tokenizer."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class WordTokenizer(dict):
    """A byte-level BPE tokenizer from a JSON definition that lower-cases and drops white space.

    Its tokens never reach across white space, so a word is tokenized when first met and then
    remembered, up to ``limit`` words. Plain words go straight to the merge model; all others take
    the whole tokenizer.
    """

    def __init__(self, definition: str, end_id: int, limit: int = 250_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge, self.limit, self.letters = self.tokenizer.model.tokenize, limit, _byte_letters()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        self.kind = "H" if self.dtype.itemsize == 2 else "I"
        self.last = self.dtype.type(end_id).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, then the end id, as unsigned integers of ``dtype``."""
        find = self.__getitem__
        return [b"".join(map(find, _lower(t or "").replace("\n", " ").split(" "))) + self.last for t in texts]

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            found = array(self.kind, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif plain[2]:
            found = self[plain[1].lower()] + self[plain[2]]
        else:
            found = self._plain(word.lower())
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found

    def _plain(self, word: str) -> bytes:
        seen = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array(self.kind, [t.id for t in self.merge(seen)]).tobytes()


_tokenizers: dict[str, WordTokenizer] = {}


def _blocks(texts: pa.Array, size: int = 1_000_000) -> Iterator[list[str | None]]:
    """Runs of texts of about ``size`` characters."""
    block, total = [], 0
    for t in texts:
        block.append(t.as_py())
        total += len(block[-1] or "")
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def pour(documents: Iterator[tuple[int | None, bytes]], width: int, dtype: np.dtype) -> Iterator[tuple]:
    """Pieces ``(doc, sequence, offset, start, length, doc_tokens, ids)`` of full sequences.

    What is left at the end makes sequences whose lengths are powers of two, which need no padding.
    """
    sequence, offset, rest = 0, 0, []

    def piece(doc, ids, start, length, to, at):
        return doc, to, at, start, length, len(ids), ids[start:start + length].astype("<u4").tobytes()

    for doc, raw in documents:
        ids, start = np.frombuffer(raw, dtype=dtype), 0
        while start < len(ids):
            length = min(width - offset, len(ids) - start)
            rest.append((doc, ids, start, length))
            offset, start = offset + length, start + length
            if offset == width:
                at = 0
                for p in rest:
                    yield piece(*p, sequence, at)
                    at += p[3]
                sequence, offset, rest = sequence + 1, 0, []
    left = offset
    room, at = (1 << left.bit_length() - 1 if left else 0), 0
    for doc, ids, start, length in rest:
        while length:
            take = min(room - at, length)
            yield piece(doc, ids, start, take, sequence, at)
            start, length, at, left = start + take, length - take, at + take, left - take
            if at == room:
                sequence, at, room = sequence + 1, 0, (1 << left.bit_length() - 1 if left else 0)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, width: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """One row per piece of a document in a sequence: ``doc_id``, ``sequence_id``, ``offset`` in the
    sequence, ``start`` in the document, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit).

    A document is its text's ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Every row is packed, repeated ones too. ``tokenizer_json`` is a tokenizer definition that drops
    white space. About ``sample_rows`` documents, chosen by a hash of their id, give the mean and
    spread of the coordinates and the borders of the slices; this sets only which documents are
    neighbours and how even the slices are. Copies of one text share a place on the curve and are
    told apart by a hash of their id, so many copies spread over slices.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def tokenizer() -> WordTokenizer:
        key = str(hash((definition.value, end_id)))
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value, end_id)
        return _tokenizers[key]

    @F.arrow_udf("array<double>")
    def coordinates(texts: pa.Array) -> pa.Array:
        own = tokenizer()
        found = [project([np.frombuffer(i, dtype=own.dtype) for i in own.encode(b)]) for b in _blocks(texts)]
        return pa.array([row for f in found for row in f.tolist()], pa.list_(pa.float64()))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.lit("tie"), F.col(id_col)), F.lit(1 << TIE_BITS)).alias("tie"))
    total = rows.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = (rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
              .limit(2 * sample_rows).select("tie", coordinates("text").alias("at")).collect())
    at = np.array([r["at"] for r in sample]).reshape(-1, DIMENSIONS)
    middle, spread = (at.mean(0), at.std(0) + 1e-9) if len(at) else (np.zeros(DIMENSIONS), np.ones(DIMENSIONS))

    def places(found: np.ndarray, ties: np.ndarray) -> np.ndarray:
        cells = ((1 + np.tanh(0.8 * (found - middle) / spread)) / 2 * (1 << CURVE_BITS)).astype(np.int64)
        return (hilbert_place(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS) << TIE_BITS) | ties

    known = np.sort(places(at, np.array([r["tie"] for r in sample], dtype=np.int64))) if len(at) else np.zeros(1, dtype=np.int64)
    borders = known[(np.arange(1, slices) * len(known)) // slices]

    @F.arrow_udf("ids binary, place long, slice int")
    def placed(texts: pa.Array, ties: pa.Array) -> pa.Array:
        own, ids, found = tokenizer(), [], []
        for block in _blocks(texts):
            encoded = own.encode(block)
            ids.append(pa.array(encoded, pa.binary()))
            found.append(project([np.frombuffer(i, dtype=own.dtype) for i in encoded]))
        place = places(np.concatenate(found) if found else np.zeros((0, DIMENSIONS)), ties.to_numpy())
        to = np.searchsorted(borders, place, side="right").astype(np.int32)
        return pa.StructArray.from_arrays([pa.concat_arrays(ids or [pa.array([], pa.binary())]), pa.array(place), pa.array(to)], ["ids", "place", "slice"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first = tokenizer(), TaskContext.get().partitionId() << 40
        documents = ((d, i) for b in batches for d, i in zip(b["doc_id"].to_pylist(), b["ids"], strict=True))
        names = [f.split()[0] for f in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]
        out = []
        for p in pour(((d, i.as_py()) for d, i in documents), width, own.dtype):
            out.append((p[0], first + p[1], *p[2:]))
            if len(out) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return (rows.select("doc_id", placed("text", "tie").alias("p")).select("doc_id", "p.*")
            .repartitionById(slices, F.col("slice")).sortWithinPartitions("place", "doc_id")
            .select("doc_id", "ids").mapInArrow(fill, PIECES))
