"""Pack documents into training sequences so that neighbours in a sequence resemble each other.

The tokens of a document are counted in a hashed vector, which a fixed random projection takes
to three coordinates. A Hilbert curve visits all cells of that space, each next to the last, so
documents in order of their cell's number form a path through similar texts. Sequences are cut
from this one long row of tokens. All are full; what remains at its end fills sequences whose
lengths are powers of two. So no token of padding is needed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import Workspace, documents, map_arrays

#: Entries of a hashed document vector, coordinates it is projected to, and bits of each.
BUCKETS, AXES, BITS = 4096, 3, 16
PROJECTION = np.random.default_rng(11).normal(size=(BUCKETS, AXES))
#: Characters split into words at a time, words remembered with their ids, and a length that no word worth remembering has.
SPLIT_BLOCK, CACHE_SIZE, CACHE_CHARS = 1 << 20, 1 << 20, 1 << 12
#: Signs that end words; those that could form a piece with the letters next to them are left out.
SIGNS = ".,;:!?*#$%&()[]{}\"/-+"


class WordIds(dict):
    """Token ids of words by a tokenizer that drops white space, splits letters from signs and marks the end of each piece.

    Words end at blanks and newlines. Most are letters with a few signs after them, which are two
    pieces. Only letters that did not occur before reach the tokenizer, many in one call; the marks
    part their ids again. Any other word is encoded as a whole.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        model = json.loads(definition)["model"]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self.pieces: dict[str, bytes | None] = {}

    def __reduce__(self):
        return WordIds, (self.definition,)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn_pieces(self, new: list[str]) -> None:
        ids = self.encode_all([" ".join(new)])[0]
        raw, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * self.kind.itemsize).tolist()
        if len(ends) == len(new):
            self.pieces.update(zip(new, [raw[a:b] for a, b in zip([0, *ends], ends)]))
        else:  # a few letters are normalised to a letter and an accent, which joins the signs after it
            self.pieces.update(zip(new, [ids.tobytes() if self.last[ids].sum() == 1 else None for ids in self.encode_all(new)]))

    def learn(self, words: set[str]) -> None:
        halves, new, others = [], set(), []
        for word in words:
            letters = word.rstrip(SIGNS)
            if letters.isalpha():
                signs = word[len(letters) :]
                letters = letters.lower() if letters.isascii() else letters
                halves.append((word, letters, signs))
                if letters not in self.pieces:
                    new.add(letters)
                if signs and signs not in self.pieces:
                    new.add(signs)
            else:
                others.append(word)
        self.learn_pieces(list(new))
        pieces = self.pieces
        others += [word for word, letters, _ in halves if pieces[letters] is None]
        self.update([(word, (pieces[letters] or b"") + pieces[signs] if signs else pieces[letters]) for word, letters, signs in halves])
        self.update(zip(others, [ids.tobytes() for ids in self.encode_all(others)]))

    def encode(self, text: str) -> bytes:
        out, lo = [], 0
        while lo < len(text):
            hi = text.find(" ", lo + SPLIT_BLOCK) if len(text) - lo > SPLIT_BLOCK else -1
            hi = len(text) if hi < 0 else hi
            words = text[lo:hi].replace("\n", " ").split(" ")
            new = {word for word in words if word not in self}
            self.learn(new)
            out += [self[word] for word in words]
            if max(map(len, new), default=0) > CACHE_CHARS or len(self) > CACHE_SIZE or len(self.pieces) > CACHE_SIZE:
                self.clear()
                self.pieces.clear()
            lo = hi
        return b"".join(out)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Number of each cell along the Hilbert curve; ``cells`` has one row of coordinates per cell."""
    axes = cells.astype(np.uint64).T.copy()
    levels = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    # From the largest cube to the smallest, undo the turn that the curve makes in each of its parts.
    for level in levels:
        low = level - np.uint64(1)
        for axis in axes:
            upper = (axis & level) > 0
            axes[0] ^= np.where(upper, low, np.uint64(0))
            swapped = np.where(upper, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= swapped
            axis ^= swapped
    # The parts of a cube are visited in the order of a Gray code.
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(len(cells), np.uint64)
    for level in levels:
        turned ^= np.where((axes[-1] & level) > 0, level - np.uint64(1), np.uint64(0))
    keys = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | ((axis ^ turned) >> np.uint64(bit) & np.uint64(1))
    return keys.astype(np.int64)


def document_cell(ids: np.ndarray) -> np.ndarray:
    """Coordinates of a document: its token counts, hashed into a vector, scaled to length 1 and projected."""
    hashed = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(20)
    vector = np.sqrt(np.bincount(hashed, minlength=BUCKETS))
    place = vector @ PROJECTION / max(np.linalg.norm(vector), 1)
    return np.clip((place + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1)


def tail_lengths(tokens: int) -> list[int]:
    """Powers of two that add up to ``tokens``, the largest first."""
    return [1 << b for b in range(tokens.bit_length() - 1, -1, -1) if tokens >> b & 1]


def along_curve(sized: DataFrame, work: Workspace) -> DataFrame:
    """For rows with ``row``, ``key`` and ``doc_tokens``, the number of tokens before each in order of the curve.

    ``row`` differs for all rows, so a key that most of them share is spread over tasks as well.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            tokens = batch.column("doc_tokens").to_numpy()
            ends = before + np.cumsum(tokens)
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_pydict(
                {"row": batch.column("row"), "part": batch.column("part"), "within": pa.array(ends - tokens), "tokens": pa.array(tokens)}
            )

    ordered = sized.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    ordered = ordered.select("row", "doc_tokens", F.spark_partition_id().alias("part"))
    placed = work.store(ordered.mapInArrow(add_up, "row long, part int, within long, tokens long"), "placed")
    # One row per task of the ordering: small enough for a window over all of them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").select("row", (F.col("before") + F.col("within")).alias("first"))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the pieces of all documents and the place of each in a training sequence.

    Columns: ``id_col``; ``start`` and ``length`` of the piece among the document's tokens;
    ``token_ids``, little-endian unsigned 32-bit integers; ``doc_tokens`` of the whole document;
    ``sequence_id`` and ``offset``. Sequences have ``sequence_tokens`` tokens without gaps. The
    last few are shorter, each as long as a power of two.

    ``end_id`` follows the tokens of every document, so a null or empty text is a piece of one
    token. Repeated rows, and rows without an id, are packed one by one. The tokenizer must drop
    white space; see ``WordIds``.
    """
    work = Workspace(docs.sparkSession, "packed")
    with open(tokenizer_path, encoding="utf-8") as file:
        words = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))

    def encode(batch: pa.RecordBatch) -> dict:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        kind = words.value.kind
        ids = [words.value.encode(text or "") + np.array([end_id], kind).tobytes() for text in batch.column("text").to_pylist()]
        cells = np.array([document_cell(np.frombuffer(x, kind)) for x in ids]).reshape(-1, AXES)
        sizes = np.array([len(x) // kind.itemsize for x in ids], np.int64)
        return {"id": batch.column("id"), "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array(sizes), "key": pa.array(hilbert_keys(cells, BITS))}

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = map_arrays(texts, encode, f"id {kind}, ids binary, doc_tokens long, key long")
    encoded = work.store(encoded.withColumn("row", F.monotonically_increasing_id()), "tokens")
    places = along_curve(encoded.select("row", "key", "doc_tokens"), work)

    total = encoded.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    full = total // sequence_tokens
    tails = full * sequence_tokens + np.cumsum([0, *tail_lengths(total % sequence_tokens)])

    def cut(batch: pa.RecordBatch) -> dict:
        columns = {name: [] for name in ("row", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")}
        for row, (ids, first) in enumerate(zip(batch.column("ids").to_pylist(), batch.column("first").to_pylist())):
            tokens = np.frombuffer(ids, words.value.kind).astype("<u4")
            last = first + len(tokens)
            inner = np.arange(first // sequence_tokens + 1, min(-(-last // sequence_tokens), full + 1)) * sequence_tokens
            edges = np.unique(np.concatenate(([first, last], inner, tails[(tails > first) & (tails < last)])))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                tail = int(np.searchsorted(tails, a, "right")) - 1
                sequence, begin = (a // sequence_tokens, a // sequence_tokens * sequence_tokens) if tail < 0 else (full + tail, int(tails[tail]))
                piece = (row, a - first, b - a, tokens[a - first : b - first].tobytes(), len(tokens), sequence, a - begin)
                for column, value in zip(columns.values(), piece):
                    column.append(value)
        rows = pa.array(columns.pop("row"), pa.int64())
        made = {name: pa.array(values, pa.binary() if name == "token_ids" else pa.int64()) for name, values in columns.items()}
        return {"id": batch.column("id").take(rows)} | made

    pieces = map_arrays(
        encoded.join(places, "row").select("id", "ids", "first"),
        cut,
        f"id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document went, with a checksum of its tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(documents(spark, tables_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
