"""Byte-level BPE: encode texts into token ids and decode the ids back into bytes.

A text is cut into pieces without a regular expression. Every character has a class, and
every class is a function from the state before the character to the state after it.
Composing these functions is associative, so a scan over arrays finds all states at once.
Nearly every class leads to one state whatever came before; only the characters after an
apostrophe need the scan. Pieces are merged pair by pair, and the ids of each piece are
kept for the next time it occurs.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, map_arrays, with_columns

# States after a character. Whitespace other than a blank, and the start of a text, share one.
SPACE, BLANK, LETTERS, DIGITS, SIGNS, QUOTE, HALF_SUFFIX, SUFFIX = range(8)
STATES = 8
#: States that continue the piece of the state before them; any other pair has a cut between.
JOINED = np.zeros((STATES, STATES), bool)
for before, after in (
    (LETTERS, LETTERS), (DIGITS, DIGITS), (SIGNS, SIGNS), (QUOTE, SIGNS),
    (BLANK, LETTERS), (BLANK, DIGITS), (BLANK, SIGNS),
    (QUOTE, SUFFIX), (QUOTE, HALF_SUFFIX), (HALF_SUFFIX, SUFFIX),
):
    JOINED[before, after] = True


def transition(default: int, **changes: int) -> int:
    """A function from state to state, as one number with three bits for each state before."""
    states = [default] * STATES
    for name, state in changes.items():
        states[globals()[name]] = state
    return sum(state << 3 * i for i, state in enumerate(states))


CONSTANT = np.array([transition(state) for state in range(STATES)], np.uint32)
APOSTROPHE = transition(QUOTE, BLANK=SIGNS, SIGNS=SIGNS, QUOTE=SIGNS)
ONLY_LETTER = transition(LETTERS, QUOTE=SUFFIX)
FIRST_LETTER = transition(LETTERS, QUOTE=HALF_SUFFIX)
SECOND_LETTER = transition(LETTERS, HALF_SUFFIX=SUFFIX)
#: Endings that form a piece of their own with the apostrophe before them: 's 't 'm 'd, and 're 've 'll.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
#: Unicode's White_Space characters.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Characters cut at a time, which bounds the memory of a very long text.
CUT_BLOCK = 1 << 20
#: Pieces remembered with their ids, and the longest piece worth remembering.
CACHE_SIZE, CACHE_CHARS = 1 << 18, 64


def character_states() -> np.ndarray:
    """The state that each code point leads to when nothing before it matters."""
    kinds = {"L": LETTERS, "N": DIGITS}
    states = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGNS) for c in range(0x110000)), np.uint8, 0x110000)
    states[WHITE_SPACE] = SPACE
    states[0x20] = BLANK
    return states


def scan(functions: np.ndarray, open_at: np.ndarray) -> np.ndarray:
    """State after each character; ``open_at`` lists the functions that depend on the state before."""
    step = 1
    while len(open_at):
        mine, earlier = functions[open_at], functions[np.maximum(open_at - step, 0)]
        both = np.zeros_like(mine)
        for state in range(STATES):
            middle = earlier >> np.uint32(3 * state) & np.uint32(7)
            both |= (mine >> 3 * middle & np.uint32(7)) << np.uint32(3 * state)
        functions[open_at] = both
        open_at = open_at[both != CONSTANT[both & 7]]
        step *= 2
    return functions & 7


def cuts(codes: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Positions in a text (as code points) at which its pieces start."""
    # A leading entry stands for the start of the text and makes every scan end there.
    state = np.empty(len(codes) + 1, np.uint8)
    state[0] = SPACE
    np.take(states, codes, out=state[1:])
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        state = endings(codes, quotes, CONSTANT[state]).astype(np.uint8)

    starts = ~JOINED.ravel()[state[:-1] * np.uint8(STATES) + state[1:]]
    white = state <= BLANK
    white[0] = False
    # White space stays together, but its last character goes to the next word or stands alone.
    last = np.concatenate((~white[2:], [False]))
    starts &= ~(white[1:] & white[:-1]) | last
    return np.flatnonzero(starts)


def endings(codes: np.ndarray, quotes: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """States of a text with apostrophes, which open a piece or not depending on what precedes them."""
    open_at = [quotes + 1]
    functions[quotes + 1] = APOSTROPHE
    after = np.concatenate((codes, [0, 0]))
    for letter in SHORT_ENDINGS:
        at = quotes[after[quotes + 1] == ord(letter)] + 2
        functions[at] = ONLY_LETTER
        open_at.append(at)
    for one, two in LONG_ENDINGS:
        at = quotes[(after[quotes + 1] == ord(one)) & (after[quotes + 2] == ord(two))] + 2
        functions[at], functions[at + 1] = FIRST_LETTER, SECOND_LETTER
        open_at += [at, at + 1]
    return scan(functions, np.sort(np.concatenate(open_at)))


class BytePairs(dict):
    """Token ids of pieces, as little-endian unsigned 32-bit integers, merged when first seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.states = character_states()
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __reduce__(self):
        return BytePairs, (self.ranks,)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until no pair has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # of the part at a position; start of the part before
        queue = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, left, right, end = heapq.heappop(queue)
            if ends[left] != right or ends[right] != end:
                continue  # one of the two has been merged since
            ends[left], ends[right] = end, 0
            if end < n:
                starts[end] = left
                if (joined := piece[left : ends[end]]) in ranks:
                    heapq.heappush(queue, (ranks[joined], left, end, ends[end]))
            if left and (joined := piece[starts[left] : end]) in ranks:
                heapq.heappush(queue, (ranks[joined], starts[left], left, end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : ends[at]]])
            at = ends[at]
        return ids

    def encode(self, text: str) -> bytes:
        out, lo = [], 0
        while lo < len(text):
            hi = min(len(text), lo + CUT_BLOCK)
            # Cut long texts before a single blank between two words, where a piece always starts.
            while hi < len(text) and not (text[hi] == " " and text[hi - 1].isalnum() and text[hi + 1 : hi + 2].isalnum()):
                hi += 1
            part = text[lo:hi]
            starts = cuts(np.frombuffer(part.encode("utf-32-le"), np.uint32), self.states).tolist()
            out += [self[part[a:b]] for a, b in zip(starts, [*starts[1:], len(part)])]
            lo = hi
        return b"".join(out)

    def positions(self, ids: bytes) -> np.ndarray:
        """Byte position in the text at which each token starts."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: bytes, positions: np.ndarray) -> bytes:
        """The bytes of all tokens, each copied to its position."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        lengths = self.lengths[tokens]
        source = np.repeat(self.offsets[tokens] - positions, lengths)
        return self.bytes[source + np.arange(len(source))].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def shared_pairs(spark: SparkSession, ranks_path: str):
    """The tokenizer of a rank file (about a megabyte) on every executor, its cache kept between tasks."""
    return spark.sparkContext.broadcast(BytePairs(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """Return ``docs`` with ``n_tokens``, ``token_ids`` and ``token_positions``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, as training data is stored.
    ``token_positions`` holds the byte position of each token in the UTF-8 text in the same
    form, so that any run of tokens can be traced to its text and decoded in place.

    With ``decode``, the tokens are decoded again in the same pass and ``decoded`` holds their
    bytes, so that a job can prove that no text was damaged.

    Strings of special tokens are ordinary text. A null text is encoded like an empty one,
    to no tokens. Input columns with the names of the three new ones are replaced.
    """
    pairs = shared_pairs(docs.sparkSession, ranks_path)
    new = {"n_tokens": "long", "token_ids": "binary", "token_positions": "binary"}
    new |= {"decoded": "binary"} if decode else {}
    docs = docs.drop(*new)

    def per_batch(batch: pa.RecordBatch) -> dict:
        ids = [pairs.value.encode(text or "") for text in batch.column(text_col).to_pylist()]
        again = [pairs.value.decode(x, pairs.value.positions(x)) for x in ids] if decode else []
        columns = dict(zip(batch.schema.names, batch.columns)) | {
            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "token_ids": pa.array(ids, pa.binary()),
            "token_positions": pa.array([pairs.value.positions(x).astype("<u4").tobytes() for x in ids], pa.binary()),
        }
        return columns | ({"decoded": pa.array(again, pa.binary())} if decode else {})

    return map_arrays(docs, per_batch, with_columns(docs, new))


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return the rows of ``encode_texts`` with ``decoded``, the bytes that their tokens stand for (null for null ids)."""
    pairs = shared_pairs(encoded.sparkSession, ranks_path)
    encoded = encoded.drop("decoded")

    def per_batch(batch: pa.RecordBatch) -> dict:
        both = zip(batch.column("token_ids").to_pylist(), batch.column("token_positions").to_pylist())
        decoded = [None if ids is None else pairs.value.decode(ids, np.frombuffer(at, "<u4").astype(np.int64)) for ids, at in both]
        return dict(zip(batch.schema.names, batch.columns)) | {"decoded": pa.array(decoded, pa.binary())}

    return map_arrays(encoded, per_batch, with_columns(encoded, {"decoded": "binary"}))


def multilingual_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = ranks_path or multilingual_ranks()
    texts = documents(spark, tables_dir).select("doc_id", "text")
    decoded = encode_texts(texts, path, decode=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
