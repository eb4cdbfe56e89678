"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Texts are split into pieces as the vocabulary's split pattern does, and each piece is read byte by
byte by a transducer. Its state holds, for every place where a longer token may still have begun, the
bytes since then and the token before it. Each byte gives the one token that ends there if the piece ends
there; tokens are emitted once no other start is open, at the latest at the end of the piece. States and
moves are built when first needed and then kept.

It is exact because a token may follow another in an encoding just if their bytes, encoded alone, give
back these two tokens.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MOST_STATES = 400_000
MOST_PIECES = 300_000

LETTER, NUMBER, OTHER, SPACE = range(4)
#: The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are pieces of their own after a letter or digit.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: per line the token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes one piece at a time; ``ranks`` maps each token's bytes to its id, and ids rank the merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {token: (token, rank.to_bytes(4, "little")) for token, rank in ranks.items()}
        beginnings = (token[:end] for token in ranks for end in range(1, len(token)))
        self.open = {beginning: beginning for beginning in beginnings}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: dict[int, tuple[int, bytes, bool]] = {}
        self.borders: dict[tuple[bytes, bytes], bool] = {}
        self.number((b"", b""))

    def number(self, state: tuple) -> int:
        """The state's key in ``moves``, to which the next byte is added."""
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states) << 8
            self.states.append(state)
        return found

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        known = self.parts.get(token)
        if known is None:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(parts[i] + parts[i + 1], sys.maxsize), i) for i in range(len(parts) - 1))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.parts[token] = (parts[0], parts[1])
        return known

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together."""
        known = self.borders.get((left, right))
        if known is None:
            known = self.borders[left, right] = self.compare_merges(left, right)
        return known

    def compare_merges(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens.

        Takes back the latest merge beside the border again and again. The tokens would have joined if the
        two parts at the border make a token of a rank before the merge taken back last.
        """
        before = sys.maxsize
        while True:
            if self.ranks.get(left + right, sys.maxsize) < before:
                return False
            made_left = self.ranks[left] if len(left) > 1 else -1
            made_right = self.ranks[right] if len(right) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self.halves(left)[1]
            else:  # of equal merges the left one comes first, and so would one across the border
                before, right = made_right + 1, self.halves(right)[0]

    def move(self, number: int, byte: int) -> tuple[int, bytes, bool]:
        """After ``byte``: the next state, the token that ends here, and whether all tokens so far are final.

        A state lists, for every place where a longer token may have begun, the bytes since then and the token
        that ends there.
        """
        state, sign, ended, still = self.states[number >> 8], bytes((byte,)), None, []
        for read, last in zip(state[::2], state[1::2]):
            read += sign
            if ended is None and read in self.ranks and (not last or self.apart(last, read)):
                ended = self.tokens[read][0]
            begun = self.open.get(read)
            if begun is not None:
                still += begun, last
        result = self.moves[number + byte] = self.number((*still, b"", ended)), ended, not still
        return result

    def encode(self, piece: bytes) -> bytes:
        """The piece's token ids as little-endian unsigned 32-bit integers."""
        if piece in self.tokens:
            return self.tokens[piece][1]
        if len(self.states) > MOST_STATES:
            self.forget()
        state, waiting, out, moves = 0, [], b"", self.moves
        for byte in piece:
            state, token, final = moves.get(state + byte) or self.move(state, byte)
            waiting.append(token)
            if final:
                out += self.settle(waiting)
                waiting = []
        return out + self.settle(waiting)

    def settle(self, waiting: list[bytes]) -> bytes:
        """The ids that lead to the last place, from the token that ends at each place since the last final one."""
        ids, at = [], len(waiting)
        while at > 0:
            token = waiting[at - 1]
            ids.append(self.tokens[token][1])
            at -= len(token)
        return b"".join(ids[::-1])


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    names = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    first = np.frombuffer(names.encode(), dtype=np.uint8)[::2]
    kinds[first == ord("L")] = LETTER
    kinds[first == ord("N")] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split(text: str) -> list[str]:
    """Cut a text into pieces: contractions; letters, numbers or other signs with one space before them; white space."""
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = character_kinds()[points]
    size = len(points)
    starts = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1])
    ends = np.append(starts[1:], size)
    cut = np.zeros(size + 1, dtype=bool)
    gap = kinds[starts] == SPACE
    words = starts[~gap]
    cut[words - ((words > 0) & (points[words - 1] == 32))] = True
    left, right = starts[gap], ends[gap]
    cut[left[(right - left > 1) | (points[left] != 32) | (right == size)]] = True
    cut[right[(right < size) & (points[right - 1] != 32)] - 1] = True
    for at in np.flatnonzero((points == 39) & cut[:-1]).tolist():
        ending = next((x for x in CONTRACTIONS if text.startswith(x, at)), None)
        if ending:
            after = at + len(ending)
            cut[at + 1] = False
            cut[after] |= after < size and kinds[after] == LETTER
    places = np.flatnonzero(cut[:-1]).tolist()
    return [text[a:b] for a, b in zip(places, places[1:] + [size])]


class Encoder(dict):
    """Remembers the ids of pieces it has met; others go through the transducer.

    When it is full, it starts anew but keeps its former content at hand, so common pieces stay known.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer, self.former = Transducer(ranks), {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.former = dict(self)
            self.clear()
        ids = self.former.get(piece) or self.transducer.encode(piece.encode("utf-8", "surrogatepass"))
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split(text)))


class Utf8Stream:
    """Turns bytes that arrive in parts into text; the state is the unfinished character at the end.

    Bytes that cannot belong to a character become U+FFFD.
    """

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        whole = len(data)
        for back in range(1, min(3, whole) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    whole -= back
                break
            if lead < 0x80:
                break
        self.held = data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.held = self.held.decode("utf-8", "replace"), b""
        return rest


def decode(tokens: list[bytes], ids: bytes, step: int = 65_536) -> str:
    """The text of packed token ids, decoded ``step`` tokens at a time."""
    numbers, stream, out = np.frombuffer(ids, dtype="<u4"), Utf8Stream(), []
    for start in range(0, len(numbers), step):
        out.append(stream.feed(b"".join(map(tokens.__getitem__, numbers[start:start + step].tolist()))))
    return "".join(out) + stream.finish()


_encoders: dict[int, Encoder] = {}
_tokens: dict[int, list[bytes]] = {}


def tokenizer(spark: SparkSession, path: str):
    """Column functions for the rank file at ``path``: text to packed ids, packed ids to text, text to both, and text to their number.

    Null text encodes as no tokens; null ids decode to an empty text. The driver reads the file, so that
    executors need no copy of it. The third does the same as the first two in one Python worker; apart, each
    takes a worker of its own, and all workers come to hold the transducer.
    """
    shared = spark.sparkContext.broadcast(read_ranks(path))
    key = hash((path, len(shared.value)))

    def to_ids(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders[key] = Encoder(shared.value)
        encode = _encoders[key].encode
        return pa.array((encode(text.as_py() or "") for text in texts), pa.binary())

    def to_text(ids: pa.Array) -> pa.Array:
        if key not in _tokens:
            _tokens[key] = [token for token, _ in sorted(shared.value.items(), key=lambda x: x[1])]
        return pa.array((decode(_tokens[key], x.as_py() or b"") for x in ids), pa.string())

    def to_both(texts: pa.Array) -> pa.Array:
        ids = to_ids(texts)
        return pa.StructArray.from_arrays([ids, to_text(ids)], ["token_ids", "decoded"])

    def count(texts: pa.Array) -> pa.Array:
        distinct = texts.dictionary_encode()
        lengths = pc.cast(pc.binary_length(to_ids(distinct.dictionary)), pa.int64())
        return pc.fill_null(pc.take(pc.divide(lengths, 4), distinct.indices), 0)

    return (F.arrow_udf(to_ids, "binary"), F.arrow_udf(to_text, "string"),
            F.arrow_udf(to_both, "token_ids binary, decoded string"), F.arrow_udf(count, "long"))


def encode_documents(docs: DataFrame, ranks: str, text: str | Column = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``n_tokens`` to every row."""
    to_ids, *_ = tokenizer(docs.sparkSession, ranks)
    return docs.withColumn("token_ids", to_ids(text)).withColumn("n_tokens", count_ids())


def count_ids() -> Column:
    return (F.octet_length("token_ids") / 4).cast("long")


def token_counter(spark: SparkSession, ranks: str):
    """A column function that gives the number of a text's tokens; texts that repeat, such as roles, are encoded once a batch."""
    return tokenizer(spark, ranks)[3]


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``."""
    _, to_text, *_ = tokenizer(encoded.sparkSession, ranks)
    return encoded.withColumn("decoded", to_text("token_ids"))


def round_trip(docs: DataFrame, ranks: str, text: str | Column = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` to every row, in one pass."""
    _, _, to_both, _ = tokenizer(docs.sparkSession, ranks)
    both = docs.withColumn("round_trip", to_both(text))
    return both.withColumns({"token_ids": F.col("round_trip.token_ids"), "decoded": F.col("round_trip.decoded")}).drop(
        "round_trip").withColumn("n_tokens", count_ids())


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = round_trip(docs, default_ranks())
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
