"""Byte-level BPE: texts to token ids and back, for a given vocabulary.

BPE merges the best-ranked pair of neighbouring tokens until none is left.  The
same result is found without merging: a token sequence is the encoding of a
text exactly if each two neighbours would stay as they are when encoded alone.
So each piece is covered from left to right by the longest token that fits its
predecessor, stepping back where none does; a place that led nowhere isn't
entered again.  Which neighbours fit is remembered, as are pieces seen
before.  Bytes are mapped to Latin-1 characters, so that pyahocorasick can find
the longest token at a place.

The vocabulary is a file of ranks, one base64 token and its rank a line.  Every
token must be the result of merging its own bytes, as in trained vocabularies.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pieces and neighbour pairs remembered per Python worker.
_REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks (which are also their ids) from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.split = regex.compile(pattern).findall
        self._longest_size = max(map(len, ranks))
        self._by_letters = {token.decode("latin-1"): i for token, i in ranks.items()}
        trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for letters in self._by_letters:
            trie.add_word(letters)
        self._reach = trie.longest_prefix
        self._pieces: dict[str, bytes] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}

    def merged(self, data: bytes) -> list[int]:
        """The encoding by merging step by step; used on pairs of tokens only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded alone."""
        if len(self._fits) >= _REMEMBERED:
            self._fits.clear()
        fit = self._fits[left, right] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return fit

    def _starting(self, letters: str) -> int | None:
        """The longest token with which ``letters`` begin."""
        for size in range(self._reach(letters), 0, -1):
            token = self._by_letters.get(letters[:size])
            if token is not None:
                return token
        return None

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a beginning of ``token``."""
        if token not in self._shorter:
            self._shorter[token] = self._starting(self.tokens[token][:-1].decode("latin-1"))
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        letters, tokens, fits, widest = piece.decode("latin-1"), self.tokens, self._fits, self._longest_size
        found: list[int] = []
        dead = bytearray(len(piece) + 1)  # places from which the rest can't be covered
        place, token = 0, self._starting(letters[:widest])
        while True:
            end = place + len(tokens[token])
            fit = not dead[end]
            if fit and found:
                fit = fits.get((found[-1], token))
                if fit is None:
                    fit = self._fit(found[-1], token)
            if fit:
                found.append(token)
                if end == len(piece):
                    return found
                place, token = end, self._starting(letters[end:end + widest])
                continue
            token = self._next_shorter(token)
            while token is None:
                dead[place] = 1
                last = found.pop()
                place -= len(tokens[last])
                token = self._next_shorter(last)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        known, pieces = self._pieces, self.split(text)
        out = list(map(known.get, pieces))
        if None in out:
            if len(known) >= _REMEMBERED:
                known.clear()
            for i, piece in enumerate(pieces):
                if out[i] is None:
                    ids = known.get(piece)
                    if ids is None:
                        ids = known[piece] = b"".join(map(self._packed.__getitem__, self.encode_piece(piece.encode())))
                    out[i] = ids
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_coders: dict = {}


def _coder_for(shared) -> ByteBpe:
    """The coder of a broadcast vocabulary, built once per Python worker."""
    if shared.value is not _coders.get("ranks"):
        _coders.update(ranks=shared.value, coder=ByteBpe(shared.value))
    return _coders["coder"]


def token_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> Column:
    """Column with the token ids (array of int) of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = _coder_for(shared)
        found = [coder.encode(t.as_py() or "").astype(np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, np.int32)]))

    return encoded(F.col(text))


def tokens_and_check(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> Column:
    """Column with each text's token ids and what they decode to.

    A struct of ``tokens`` (array of int) and ``decoded_sha256`` (of the bytes
    decoded from the ids).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<tokens: array<int>, decoded_sha256: string>")
    def coded(texts: pa.Array) -> pa.Array:
        coder = _coder_for(shared)
        found = [coder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, "<u4")]).astype(np.int32))
        decoded = pa.array([hashlib.sha256(coder.decode(f)).hexdigest() for f in found], pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["tokens", "decoded_sha256"])

    return coded(F.col(text))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> Column:
    """Column that sums up each text's encoding and decoding.

    A struct of ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the bytes decoded from
    the ids).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        coder = _coder_for(shared)
        rows = []
        for t in texts:
            ids = coder.encode(t.as_py() or "")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(coder.decode(ids)).hexdigest()))
        n, of_ids, of_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_text, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.col(text))


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
