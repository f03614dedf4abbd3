"""SentencePiece BPE encoding with seeded merge-dropout, and decoding.

Training on several segmentations of the same text makes a model robust to
how words are cut.  Here every candidate merge is skipped with a given
probability, anew for each occurrence of a word.  A hash of the document, the
word's position and the seed decides instead of a random generator, so a run
can be repeated, on other executors too, and another seed gives other cuts.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.batches import slices

SPACE = "▁"  # how SentencePiece writes a space inside its pieces
CACHED_WORDS = 800_000
SHORT = 40  # characters up to which a list of all neighbours is faster than a heap
WIDTHS = 8, 16, 32, 62  # characters of the words that are merged together; longer ones are merged one by one
NEVER = float("inf")
NO_PAIR = 1 << 62
STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.any_byte = set(self.byte_ids)
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in ids if i not in special}
        self.ranks = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [b"" if i in special else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # Merges cannot cross a place that no piece spans.  If spaces only start
        # pieces and no piece has a line break, each word is merged on its own.
        inner = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.chunks = re.compile(f"[^{SPACE}]+|{SPACE}" if inner else f"[\n{SPACE}]| *[^ \n{SPACE}]+| +")

    def whole(self, chunks: list[str]) -> Iterator[tuple[str, list[int], int]]:
        """Each chunk with what ``segment`` gives for it when nothing is dropped, from the library where it can tell.

        Every candidate is then merged, so their number is that of the characters less that of the pieces.
        """
        plain = [c for c in chunks if len(c) > 1 and c[0] == " " != c[1]]  # the library puts a space before a text itself
        for chunk, ids in zip(plain, self.library.encode(plain and [c[1:] for c in plain], num_threads=1)):
            yield (chunk, ids, len(chunk) - len(ids)) if self.any_byte.isdisjoint(ids) else (chunk, *self.segment(chunk))
        for chunk in set(chunks).difference(plain):
            yield chunk, *self.segment(chunk)

    def segment(self, chunk: str, dropped: Iterable[int] = ()) -> tuple[list[int], int]:
        """Merge the best-ranked neighbours first; the ids, and how many candidate merges came up.

        ``dropped`` has the numbers, ascending, of the candidates to skip.
        """
        if chunk == SPACE:  # this character itself, not a space: its bytes keep it apart
            return [self.byte_ids[b] for b in chunk.encode()], 0
        pieces = list(chunk.replace(" ", SPACE))
        met = (self.merge_short if len(pieces) <= SHORT else self.merge_long)(pieces, iter(dropped))
        try:
            return [self.ids[piece] for piece in pieces if piece], met
        except KeyError:
            return [i for piece in pieces if piece for i in ([self.ids[piece]] if piece in self.ids else
                                                             [self.byte_ids[b] for b in piece.encode()])], met

    def merge_short(self, pieces: list[str], dropped: Iterator[int]) -> int:
        rank, met, skip = self.ranks.get, 0, next(dropped, -1)
        pairs = [rank(pair, NEVER) for pair in map(add, pieces, pieces[1:])]
        while pairs and (best := min(pairs)) != NEVER:
            i = pairs.index(best)
            met += 1
            if met - 1 == skip:
                skip = next(dropped, -1)
                pairs[i] = NEVER
                continue
            pieces[i] = piece = pieces[i] + pieces.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece + pieces[i + 1], NEVER)
            if i:
                pairs[i - 1] = rank(pieces[i - 1] + piece, NEVER)
        return met

    def merge_long(self, pieces: list[str], dropped: Iterator[int]) -> int:
        end, ranks, met, skip = len(pieces), self.ranks, 0, next(dropped, -1)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(ranks[pair], i, 2) for i, pair in enumerate(map(add, pieces, pieces[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, size = heapq.heappop(agenda)
            right = after[left]
            if right >= end or not pieces[left] or len(pieces[left]) + len(pieces[right]) != size:
                continue  # one of the two has been merged with another since
            met += 1
            if met - 1 == skip:
                skip = next(dropped, -1)
                continue
            pieces[left] += pieces[right]
            pieces[right] = ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                pair = pieces[left] + pieces[following]
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], left, len(pair)))
            if before[left] >= 0:
                pair = pieces[before[left]] + pieces[left]
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], before[left], len(pair)))
        return met


def mixed(keys: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit keys."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def passed(keys: np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates pass before the next one is dropped, each being dropped with probability ``dropout``."""
    if dropout >= 1:
        return np.zeros(len(keys), np.int64)
    even = ((mixed(keys) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53
    return np.minimum(np.log(even) / np.log1p(-dropout), 1 << 40).astype(np.int64)


class PairTable:
    """The merges of a vocabulary, looked up for many pairs of neighbours at once.

    A symbol is a piece's id or, for a character that is no piece, its code
    point counted from the last id on.  A merge is one number: its rank, 6 bits
    left for a place in the word, and 26 bits of the symbol that it makes.  The
    least of a word's merges is thus the best one, the leftmost among equals.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        ids, self.size = vocabulary.ids, len(vocabulary.bytes)
        self.edge = self.size + 0x110000  # stands at both ends of a word
        self.symbols = np.arange(self.size, self.edge)
        single = [piece for piece in ids if len(piece) == 1]
        self.symbols[[ord(piece) for piece in single]] = [ids[piece] for piece in single]
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        order = {rank: n for n, rank in enumerate(sorted(set(vocabulary.ranks.values())))}
        parts = ids | {c: int(self.symbols[ord(c)]) for c in set("".join(ids))}
        merges = np.array([(parts[piece[:k]] << 32 | parts[piece[k:]], order[vocabulary.ranks[piece]] << 32 | i)
                           for piece, i in ids.items() for k in range(1, len(piece))
                           if piece[:k] in parts and piece[k:] in parts], np.int64).reshape(-1, 2)
        bits = max(8, len(merges).bit_length() + 2)
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.pairs, self.merges = np.full(1 << bits, -1), np.full(1 << bits, NO_PAIR)
        slots = self.slots(merges[:, 0])
        while len(merges):  # a taken slot sends a pair to the next one
            free = self.pairs[slots] < 0
            self.pairs[slots[free]] = merges[free, 0]
            placed = self.pairs[slots] == merges[:, 0]
            self.merges[slots[placed]] = merges[placed, 1]
            merges, slots = merges[~placed], slots[~placed] + 1 & self.last

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * STEP >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of symbols, at place 0, or ``NO_PAIR``."""
        pairs = left << 32 | right
        slots = self.slots(pairs)
        there = self.pairs[slots]
        astray = np.flatnonzero((there != pairs) & (there >= 0))
        while len(astray):
            slots[astray] = slots[astray] + 1 & self.last
            there = self.pairs[slots[astray]]
            astray = astray[(there != pairs[astray]) & (there >= 0)]
        return self.merges[slots]

    def segment(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all ``words`` in a row, and their number in each word.

        Every step merges, or drops, the best candidate of each word.  ``keys`` draw which ones are dropped.
        """
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        text = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(n), lengths)
        cells = (np.arange(len(text)) - (ends - lengths)[word] + 1) * n + word  # a row for each place, a column for each word
        height = int(lengths.max()) + 2
        symbols, best = np.full(height * n, self.edge), np.full(height * n, NO_PAIR)
        symbols[cells] = text
        inner = np.flatnonzero(word[1:] == word[:-1])
        best[cells[inner]] = self.find(text[inner], text[inner + 1]) + (cells[inner] // n << 26)
        after, before = np.arange(n, (height + 1) * n), np.arange(-n, (height - 1) * n)
        keys, wait = keys.copy(), passed(keys, dropout)
        while True:
            merge = best.reshape(height, n).min(axis=0)
            word = np.flatnonzero(merge < NO_PAIR)
            if not len(word):
                break
            merge = merge[word]
            here = (merge >> 26 & 63) * n + word
            drop = wait[word] == 0
            wait[word] -= 1
            dropped = word[drop]
            best[here[drop]] = NO_PAIR
            keys[dropped] += STEP
            wait[dropped] = passed(keys[dropped], dropout)
            here, made = here[~drop], merge[~drop] & (1 << 26) - 1
            gone, previous = after[here], before[here]
            following = after[gone]
            symbols[here], symbols[gone], best[gone] = made, self.edge, NO_PAIR
            after[here], before[following] = following, here
            left = np.concatenate([previous, here])
            best[left] = self.find(symbols[left], np.concatenate([made, symbols[following]])) + (left // n << 26)
        symbols = symbols.reshape(height, n).T
        kept = symbols != self.edge
        return symbols[kept], kept.sum(axis=1)


class Cuts:
    """Segmentations of words: without dropout each is made once and kept, with it each occurrence draws its own."""

    def __init__(self, vocabulary: PieceVocabulary, table: PairTable):
        self.vocabulary, self.table = vocabulary, table
        self.whole: dict[str, int] = {}  # the number of a word's cut without dropout
        self.pieces, self.starts, self.sizes, self.met = array("i"), array("q"), array("q"), array("q")

    def draw(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and the offsets at which each starts and ends, drawn by its key."""
        encoded = pa.array(words, pa.string()).dictionary_encode()
        distinct, which = encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), encoded.indices.to_numpy()
        for word, ids, met in self.vocabulary.whole([word for word in distinct if word not in self.whole]):
            self.whole[word] = len(self.starts)
            self.starts.append(len(self.pieces))
            self.sizes.append(len(ids))
            self.met.append(met)
            self.pieces.extend(ids)
        cuts = np.fromiter(map(self.whole.__getitem__, distinct), np.int64, len(distinct))[which]
        starts, sizes = (np.array(column, np.int64)[cuts] for column in (self.starts, self.sizes))
        pieces = [np.array(self.pieces, np.int32)]
        if dropout > 0:
            drops = np.flatnonzero(passed(keys, dropout) < np.array(self.met, np.int64)[cuts])
            used = len(self.pieces)
            lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))[which[drops]]
            for some, ids, each in self.dropped(words, drops, lengths, keys, dropout):
                pieces.append(ids)
                starts[some], sizes[some] = used + np.cumsum(each) - each, each
                used += len(ids)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        return np.concatenate(pieces)[places], offsets

    def dropped(self, words: list[str], places: np.ndarray, lengths: np.ndarray, keys: np.ndarray,
                dropout: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some of the ``places`` at a time, the ids of the words there in a row, and their number in each word."""
        group = np.searchsorted(WIDTHS, lengths)
        for width in range(len(WIDTHS)):
            some = places[group == width]
            if len(some):
                yield some, *self.spelled(*self.table.segment([words[i] for i in some.tolist()], keys[some], dropout))
        for i in places[group == len(WIDTHS)].tolist():
            most = 3 * len(words[i])  # each merge brings up two more candidates at most
            passes = passed(keys[i] + STEP * np.arange(most, dtype=np.uint64), dropout)
            numbers = np.cumsum(np.minimum(passes, most) + 1) - 1
            ids, _ = self.vocabulary.segment(words[i], numbers[numbers < most].tolist())
            yield np.array([i]), np.array(ids, np.int32), np.array([len(ids)])

    def spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same with the ids of their bytes for characters that are no piece."""
        rare = np.flatnonzero(symbols >= self.table.size)
        if not len(rare):
            return symbols.astype(np.int32), sizes
        spelling = [chr(c).encode() for c in (symbols[rare] - self.table.size).tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[rare] = list(map(len, spelling))
        ids = np.repeat(symbols, widths)
        ids[ids >= self.table.size] = np.array(self.vocabulary.byte_ids)[np.frombuffer(b"".join(spelling), np.uint8)]
        ends = np.concatenate([[0], np.cumsum(widths)])[np.cumsum(sizes)]
        return ids.astype(np.int32), np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


@lru_cache(maxsize=1)
def known_cuts(model: bytes) -> list[Cuts]:
    vocabulary = load_vocabulary(model)
    return [Cuts(vocabulary, PairTable(vocabulary))]


def draw_ids(model: bytes, texts: pa.Array, keys: pa.Array, dropout: float) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Some of the ``texts`` at a time with their ids, each cut as its key draws."""
    vocabulary, known = load_vocabulary(model), known_cuts(model)
    for batch in slices([pa.RecordBatch.from_arrays([texts, keys], names=["text", "key"])], 1 << 20):
        if len(known[0].whole) > CACHED_WORDS:
            known[0] = Cuts(vocabulary, known[0].table)
        words: list[str] = []
        ends = [0]
        for text in batch["text"].to_pylist():
            if text:
                words += vocabulary.chunks.findall(" " + text)
            ends.append(len(words))
        counts = np.diff(ends)
        position = np.arange(len(words)) - np.repeat(ends[:-1], counts)
        of_text = np.repeat(mixed(batch["key"].to_numpy().view(np.uint64)), counts)
        ids, offsets = known[0].draw(words, mixed(of_text + STEP * position.astype(np.uint64)), dropout)
        yield batch["text"], pa.ListArray.from_arrays(pa.array(offsets[ends], pa.int32()), pa.array(ids, pa.int32()))


def restored(model: bytes, texts: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Whether the pieces of each row of ``ids``, put together, are the text after a space."""
    pieces = pa.ListArray.from_arrays(ids.offsets, pa.array(load_vocabulary(model).bytes, pa.binary()).take(ids.values))
    texts = pc.fill_null(texts, "").cast(pa.binary())
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(b" ", texts, b""))
    return pc.equal(pc.binary_join(pieces, b""), spaced)


def sampled_encoder(model_file: str, dropout: float = 0.1, seed: int = 0, check: bool = False) -> Callable[..., Column]:
    """A column function from text to SentencePiece ids (``array<int>``).

    ``dropout`` 0 gives the model's own segmentation.  Further columns, such
    as the document's id, tell equal texts apart, which are cut alike without
    them.  Give each epoch a seed of its own.  Null and empty texts give no
    ids.  Whatever the dropout, ``decoder`` restores the text.  With ``check`` the
    result is ``struct<token_ids, lossless>``, the latter telling whether the
    ids do hold the whole text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [ids for _, ids in draw_ids(model, texts, keys, dropout)]
        return pa.concat_arrays(rows) if rows else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("token_ids array<int>, lossless boolean")
    def checked(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [pa.StructArray.from_arrays([ids, restored(model, part, ids)], ["token_ids", "lossless"])
                for part, ids in draw_ids(model, texts, keys, dropout)]
        return pa.concat_arrays(rows) if rows else pa.array([], pa.struct({"token_ids": pa.list_(pa.int32()), "lossless": pa.bool_()}))

    once = (checked if check else encode).asNondeterministic()  # Spark would otherwise repeat it for each use of its result
    return lambda text, *others: once(text, F.xxhash64(F.lit(seed), text, *others))


def decoder(model_file: str) -> Callable[[Column], Column]:
    """A column function from SentencePiece ids back to text; null or no ids give an empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        table = load_vocabulary(model).bytes
        texts = [b"".join(map(table.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in ids]
        return pa.array([t.decode("utf-8", "replace").removeprefix(" ") for t in texts], pa.string())

    return decode
