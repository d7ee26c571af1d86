"""Encoding and decoding with a SentencePiece BPE vocabulary, with seeded merge-dropout.

Encoding merges neighbouring symbols best piece first from an agenda.  Each
merge that comes up is skipped when a hash of the seed, the word, its
occurrence, the place and the piece falls below ``dropout``; a skipped merge is
gone for good.  An occurrence is a word's place in one copy of one document, so
each varies on its own.  The same seed gives the same segmentation on every
run, and all segmentations decode to the text they came from.
"""

from __future__ import annotations

import heapq
import re
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.llm.text import tokenizer_file

#: The word boundary mark of SentencePiece.
MARK = "▁"
VOCABULARY = "piece_bpe_32k.model"
DROPOUT = 0.1
#: The longest word that is merged side by side with others.
LONGEST = 64
#: Words that are merged side by side.
BULK = 4096
#: Characters below this one are Latin.
LATIN = 0x250
#: Number of the first symbol that is no piece, and of what stands behind a word's end.
OTHER, END = 1 << 24, (1 << 31) - 1
#: Rank of a pair that can't merge.
NEVER = (1 << 31) - 1


class Pieces:
    """A vocabulary with its merge scores; ``model`` holds the bytes of a SentencePiece BPE model."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.texts = [b""] * size
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.ids[piece] = i
                self.texts[i] = piece.replace(MARK, " ").encode()
        # When no piece holds a mark behind another character, no merge crosses the start of a word.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids)
        #: The same holds for lines when no piece holds a line break.
        self.by_line = not any("\n" in p for p in self.ids)
        #: Merged pieces by rank, best score first.
        ranked = sorted(self.ids, key=lambda p: -sp.get_score(self.ids[p]))
        self.ranks = {p: k for k, p in enumerate(ranked)}
        # In bulk a symbol is a number: the rank of a piece, or OTHER and the code point of a character that is none.
        self.symbols = np.arange(0x110000, dtype=np.int32) + OTHER
        for p, k in self.ranks.items():
            if len(p) == 1:
                self.symbols[ord(p)] = k
        self.piece_ids = np.array([self.ids[p] for p in ranked], np.int32)
        pairs = sorted((self._number(p[:i]) << 32 | self._number(p[i:]), k) for p, k in self.ranks.items()
                       for i in range(1, len(p)) if self._number(p[:i]) >= 0 and self._number(p[i:]) >= 0)
        self.pairs, self.merged = (np.array(column, kind) for column, kind in zip(zip(*pairs, ((1 << 63) - 1, NEVER)), (np.int64, np.int32)))
        # Pairs of Latin letters and marks, the most frequent ones, are looked up directly.
        latin = np.array([*range(1, LATIN), ord(MARK)])
        self.places = np.full(0x110000, -1, np.int16)
        self.places[latin] = np.arange(len(latin))
        self.latin = self._ranks_of(*np.meshgrid(self.symbols[latin], self.symbols[latin], indexing="ij"))
        self.dropout = dropout
        self.seed = seed
        #: Uniform draws of the seed, looked up by hash.
        self.draws = np.random.default_rng(seed).random(1 << 16)
        word = f"{MARK}*[^{MARK}]+|{MARK}+"
        self.parts = re.compile((f"\n|{MARK}*[^{MARK}\n]+|{MARK}+" if self.by_line else word) if self.by_word else "(?s:.+)")
        #: A mark that stands in the text itself is spelled in bytes, so that it does not come back as a space.
        self.mark = np.array([self.bytes[b] for b in MARK.encode()], np.int32).tobytes()

    def _number(self, text: str) -> int:
        """The number of a symbol; -1 if no merge gives it."""
        return self.ranks.get(text, int(self.symbols[ord(text)]) if len(text) == 1 else -1)

    def _skips(self, key: int, place: int, piece: int) -> bool:
        return self.draws[(key + place * 104729 + piece * 7919) & 0xFFFF] < self.dropout

    def _key(self, word: str, variant: int) -> int:
        return zlib.crc32(word.encode(), self.seed & 0xFFFFFFFF) + variant * 40503

    def segment(self, word: str, variant: int = 0) -> list[int]:
        """Piece ids of a word, its mark included.  A character outside the vocabulary becomes its bytes."""
        return np.frombuffer(self._segment([word], [variant])[0], np.int32).tolist()

    def _segment(self, words: list[str], variants: list[int]) -> list[bytes]:
        """Packed piece ids of many words, each in its own variant."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable").tolist()
        short = int((lengths <= LONGEST).sum())
        for a in range(0, short, BULK):
            part = order[a:min(a + BULK, short)]
            for i, ids in zip(part, self._merge([words[i] for i in part], [variants[i] for i in part])):
                out[i] = ids
        for i in order[short:]:
            symbols = self._merge_long(list(words[i]), self._key(words[i], variants[i]))
            out[i] = np.array([k for s in symbols for k in self._spelled(s)], np.int32).tobytes()
        return out

    def _spelled(self, symbol: str) -> list[int]:
        found = self.ids.get(symbol)
        return [self.bytes[b] for b in symbol.encode()] if found is None else [found]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of symbols merges into, or NEVER."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], np.int32(NEVER))

    def _merge(self, words: list[str], variants: list[int]) -> list[bytes]:
        """Merge words of similar length side by side, one step of each word's agenda at a time.

        A word is a row of symbols; its agenda is a row with the rank of each neighbouring pair.
        """
        lengths = np.array([len(w) for w in words])
        width = int(lengths[-1])
        columns = np.arange(width + 1)
        texts = np.array(words, f"<U{width + 1}").view(np.uint32).reshape(len(words), width + 1)
        symbols = np.where(columns < lengths[:, None], self.symbols[texts], np.int32(END))
        places = self.places[texts]
        agenda = self.latin[places[:, :-1], places[:, 1:]]
        others = ((places[:, :-1] < 0) | (places[:, 1:] < 0)).nonzero()
        agenda[others] = self._ranks_of(symbols[:, :-1][others], symbols[:, 1:][others])
        seed = self.seed & 0xFFFFFFFF
        keys = np.array([zlib.crc32(w.encode(), seed) for w in words]) + np.array(variants) * 40503
        done, rows = np.full_like(symbols, END), np.arange(len(words))
        while len(rows):
            at = agenda.argmin(axis=1)
            best = agenda[np.arange(len(rows)), at]
            going = best != NEVER
            if not going.all():
                done[rows[~going]] = symbols[~going]
                rows, symbols, agenda, keys, lengths, at, best = (x[going] for x in (rows, symbols, agenda, keys, lengths, at, best))
            skipped = self.draws[(keys + at * 104729 + lengths * 1299709 + best * 7919) & 0xFFFF] < self.dropout
            agenda[skipped, at[skipped]] = NEVER
            # What stands behind a merged pair moves up by one.
            behind = columns[:-1] > np.where(skipped, width, at)[:, None]
            symbols[:, :-1] = np.where(behind, symbols[:, 1:], symbols[:, :-1])
            agenda[:, :-1] = np.where(behind[:, :-1], agenda[:, 1:], agenda[:, :-1])
            merging = np.flatnonzero(~skipped)
            at, best = at[merging], best[merging]
            symbols[merging, at] = best
            agenda[merging, at] = self._ranks_of(best, symbols[merging, at + 1])
            inner = at > 0
            here, before = merging[inner], at[inner] - 1
            agenda[here, before] = self._ranks_of(symbols[here, before], best[inner])
            lengths[merging] -= 1
        kept = done != END
        ends = np.cumsum(kept.sum(axis=1) * 4).tolist()
        plain = (done < OTHER) | ~kept
        flat = self.piece_ids[np.where(done < OTHER, done, 0)[kept]].tobytes()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(~plain.all(axis=1)).tolist():
            out[i] = np.array([k for s in done[i][kept[i]].tolist() for k in (
                [self.piece_ids[s]] if s < OTHER else self._spelled(chr(s - OTHER)))], np.int32).tobytes()
        return out

    def _merge_long(self, symbols: list[str | None], key: int) -> list[str]:
        """Merge a run of any length; its agenda is a heap, so the time stays near the run's length."""
        ranks, end = self.ranks, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(ranks[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
        heapq.heapify(agenda)
        while agenda:
            best, left, right, merged = heapq.heappop(agenda)
            if symbols[left] is None or after[left] != right or symbols[left] + symbols[right] != merged:
                continue
            if self.dropout and self._skips(key, left, best):
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = following = after[right]
            if following < end:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < end and symbols[a] + symbols[b] in ranks:
                    heapq.heappush(agenda, (ranks[symbols[a] + symbols[b]], a, b, symbols[a] + symbols[b]))
        return [s for s in symbols if s is not None]

    def _words(self, text: str) -> list[str]:
        """The words of a text, marks included; an empty one stands for a mark in the text itself."""
        first, *others = text.split(MARK)
        words = self.parts.findall(MARK + first.replace(" ", MARK)) if text else []
        for part in others:
            words += ["", *self.parts.findall(part.replace(" ", MARK))]
        return words

    def encode_all(self, texts: list[str], turns: list[int]) -> list[np.ndarray]:
        """Piece ids of many texts.  A text's turn, any 64-bit number, sets the variants that its words take."""
        split = [self._words(t) for t in texts]
        words, variants = [], []
        for own, turn in zip(split, turns):
            words += own
            mixed = (np.arange(len(own), dtype=np.uint64) + np.uint64(turn & (1 << 64) - 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x5851F42D4C957F2D)
            variants += (mixed >> np.uint64(48)).tolist()
        ids = [i if w else self.mark for w, i in zip(words, self._segment([w or MARK for w in words], variants))]
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [np.frombuffer(b"".join(ids[a:b]), np.int32) for a, b in zip(ends, ends[1:])]

    def encode(self, text: str, turn: int = 0) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text], [turn])[0]

    def decode(self, ids) -> str:
        """The text of a list of piece ids."""
        texts = self.texts
        return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model_file: str | None = None, dropout: float = DROPOUT, seed: int = 0,
                     copy: str | None = None) -> DataFrame:
    """``doc_id, token_ids, n_tokens, lossless`` for every document.

    ``lossless`` says that decoding the ids gave the text back.  A null or
    empty text has no tokens.  The integer column that ``copy`` names tells
    repeats of a document apart, which then get segmentations of their own.  The vocabulary is read where this is called and
    shipped to the tasks; it is a small file of fixed size.
    """
    with open(tokenizer_file(model_file, VOCABULARY), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        pieces = Pieces(model.value, dropout, seed)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = pieces.encode_all(texts, part.column("turn").to_pylist())
                same = [pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(np.diff(ends)), pa.array(same)],
                                                 ["doc_id", "token_ids", "n_tokens", "lossless"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    turn = F.xxhash64(F.col("doc_id"), F.lit(0) if copy is None else F.col(copy).cast("int"), F.lit(seed))
    return (docs.select("doc_id", turn.alias("turn"), "text")
            .mapInArrow(encode, f"doc_id {id_type}, token_ids array<int>, n_tokens int, lossless boolean"))


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, token_ids``; null ids give a null text."""
    with open(tokenizer_file(model_file, VOCABULARY), "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches):
        pieces = Pieces(model.value)
        for batch in batches:
            texts = [None if ids.as_py() is None else pieces.decode(ids.as_py()) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {id_type}, text string")
