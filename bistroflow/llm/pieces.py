"""SentencePiece encoding and decoding as shortest paths through a transducer.

The pieces of a model file compile into arrays of states and arcs: reading
characters leads from state to state, and where a piece ends its arc does too.
Characters without a piece get arcs that spell their bytes.  Composed with words
this is a lattice, whose cheapest path in the tropical semiring (costs add along
a path, the minimum wins) is the encoding.  Unigram models weigh an arc with the
piece's negative log probability.  In byte-pair models an arc costs nothing where
merging would leave its piece and the one before it apart, and is closed
elsewhere; this leaves a single path, the one that merging the whole word gives.

The model's own normaliser prepares a text, since its rules can span several
characters.  No piece goes on beyond the end of a word, so a worker process
solves each distinct word once, and the new words of many texts together.  Time
grows with the longest stretch that overlapping pieces cover, such as a long
line of the same character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
CACHED = 500_000  # words that a worker process remembers
SOLVED_AT_ONCE = 1_000_000  # characters of texts whose new words are solved together
NEVER = np.inf


def read_model(path: str) -> bytes:
    """The model file at ``path``, read once here and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


class _Table:
    """A map from pairs of small numbers to numbers, looked up by hash for whole arrays."""

    def __init__(self, entries: dict[tuple[int, int], float], width: int, missing: float):
        keys = np.array([a * width + b for a, b in entries], np.int64)
        self.width, self.missing, self.bits = width, missing, len(keys).bit_length() + 2
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        self.keys, self.values = keys[order], np.array([*entries.values()])[order]
        self.first = np.searchsorted(slots[order], np.arange((1 << self.bits) + 1))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) * self.width + b
        slots = self._slots(keys)
        at, stop = self.first[slots], self.first[slots + 1]
        found = np.full(len(keys), self.missing, self.values.dtype)
        rows = np.flatnonzero(at < stop)
        at, stop, keys = at[rows], stop[rows], keys[rows]
        while len(rows):
            hit = self.keys[at] == keys
            found[rows[hit]] = self.values[at[hit]]
            on = ~hit & (at + 1 < stop)
            rows, at, stop, keys = rows[on], at[on] + 1, stop[on], keys[on]
        return found


class PieceTransducer:
    """Shortest paths for words under a byte-pair or unigram model.

    Models with user-defined or unused pieces are refused, as are byte-pair
    models whose scores don't fall in the order in which pieces are merged.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        file = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece, trainer = file.SentencePiece, file.trainer_spec
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("only byte-pair and unigram models can be compiled")
        if any(p.type in (piece.USER_DEFINED, piece.UNUSED) for p in file.pieces):
            raise ValueError("models with user-defined or unused pieces can't be compiled")
        scores = {p.piece: p.score for p in file.pieces if p.type == piece.NORMAL}
        self.merges = trainer.model_type == trainer.BPE
        self.unknown_id = self.library.unk_id()
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(file.pieces) if p.type == piece.BYTE}

        # Pieces are numbered anew: first those of the model, then characters that only occur inside them, then any other.
        alphabet = sorted({c for name in scores for c in name})
        names = [*scores, *(c for c in alphabet if c not in scores)]
        self.other = len(names)
        number = {name: i for i, name in enumerate(names)}
        own = {p.piece: i for i, p in enumerate(file.pieces)}
        self.ids = np.array([own[name] if name in scores else -1 for name in names] + [-1], np.int32)
        unknown_cost = 10 - min(scores.values(), default=0)
        self.costs = np.array([-scores[name] if name in scores else unknown_cost for name in names] + [unknown_cost])
        self._compile_arcs(names, alphabet)
        if self.merges:
            self._compile_merges(names, number, scores)
        self.words = self._word_pattern(scores)
        self.paths: dict[str, bytes] = {}

    def _compile_arcs(self, names: list[str], alphabet: list[str]) -> None:
        """States are the beginnings of pieces; state 0 is the start, and character 0 is in no piece."""
        self.characters = np.zeros(0x110000, np.int32)
        self.characters[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        code = {c: i for i, c in enumerate(alphabet, 1)}
        arcs: dict[tuple[int, int], int] = {}
        ends = {}
        for i, name in enumerate(names):
            state = 0
            for c in name:
                state = arcs.setdefault((state, code[c]), len(arcs) + 1)
            ends[state] = i
        self.next_state = _Table(arcs, len(alphabet) + 1, 0)
        self.piece_at = np.array([ends.get(state, -1) for state in range(len(arcs) + 1)])

    def _compile_merges(self, names: list[str], number: dict[str, int], scores: dict[str, float]) -> None:
        """When each piece is formed, from which two, and when any two neighbours would merge."""
        self.formed = np.full(self.other + 1, -NEVER)
        self.parts = np.zeros((self.other + 1, 2), np.int64)
        for i, name in enumerate(names):
            parts, before = list(name), -NEVER
            while len(parts) > 1:
                pairs = [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
                if not pairs:  # the piece can never be formed
                    self.piece_at[self.piece_at == i] = -1
                    break
                now, k = min(pairs)
                if now < before:
                    raise ValueError(f"the scores of the parts of {name!r} don't fall in the order of merges")
                self.formed[i], self.parts[i] = now, (number[parts[k]], number[parts[k + 1]])
                parts[k : k + 2], before = [parts[k] + parts[k + 1]], now
        both = {
            (number[name[:k]], number[name[k:]]): -score
            for name, score in scores.items() for k in range(1, len(name)) if name[:k] in number and name[k:] in number
        }
        self.merged = _Table(both, self.other + 1, NEVER)

    @staticmethod
    def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
        """Words start with their spaces; line ends, digits and the like that no longer piece holds stand apart."""
        inside = {c for piece in pieces if len(piece) > 1 for c in piece}
        apart = "".join(re.escape(c) for c in map(chr, range(128)) if c not in inside)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            return re.compile(".+", re.S)
        return re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+|[{apart or SPACE}]", re.S)

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text's pieces."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each whole text's pieces."""
        first, size = 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > SOLVED_AT_ONCE or i == len(texts):
                yield from self._encode_some(texts[first:i])
                first, size = i, 0

    def _encode_some(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.paths) > CACHED:
            self.paths.clear()
        paths = self.paths
        parts = [self.words.findall(text) for text in self.library.normalize(texts)]
        new = set().union(*parts).difference(paths)
        if new:
            self._solve(list(new))
        for words in parts:
            ids = np.frombuffer(b"".join([paths[word] for word in words]), np.int32)
            if not self.bytes and len(ids):  # a run of unknown characters is one piece
                unknown = ids == self.unknown_id
                ids = ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]
            yield ids

    def _solve(self, words: list[str]) -> None:
        """Remember the cheapest path of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        borders = np.cumsum([0, *map(len, words)])
        ends, pieces = self._shortest_paths(self.characters[codes], borders)
        ids = self.ids[pieces]
        unknown = np.flatnonzero(ids < 0)
        if self.bytes:
            spelled = [[self.bytes[b] for b in chr(c).encode()] for c in codes[ends[unknown] - 1].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = [i for s in spelled for i in s]
        else:
            ids[unknown] = self.unknown_id
            starts = np.arange(len(ids) + 1)
        cuts = (4 * starts[np.searchsorted(ends, borders, "right")]).tolist()
        data = ids.astype(np.int32).tobytes()
        self.paths.update((word, data[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def _lattice(self, codes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every arc that fits the words, the short ones first."""
        stop = np.repeat(borders[1:], np.diff(borders))
        at, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for size in range(1, len(codes) + 1):
            state = self.next_state(state, codes[at + size - 1]).astype(np.int64)
            piece = self.piece_at[state]
            if size == 1:
                piece = np.where(state > 0, piece, self.other)
            ends = piece >= 0
            found.append((at[ends], at[ends] + size, piece[ends]))
            on = (state > 0) & (at + size < stop[at])
            at, state = at[on], state[on]
            if not len(at):
                break
        start, end, piece = map(np.concatenate, zip(*found))
        return start, end, piece

    def _shortest_paths(self, codes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends and numbers of the pieces on the cheapest paths; of equal ones the longest last piece wins."""
        start, end, piece = self._lattice(codes, borders)
        across = np.zeros(len(codes) + 1, np.int64)  # arcs over a border between characters; where there are none, paths part
        np.add.at(across, start + 1, 1)
        np.add.at(across, end, -1)
        first = np.cumsum(across) == 0
        origin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        step = end - origin[start]
        order = np.argsort(step, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        bounds = np.searchsorted(step[order], np.arange(1, step.max() + 2))
        fresh = first[start]
        cost, last, back = np.full(len(first), NEVER), np.full(len(first), self.other), np.zeros(len(first), np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            begin, here = start[a:b], piece[a:b]
            total = np.where(fresh[a:b], 0.0, cost[begin])
            if self.merges:
                check = np.flatnonzero(~fresh[a:b] & (total < NEVER))
                total[check[~self._stay_apart(last[begin[check]], here[check])]] = NEVER
            else:
                total += self.costs[here]
            best = np.flatnonzero(total < NEVER)
            if not self.merges:  # the cheapest are written last and stay
                best = best[np.argsort(-total[best], kind="stable")]
            to = end[a:b][best]
            cost[to], last[to], back[to] = total[best], here[best], begin[best]
        on_path = np.zeros(len(first), bool)
        at = np.flatnonzero(first)[1:]
        while len(at):
            on_path[at] = True
            at = back[at]
            at = at[~first[at]]
        ends = np.flatnonzero(on_path)
        return ends, last[ends]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of both pieces gives just these two.

        Merges are undone from the last to the first.  If the two parts that then
        meet would have merged before the merge just undone, the pieces can't stand.
        """
        apart = np.ones(len(left), bool)
        at, undone, was_right = np.arange(len(left)), np.full(len(left), NEVER), np.zeros(len(left), bool)
        while len(at):
            merge = self.merged(left, right)
            clash = (merge < undone) | (merge == undone) & was_right & (merge < NEVER)  # of equal merges the leftmost comes first
            apart[at[clash]] = False
            of_left, of_right = self.formed[left], self.formed[right]
            on = ~clash & (np.maximum(of_left, of_right) > -NEVER)
            at, left, right, of_left, of_right = at[on], left[on], right[on], of_left[on], of_right[on]
            was_right = of_right >= of_left
            undone = np.maximum(of_left, of_right)
            left, right = np.where(was_right, left, self.parts[left, 1]), np.where(was_right, self.parts[right, 0], right)
        return apart


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> PieceTransducer:
    """One for each worker process, which keeps its solved words from task to task."""
    return PieceTransducer(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each whole text as ``array<int>``; NULL stays NULL, empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(_transducer(model).encode_all([t or "" for t in texts.to_pylist()]))
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=pc.is_null(texts))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Texts from piece ids; bytes that aren't UTF-8 become replacement characters, and NULL stays NULL."""
    tables = []

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        if not tables:
            sp = sentencepiece.SentencePieceProcessor(model_proto=model)
            names = sp.id_to_piece(list(range(sp.get_piece_size())))
            hidden = [sp.is_control(i) for i in range(len(names))]
            spelled = [
                b"" if hidden[i] else bytes([int(name[3:5], 16)]) if sp.is_byte(i) else name.replace(SPACE, " ").encode()
                for i, name in enumerate(names)
            ]
            tables.append((pa.array(spelled, pa.binary()), sp.normalize("a").startswith(SPACE)))
        spelled, prefixed = tables[0]
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(lists.flatten())), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # some bytes aren't UTF-8
            texts = pa.array([text.decode(errors="replace") for text in joined.to_pylist()], pa.string())
        if prefixed:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return pc.if_else(pc.is_valid(lists), texts, pa.scalar(None, pa.string()))

    return decode(ids)
