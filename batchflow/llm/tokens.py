"""Token ids of whole texts, from a tokenizer that never joins across white space.

Such a tokenizer gives a text the ids of its words one after the other, so
each distinct word needs encoding once per worker.  The words of many texts
are cut, looked up and expanded to ids as Arrow and numpy arrays.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import AddedToken, Tokenizer


#: Words of visible ASCII and Latin characters, but for the "<" that begins special tokens.  Others are
#: left to the tokenizer itself.
PLAIN_WORD = re.compile("[!-;=-~\u00a1-\u00ac\u00ae-\u024f]+")


class PlainWords:
    """Encodes many plain words at once, to the ids that the tokenizer gives them.

    The tokenizer lower-cases words, cuts them into pieces by a pattern, and
    merges the bytes of a piece, the last of which is marked as an end.  Here a
    zero byte after each piece stands for that mark.  Byte pairs merge in the
    order of the ids that they form, so the ids themselves are the ranks.
    """

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Whether the tokenizer works as described."""
        config = json.loads(tokenizer.to_str())
        steps = [[(s["type"], s.get("behavior")) for s in (config[part] or {}).get(inner, [])]
                 for part, inner in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        return bool(config["model"].get("end_of_word_suffix")) and ("Lowercase", None) in steps[0] and steps[1] == [
            ("Split", "Removed"), ("ByteLevel", None)]

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        split, _ = config["pre_tokenizer"]["pretokenizers"]
        mark = config["model"]["end_of_word_suffix"]
        self.pieces = regex.compile(split["pattern"]["Regex"])
        symbols = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"] for t in config["added_tokens"]}
        ranks = {}
        for token, i in config["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix(mark) if len(token) > len(mark) else token
                ranks[bytes(symbols[c] for c in body) + b"\0" * (body != token)] = i
        self.coder = tiktoken.Encoding("words", pat_str=r"\n|[^\x00\n]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b"\n"]

    def encode(self, words: list[str]) -> np.ndarray:
        """The ids of all words, with ``between`` after each but the last."""
        return self.coder.encode_to_numpy(self.pieces.sub("\\g<0>\0", "\n".join(words).lower()), disallowed_special=())


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible, other = [*range(33, 127), *range(161, 173), *range(174, 256)], iter(range(256, 512))
    return [chr(b if b in visible else next(other)) for b in range(256)]


class WordEncoder:
    """Encodes texts by their words, which it remembers up to ``max_words`` distinct ones.

    Beyond that it forgets all and goes on, so its memory stays bounded.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole = self._ids("white space")
        if whole != self._ids("white") + self._ids("space") or whole != self._ids("white\n\t space "):
            raise ValueError(f"{path}: its tokens depend on white space; words can't be encoded one by one")
        # Words hold no line break, so it can stand between them as a token of its own.
        self.size = self.tokenizer.get_vocab_size()
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.between = self.tokenizer.token_to_id("\n")
        self.plain = PlainWords(self.tokenizer) if PlainWords.suits(self.tokenizer) else None
        self.max_words, self.pieces = max_words, None
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.flat, self.begin = array("I"), array("q", [0])

    def _learn(self, new: list[str], group: int = 500) -> None:
        """Encodes new words, many in one text, with a token between them that no word can hold."""
        plain = [w for w in new if PLAIN_WORD.fullmatch(w)] if self.plain else []
        if plain:
            self._keep(plain, self.plain.encode(plain), self.plain.between)
            new = [w for w in new if w not in self.slot]
        for at in range(0, len(new), group):
            part = new[at:at + group]
            [got] = self.tokenizer.encode_batch_fast(["\n".join(part)], add_special_tokens=False)
            self._keep(part, np.array(got.ids, np.uint32), self.between)

    def _keep(self, words: list[str], ids: np.ndarray, between: int) -> None:
        ids = np.append(ids, np.uint32(between))
        ends = np.flatnonzero(ids == between) - np.arange(len(words)) + self.begin[-1]
        self.slot.update(zip(words, range(len(self.slot), len(self.slot) + len(words)), strict=True))
        self.flat.frombytes(ids[ids != between].astype(np.uint32).tobytes())
        self.begin.frombytes(ends.astype(np.int64).tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other (uint32), and where each text's begin (one more than texts)."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slot) + len(distinct) > self.max_words:
            self._forget()
        self._learn([w for w in distinct if w not in self.slot])
        slots = np.fromiter(map(self.slot.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        begin = np.array(self.begin, dtype=np.int64)
        ids, ends = expand(np.array(self.flat, dtype=np.uint32), begin[slots], begin[slots + 1] - begin[slots])
        bounds = words.offsets.to_numpy()
        return ids, ends[bounds - bounds[0]]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The text of each run of ids, special tokens included."""
        if self.tokenizer.decoder is None:  # the library then joins the tokens with spaces
            if self.pieces is None:
                self.pieces = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(self.size)], pa.string())
            runs = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), self.pieces.take(pa.array(ids)))
            return pc.binary_join(runs, " ")
        runs = [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        return pa.array(self.tokenizer.decode_batch(runs, skip_special_tokens=False), pa.string())


def expand(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[start:start + length]`` one after the other, and where each begins there."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; it keeps what it learned from one task to the next."""
    return WordEncoder(path)


def ragged_bytes(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Runs of a numpy array as an Arrow array of their bytes."""
    offsets = (begins * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
